"""The corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from demandseries.llm.divergence import source_divergence
from demandseries.llm.fill_middle import fill_in_middle, restored_text
from demandseries.llm.html_text import extract_main_text
from demandseries.llm.licenses import NOTICES, PHRASES, find_templates
from demandseries.llm.lines import deduplicate_lines
from demandseries.llm.packing import pack_documents
from demandseries.llm.quality import fit_quality, score_quality
from demandseries.llm.sharding import shard_documents
from demandseries.llm.simhash import simhash_near_duplicates
from demandseries.llm.tables import corpus_table
from demandseries.llm.token_store import stored_documents
from demandseries.llm.toxicity import fit_toxicity, score_toxicity
from demandseries.llm.winnowing import edited_text, kept_hashes, likeness, winnow, with_next_text


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer of the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the lines that repeat an earlier one up to one edited word."""
    return deduplicate_lines(corpus_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_near_duplicates(corpus_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, copies together.

    ``grown_shard`` is null: this law doesn't promise where rows go with one more shard.
    """
    return (shard_documents(corpus_table(spark, data_dir, "documents"), n_shards=40)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return what the files hold for each."""
    return stored_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file(), end_id=2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprint of every document, of an edited version, and how alike they are.

    The edited version ends with the beginning of the next document. Its
    likeness to the original shows what a partial copy keeps; ``near_next``, the
    likeness of two neighbours, shows what unrelated texts have in common. The
    fingerprint strings are digests of the kept hashes.
    """
    def digest(kept: str) -> Column:
        hashes = kept_hashes(F.col(kept))
        return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(half), hashes)), 16, "0") for half in (0, 1))))

    texts = with_next_text(corpus_table(spark, data_dir, "documents"))
    prints = (texts.withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
              .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                      F.sha2("edited", 256).alias("edited_sha256"), winnow(F.col("text")).alias("kept"),
                      winnow(F.col("edited")).alias("edited_kept"), winnow(F.col("next_text")).alias("next_kept")))
    return prints.select("doc_id", "n_chars", "edited_sha256", digest("kept").alias("fingerprint"),
                         digest("edited_kept").alias("edited_fingerprint"),
                         likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
                         likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file(),
                          sequence_tokens=2048, end_id=0)


def _scored_with_split(scores: DataFrame, folds: int, held: int) -> DataFrame:
    return scores.select("doc_id", F.coalesce(_fold(folds) == held, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         *(c for c in scores.columns if c not in ("doc_id", "score")))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are held out for a fair test."""
    docs, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(_fold(5) != 0))
    return _scored_with_split(score_toxicity(docs, model), folds=5, held=0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of one fold in three are held out for a fair test."""
    docs, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    pool, network = fit_quality(docs, labels.where(_fold(3) != 1))
    return _scored_with_split(score_quality(docs, pool, network), folds=3, held=1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (extract_main_text(corpus_table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or whose notices it holds.

    ``n_base``, the places and ``base_labels`` count the plain phrases only; ``labels`` has those of
    all templates, and ``score`` is the largest part of a template that the text holds.
    """
    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    found = find_templates(corpus_table(spark, data_dir, "documents"), PHRASES | NOTICES)
    base = F.filter("spans", lambda span: span["template"].isin(*PHRASES))
    return (found.withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(F.col("base")["first_word"]).alias("first_word"),
                    F.array_max(F.col("base")["first_word"]).alias("last_word"),
                    joined(F.col("base")).alias("base_labels"), joined(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.col("spans")["share"]), F.lit(0.0)).alias("score")))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and whether it can be restored."""
    arranged = fill_in_middle(corpus_table(spark, data_dir, "documents"))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary departs from the others of its language, and in which terms."""
    return source_divergence(corpus_table(spark, data_dir, "documents"))
