"""How the vocabulary of each source departs from the other sources of its language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandseries.llm.tables import saved

# Letters, in UTF-8: A to Z, a to z and everything beyond ASCII.
_TERM = re.compile(rb"[A-Za-z\x80-\xFF]+")
_SCALE = 1_000_000_000
_BLOCK_TERMS = 1024
_HELD_TERMS = 300_000


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, summed over as many texts as memory allows."""
    held: dict[tuple, tuple[Counter, Counter]] = {}
    for batch in batches:
        columns = (batch["lang"], batch["source"], batch["text"].cast(pa.binary()))
        for lang, source, text in zip(*(column.to_pylist() for column in columns), strict=True):
            occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
            terms = _TERM.findall(text.lower())  # bytes: only A to Z change
            occurrences.update(terms)
            documents.update(set(terms))
        if sum(len(documents) for _, documents in held.values()) > _HELD_TERMS:
            yield from _counted(held)
    yield from _counted(held)


def _counted(held: dict) -> Iterator[pa.RecordBatch]:
    """Hand over what is held for each group, and forget it."""
    for (lang, source), (occurrences, documents) in held.items():
        terms = pa.array(list(occurrences), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms,
             pa.array(list(occurrences.values()), pa.int64()), pa.array([documents[t] for t in occurrences], pa.int64())],
            ["lang", "source", "term", "count", "documents"])
    held.clear()


def _smoothed(count: Column | str, total: str, terms: str) -> Column:
    """Share of a term in billionths, with one more occurrence of every term, at least 1."""
    more = (F.col(count).cast("decimal(20,0)") + 1) * F.lit(_SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", more, (F.col(total) + F.col(terms)).cast("decimal(20,0)"))


def _departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _level_bitmaps(terms: np.ndarray, counts: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The counts that occur, and for each of them a bitmap of the terms that have it."""
    levels, level = np.unique(counts, return_inverse=True)
    bits = np.zeros((len(levels), -(-max(n_terms, 1) // 64) * 64), np.uint8)
    bits[level, terms] = 1
    return levels, np.packbits(bits, axis=1).view(np.uint64)


def pair_sums(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Departure of each source from each other one, summed over one block of terms.

    ``terms`` has the counts above 0 of the block's terms (``source``, ``term``,
    ``count``) and ``groups`` all sources of the language with ``total``, their
    occurrences, and ``terms``, the language's number of terms. Bitmaps of two
    sources, joined by AND, count the terms of each pair of counts. Those that
    one or both sources lack are what remains.
    """
    ids, names = pd.factorize(terms["term"])
    bitmaps, shares = [], []
    rows_of = terms.groupby("source").indices
    for source, total, n_terms in zip(groups["source"], groups["total"], groups["terms"], strict=True):
        rows = rows_of.get(source, np.empty(0, np.int64))
        levels, bits = _level_bitmaps(ids[rows], terms["count"].to_numpy()[rows], len(names))
        bitmaps.append(bits)
        # Python's whole numbers: a count times the scale may exceed 64 bits.
        shares.append(np.array([1 + _SCALE * (count + 1) // max(int(total) + int(n_terms), 1)
                                for count in (0, *levels.tolist())], np.int64))
    stacked = np.concatenate(bitmaps)
    ends = np.cumsum([len(b) for b in bitmaps])
    sizes = [np.bitwise_count(b).sum(axis=1, dtype=np.int64) for b in bitmaps]
    sums = []
    for one, bits in enumerate(bitmaps):
        later = stacked[ends[one]:]
        both = np.array([np.bitwise_count(later & row).sum(axis=1, dtype=np.int64) for row in bits]).reshape(
            len(bits), len(later))
        for other in range(one + 1, len(bitmaps)):
            cells = np.zeros((len(bits) + 1, len(bitmaps[other]) + 1), np.int64)
            cells[1:, 1:] = both[:, ends[other - 1] - ends[one]:ends[other] - ends[one]]
            cells[1:, 0] = sizes[one] - cells[1:, 1:].sum(axis=1)
            cells[0, 1:] = sizes[other] - cells[1:, 1:].sum(axis=0)
            cells[0, 0] = len(names) - cells.sum()
            p, q = shares[one][:, None], shares[other][None, :]
            sums.append((one, other, int((cells * _departure(p, q)).sum())))
            sums.append((other, one, int((cells * _departure(q, p)).sum())))
    sources = groups["source"].to_numpy(object)
    ones, others, values = np.array(sums, np.int64).reshape(-1, 3).T
    return pd.DataFrame({"lang": groups["lang"].to_numpy(object)[ones], "source": sources[ones],
                         "item": sources[others], "value": values})


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the terms of every source with those of the other sources of its language.

    Takes ``text``, ``lang`` and ``source``, where null counts as empty; other
    columns play no part. Terms are runs of letters, of which A to Z count as
    lower case. A language keeps the terms that at least ``min_documents`` of its
    documents hold. A term's share is smoothed by one occurrence, and how far it
    departs is the squared difference of two shares over the second one.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language with the departures of all terms;
    part ``term`` has the ``top_terms`` terms whose share departs most from, and is
    above, that of the whole language. Ties go to the smaller item. Sources
    without terms take part in the pairs. An empty table gives an empty result.

    Texts are counted where they lie, and only the counts move. The pairs are
    computed by blocks of terms; a task holds one block's counts of all sources of a
    language.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    by_term = Window.partitionBy("lang", "term")
    counts = (texts.mapInArrow(_term_counts, "lang string, source string, term string, count long, documents long")
              .repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    kept = saved(counts.select("lang", "source", "term", "count", F.sum("count").over(by_term).alias("lang_count"),
                               F.sum("documents").over(by_term).alias("_documents"),
                               (F.min("source").over(by_term) == F.col("source")).alias("_first"))
                 .where(F.col("_documents") >= min_documents).drop("_documents"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("_first").alias("terms"))
    groups = saved(texts.select("lang", "source").distinct()
                   .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                   .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "terms"]), "sources")

    n_blocks = F.ceil(F.greatest("terms", F.lit(1)) / _BLOCK_TERMS)
    placed = kept.join(groups.select("lang", "source", n_blocks.alias("_blocks")), ["lang", "source"]).select(
        "lang", "source", "term", "count", F.pmod(F.xxhash64("term"), "_blocks").alias("block"))
    in_blocks = groups.select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    pairs = (placed.groupBy("lang", "block").cogroup(in_blocks.groupBy("lang", "block"))
             .applyInPandas(pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p, q = F.col("_p"), F.col("_q")
    telling = (kept.join(groups, ["lang", "source"])
               .select("lang", "source", F.col("term").alias("item"), _smoothed("count", "total", "terms").alias("_p"),
                       _smoothed("lang_count", "lang_total", "terms").alias("_q"))
               .where(p > q).select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns).unionByName(
        telling.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(columns)))
