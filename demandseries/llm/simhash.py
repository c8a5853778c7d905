"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.llm.components import connected_components
from demandseries.llm.tables import saved

HASH_SEED = 42
SEGMENT_BITS = 32
_CHUNK = 1 << 16  # shingle hashes whose bits are unpacked at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its word shingles; a text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per row.

    Only A-Z are lower-cased and words end at ASCII white space. A null or empty
    text has fingerprint 0. Other columns of ``docs`` are ignored.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(fingerprints, "doc_id long, fingerprint long"))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one row per ``fingerprint`` with a unique ``node``. Returns the
    two nodes as ``a`` and ``b``.

    Two fingerprints that differ in at most 3 bits differ in at most one bit of
    their upper or of their lower half. So the table holds each half once, and a
    search looks up the half itself and its 32 neighbours at one bit; whole
    fingerprints of the matches are then compared. Buckets of 32-bit keys stay
    small at billions of rows.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with balls of radius 1 find at most 3 differing bits")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    halves = F.array(F.struct(F.lit(0).alias("segment"), low.alias("value")),
                     F.struct(F.lit(1).alias("segment"),
                              F.shiftrightunsigned("fingerprint", SEGMENT_BITS).alias("value")))
    split = prints.select("node", "fingerprint", F.inline(halves))
    ball = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(SEGMENT_BITS)))
    table = split.select(F.col("node").alias("a"), F.col("fingerprint").alias("fingerprint_a"),
                         "segment", "value")
    search = (split.select(F.col("node").alias("b"), F.col("fingerprint").alias("fingerprint_b"),
                           "segment", "value", F.explode(ball).alias("flip"))
              .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    apart = F.bit_count(F.col("fingerprint_a").bitwiseXOR(F.col("fingerprint_b")))
    return (search.join(table.hint("merge"), ["segment", "value"])
            .where((F.col("fingerprint_a") < F.col("fingerprint_b")) & (apart <= max_bits))
            .select("a", "b").distinct())


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of its group (its own if it has no
    link). Copies share a fingerprint and are compared once. Repeated rows are
    kept. A row without a doc_id joins the group of its equal fingerprint; if no
    row with an id has that fingerprint, its ``component_id`` is null.
    """
    prints = saved(simhash_fingerprints(docs, shingle_words), "simhash")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = groups.where("first_id is not null").withColumnRenamed("first_id", "node")
    reached = connected_components(fingerprint_links(nodes, max_bits))
    components = (groups.join(reached.hint("merge"), F.col("first_id") == F.col("node"), "left")
                  .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(components.hint("merge"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
