"""Document fingerprints by winnowing, as DataFrame expressions.

A text is cut into words, every run of ``gram_words`` words is hashed, and of
each window of ``window`` neighbouring hashes the smallest is kept. Any passage
of ``gram_words + window - 1`` words that two texts share then has a kept hash
in common, wherever it stands in either text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandseries.llm.tables import shuffle_width

_LAST_PLACE = (1 << 31) - 1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, for an expression that uses it several times."""
    return F.transform(F.array(value), use)[0]


def _pairs(values: Column, apart: int, join: Callable[[Column, Column], Column]) -> Column:
    """Join each element with the one ``apart`` places later; shorter arrays become empty."""
    return _bound(values, lambda v: F.when(F.size(v) > apart, F.zip_with(
        F.slice(v, F.lit(1), F.size(v) - apart), F.slice(v, F.lit(apart + 1), F.size(v) - apart), join))
        .otherwise(F.slice(v, 1, 0)))


def winnow(text: Column, gram_words: int = 3, window: int = 4) -> Column:
    """The fingerprint of a text: an array of longs, each a kept hash and its place.

    Case and the kind of white space don't count. Of equal smallest hashes in a
    window the rightmost is kept. A text of fewer than ``gram_words`` words is
    one gram, one with fewer than ``window`` grams is one window, and one without
    words (or null) has an empty fingerprint. See ``kept_hashes`` and
    ``kept_places``.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")
    hashed = F.transform(words, lambda word: F.xxhash64(word))

    def grams(of: Column) -> Column:
        rolled = of
        for at in range(1, gram_words):
            rolled = F.zip_with(F.slice(rolled, F.lit(1), F.size(of) - at), F.slice(of, F.lit(at + 1), F.size(of) - at),
                                lambda so_far, word: F.xxhash64(so_far, word))
        return F.when(F.size(of) >= gram_words, rolled).when(F.size(of) > 0, F.array(F.xxhash64(of))).otherwise(of)

    # The hash stands in the upper bits and the place counts down, so the least number is the
    # least hash, and among equal ones the rightmost.
    placed = F.transform(_bound(hashed, grams), lambda gram, at: F.shiftleft(
        gram.bitwiseAND(F.lit((1 << 32) - 1)), 31).bitwiseOR(F.lit(_LAST_PLACE).cast("long") - at))

    def least(of: Column) -> Column:
        lowest, covered = of, 1
        while covered < window:
            step = min(covered, window - covered)
            lowest, covered = _pairs(lowest, step, lambda one, other: F.least(one, other)), covered + step
        return F.when(F.size(of) >= window, lowest).when(F.size(of) > 0, F.array(F.array_min(of))).otherwise(of)

    return F.array_distinct(_bound(placed, least))


def kept_hashes(fingerprint: Column) -> Column:
    """The 32-bit hashes of a fingerprint, in text order."""
    return F.transform(fingerprint, lambda kept: F.shiftright(kept, 31))


def kept_places(fingerprint: Column) -> Column:
    """The word number (from 0) at which each kept gram starts."""
    return F.transform(fingerprint, lambda kept: F.lit(_LAST_PLACE) - kept.bitwiseAND(F.lit(_LAST_PLACE)))


def likeness(a: Column, b: Column) -> Column:
    """Share of kept hashes that two fingerprints have in common, from 0 to 1; 1 for two empty ones."""
    def share(common: Column, x: Column, y: Column) -> Column:
        return F.coalesce(common / F.nullif(F.size(F.array_distinct(x)) + F.size(F.array_distinct(y)) - common,
                                            F.lit(0)), F.lit(1.0))

    return _bound(F.struct(kept_hashes(a).alias("x"), kept_hashes(b).alias("y")), lambda s: _bound(
        F.size(F.array_intersect(s["x"], s["y"])), lambda common: share(common, s["x"], s["y"])))


def _range_of(doc_id: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie below the id, by halving the search; -1 for a null id."""
    if not cuts:
        return F.when(doc_id.isNull(), -1).otherwise(0)
    table = F.array(*(F.lit(cut).cast("long") for cut in cuts))
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(table, found + step - 1) < doc_id, found + step).otherwise(found))
    return F.when(doc_id.isNull(), -1).otherwise(below)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document in descending id order.

    After the smallest id comes the largest. Null texts count as empty, rows
    without an id stand last, and rows with the same id in the order of their
    texts. The ids are cut into ranges with about as many rows each. A window
    finds the neighbours inside a range; only the last row of a range has to look
    at the first one of the range below, and there is one such row per range.
    """
    n_ranges = 4 * shuffle_width(docs.sparkSession)
    found = docs.agg(F.percentile_approx("doc_id", [at / n_ranges for at in range(1, n_ranges)])).first()[0]
    ranged = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                         _range_of(F.col("doc_id"), sorted(set(found or []))).alias("part"))
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top")).withColumnRenamed("part", "top_part")
    heads = (ranged.join(F.broadcast(tops), (F.col("part") == F.col("top_part")) & F.col("doc_id").eqNullSafe(F.col("top")))
             .groupBy(F.col("part").alias("above")).agg(F.min("text").alias("head")))
    downwards = Window.orderBy(F.desc("above"))
    heads = heads.select("above", F.coalesce(F.lead("head").over(downwards),
                                             F.first("head").over(downwards)).alias("head_below"))
    inside = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), "text")
    return (ranged.withColumn("next_text", F.lead("text").over(inside))
            .join(F.broadcast(heads), F.col("part") == F.col("above"))
            .select("doc_id", "text", F.coalesce("next_text", "head_below").alias("next_text")))


def edited_text(text: Column, next_text: Column) -> Column:
    """``text`` with its last third replaced by the beginning of ``next_text``."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(next_text, F.lit(1), third))
