"""Removal of lines that repeat an earlier line of the corpus, up to one edited word.

Everything here is a DataFrame expression. The lines are cut into words and the
words hashed, so that all later steps compare short arrays of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandseries.llm.tables import saved

#: A table of up to this many line keys (16 bytes each) is broadcast; a larger one is joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _words(line: str) -> Column:
    return F.transform(F.split(F.trim(line), r"\s+"), lambda word: F.xxhash64(word))


def _halves(words: Column, n_words: Column) -> Column:
    """Hashes of which two lines within one word edit share at least one.

    One edit leaves the first or the second half of the words as they were. The
    halves are those of the line's own length and of a line one word shorter,
    because an inserted word moves the middle.
    """
    def of(length: Column) -> list[Column]:
        middle = F.floor(length / 2).cast("int")
        return [F.xxhash64(F.lit(0), length, F.slice(words, F.lit(1), middle)),
                F.xxhash64(F.lit(1), length, F.slice(words, n_words - (length - middle) + 1, length - middle))]

    return F.array(*of(n_words), *of(n_words - 1))


def line_table(docs: DataFrame, min_chars: int, near_min_words: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters, with hashes in place of its text.

    ``place`` is the line's document and number, ``line`` a 96-bit key of its text,
    ``halves`` the keys for the search of near lines (null for lines of fewer than
    ``near_min_words`` words).
    """
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "content"))
             .where(F.length(F.trim("content")) >= min_chars))
    # A filter-like lambda binds the words once; a plain column would be computed for each use.
    halves = F.transform(F.array(_words("content")), lambda w: F.when(
        F.size(w) >= near_min_words, _halves(w, F.size(w))))[0]
    return lines.select(F.struct("doc_id", "number").alias("place"), _line_key("content").alias("line"),
                        halves.alias("halves"))


def _line_key(content: str) -> Column:
    return F.struct(F.xxhash64(F.trim(content)).alias("h"), F.crc32(F.trim(content)).alias("c"))


def _near_candidates(distinct: DataFrame) -> DataFrame:
    """Distinct lines that share an unedited half with another one: ``line`` and ``first``.

    ``same_start`` and ``same_end`` tell which half is shared, and so where the
    edited word can't be.
    """
    halves = (distinct.where("halves is not null")
              .select("line", "first", F.posexplode("halves").alias("which", "half")))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    return (halves.join(shared, "half", "left_semi").groupBy("line", "first")
            .agg(F.max(F.col("which") % 2 == 0).alias("same_start"), F.max(F.col("which") % 2 == 1).alias("same_end")))


def _with_words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the hashed words of each candidate, read from the place where it stands first."""
    few = candidates.count() <= BROADCAST_KEYS
    wanted = candidates.select("*", F.col("first.doc_id").alias("at_doc"),
                               F.col("first.number").alias("at_number"))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "content"))
    return (lines.join(F.broadcast(wanted) if few else wanted,
                       F.col("doc_id").eqNullSafe(F.col("at_doc")) & (F.col("number") == F.col("at_number")))
            .where(_line_key("content") == F.col("line"))
            .select(*candidates.columns, _words("content").alias("words")).dropDuplicates(["line"]))


def _variants(candidates: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each candidate, as ``line``, ``first``, ``gap`` and ``variant``.

    Each line emits a hash of itself (``gap`` 0) and of itself without its i-th
    word (``gap`` i). Lines with equal hashes at the same gap differ in that word
    only; a whole line that equals another one with a gap lacks one word. Gaps are
    only needed in the half that no other line shares.
    """
    n_words = F.size("words")
    from_gap = F.when(F.col("same_end"), 1).otherwise(F.floor((n_words - 1) / 2).cast("int") + 1)
    to_gap = F.when(F.col("same_start"), n_words).otherwise(F.floor(n_words / 2).cast("int") + 1)
    gaps = F.transform(
        F.concat(F.array(F.lit(0)), F.sequence(from_gap, to_gap)),
        lambda i: F.struct(i.alias("gap"), F.when(i == 0, F.xxhash64(F.col("words"))).otherwise(
            F.xxhash64(F.slice("words", F.lit(1), i - 1),
                       F.slice("words", i + 1, F.size("words")))).alias("variant")))
    return candidates.select("line", "first", F.inline(gaps))


def _earlier_near(variants: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links from each line to earlier ones within one word: ``line``, ``other_line``, ``near_first``.

    The first line of each hash and gap stands for all of them, so a group of any
    size gives one link for each of its lines.
    """
    earliest = (variants.groupBy("variant", F.col("gap").alias("other_gap"))
                .agg(F.min(F.struct("first", "line")).alias("other")))
    links = (variants.join(earliest, "variant")
             .where((F.col("other.first") < F.col("first"))
                    & ((F.col("gap") == F.col("other_gap")) | (F.col("gap") == 0) | (F.col("other_gap") == 0)))
             .select("line", F.col("other.line").alias("other_line"), F.col("other.first").alias("near_first"))
             .distinct())
    words = candidates.select("line", "words")
    others = candidates.select(F.col("line").alias("other_line"), F.col("words").alias("other_words"))
    return (links.join(words, "line").join(others, "other_line")
            .where(_within_one_edit(F.col("words"), F.col("other_words")))
            .select("line", "other_line", "near_first"))


def _near_lines(candidates: DataFrame) -> DataFrame:
    """Candidates with an earlier line within one inserted, deleted or replaced word that itself stays.

    A line without an earlier near one stays, and those linked to it go. Lines linked
    only to lines that are undecided or go themselves are compared again, with the
    lines that are left. Each round decides at least the first of them, and mostly all.
    """
    variants = saved(_variants(candidates), "near-line-variants")
    links = saved(_earlier_near(variants, candidates), "near-lines")
    gone = None
    while True:
        open_lines = links.select(F.col("line").alias("other_line")).distinct()
        found = links.join(open_lines, "other_line", "left_anti").groupBy("line").agg(F.min("near_first").alias("near_first"))
        undecided = links.select("line").distinct().join(found.select("line"), "line", "left_anti")
        gone = saved(found if gone is None else gone.unionByName(found), "near-lines-gone")
        undecided = saved(undecided, "near-lines-undecided")
        if undecided.isEmpty():
            return gone
        left = variants.join(gone.select("line"), "line", "left_anti")
        shared = variants.join(undecided, "line", "left_semi").select("variant").distinct()
        links = saved(_earlier_near(left.join(shared, "variant", "left_semi"), candidates)
                      .join(undecided, "line", "left_semi"), "near-lines")


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether the equal words at both ends leave at most one word of the longer array."""
    longer = F.greatest(F.size(a), F.size(b))

    def equal_words(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), F.lit(False))
        return F.when(differs == 0, longer).otherwise(differs - 1)

    return equal_words(a, b) + equal_words(F.reverse(a), F.reverse(b)) >= longer - 1


def repeated_lines(docs: DataFrame, min_chars: int = 20, near_min_words: int = 10) -> DataFrame:
    """Places of all lines that repeat an earlier one: ``place`` and ``first`` (doc_id, number).

    Earlier means a smaller doc_id, then a smaller line number. Equal lines
    repeat each other if they have ``min_chars`` characters; lines of
    ``near_min_words`` words also if one word is inserted, deleted or replaced. A line that
    goes for this reason doesn't make others go.
    White space at a line's ends doesn't count.
    """
    lines = saved(line_table(docs, min_chars, near_min_words), "lines")
    distinct = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("copies"),
                                         F.min("halves").alias("halves"))
    candidates = saved(_near_candidates(distinct), "near-line-candidates")
    near = _near_lines(saved(_with_words(docs, candidates), "near-line-words"))
    repeats = (distinct.join(near, "line", "left").where("copies > 1 or near_first is not null")
               .select("line", "first", "near_first"))
    return (lines.select("line", "place").join(repeats, "line")
            .where("near_first is not null or place <> first")
            .select("place", F.coalesce("near_first", "first").alias("first")))


def deduplicate_lines(docs: DataFrame, min_chars: int = 20, near_min_words: int = 10) -> DataFrame:
    """Take every repeated line out of the texts; its earliest copy stays.

    Returns all rows and columns of ``docs`` with the shortened ``text``, and
    ``repeats``: the removed lines as (number, first_doc_id), null where nothing
    was removed. A null text stays null; short lines and empty ones always stay.
    Rows that repeat a doc_id with the same text count as one document and lose
    the same lines. A row without a doc_id counts as earlier than all others and
    is returned as it is.
    """
    removed = (repeated_lines(docs.select("doc_id", "text"), min_chars, near_min_words)
               .groupBy(F.col("place.doc_id").alias("_doc_id"))
               .agg(F.array_sort(F.collect_set(F.struct(F.col("place.number").alias("number"),
                                                        F.col("first.doc_id").alias("first_doc_id"))))
                    .alias("repeats")))
    lines = F.split("text", "\n")
    shortened = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("repeats.number")),
        lambda i: F.get(all_lines, i)), "\n"))[0]
    return (docs.drop("repeats").join(removed, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
            .withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(shortened)))
