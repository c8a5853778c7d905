"""What a model reads in a text, kept per space-separated word so that each is analysed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class WordMemo(dict):
    """Results of ``analyse`` by word; starts anew after ``max_kept`` words to bound its memory."""

    def __init__(self, analyse: Callable[[str], object], max_kept: int = 200_000) -> None:
        super().__init__()
        self.analyse, self.max_kept = analyse, max_kept

    def __missing__(self, word: str) -> object:
        if len(self) >= self.max_kept:
            self.clear()
        found = self[word] = self.analyse(word)
        return found

    def of_text(self, text: str | None) -> Iterator:
        return map(self.__getitem__, (text or "").split())


def split_words(texts: pa.Array) -> pa.ListArray:
    """The lower-case runs of letters, digits and underscores of each text; one empty word if it has none."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN_ ]+", " ")
    return pc.utf8_split_whitespace(pc.utf8_trim_whitespace(plain))


def word_counts(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Count the words of each text, some texts of about ``max_bytes`` at a time.

    Yields the number of texts; for each text and distinct word in it the text's place, the word's place and
    how often it stands there; and the words.
    """
    parts = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)] if len(texts) else []
    for start, end in pairwise(edges):
        lists = split_words(texts.slice(start, end - start))
        words = lists.values.dictionary_encode()
        rows = np.repeat(np.arange(end - start), np.diff(lists.offsets.to_numpy()))
        keys, counts = np.unique(rows * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
        rows, codes = np.divmod(keys, len(words.dictionary))
        empty = pc.index(words.dictionary, "").as_py()  # stands for a text without words
        yield end - start, rows[codes != empty], codes[codes != empty], counts[codes != empty], words.dictionary


def labelled_sample(labels: DataFrame, label: str, max_per_label: int) -> DataFrame:
    """At most ``max_per_label`` doc_ids of each value 0 and 1 of ``label``, chosen by a hash.

    Returns ``doc_id``, ``label`` and ``weight``: how many labelled rows each
    chosen one stands for. Rows with a null id or label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    parts = []
    for value in (0, 1):
        rows = known.where(F.col("label") == value)
        weight = max(1.0, rows.count() / max_per_label)
        parts.append(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
                     .withColumn("weight", F.lit(weight)))
    return parts[0].unionByName(parts[1])


def word_batches(rows: Iterable, max_words: int = 1 << 19) -> Iterator[list]:
    """Group (id, array) rows so that a group holds about ``max_words`` array elements."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[1])
        if size >= max_words:
            yield group
            group, size = [], 0
    if group:
        yield group


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
