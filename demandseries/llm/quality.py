"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.llm.words import WordMemo, labelled_sample, sigmoid, word_batches

DIMENSIONS = 32
ROWS = 1 << 14  # words share this many rows by hash, so the table has one size for any corpus
_STEPS_APART = (1, 2)


def word_rows(word: str) -> bytes:
    """Row numbers of the parts of a space-separated word: runs of letters or digits, and of signs.

    Case shows in the row number of the whole shape only: words in capitals also
    get the row of a mark for capitals.
    """
    rows = []
    for part in re.findall(r"\w+|[^\w\s]+", word):
        rows.append(zlib.crc32(part.lower().encode()) % ROWS)
        if len(part) > 1 and part.isupper():
            rows.append(zlib.crc32(b"\x00capitals") % ROWS)
    return np.array(rows, "<i4").tobytes()


def _rows_of_texts(batches: Iterator[pa.RecordBatch], memo: WordMemo) -> Iterator[tuple[int, np.ndarray]]:
    """Number each text of a task and give its parts' rows."""
    at = 0
    for batch in batches:
        for text in batch["text"].to_pylist():
            yield at, np.frombuffer(b"".join(memo.of_text(text)), "<i4")
            at += 1


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The random index vector of each row: one dimension and a sign, the same in every process."""
    random = np.random.default_rng(0)
    return random.integers(0, DIMENSIONS, ROWS), random.choice([-1.0, 1.0], ROWS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random indexing over all texts: a word's vector sums the index vectors of its neighbours.

    Neighbours stand up to two places away. Each task adds up its own table, and
    Spark adds those row by row. The sums are damped and scaled to length 1. The
    result has ``ROWS`` x ``DIMENSIONS`` numbers for any corpus.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = index_vectors()
        table, memo = np.zeros(ROWS * DIMENSIONS), WordMemo(word_rows)
        for group in word_batches(_rows_of_texts(batches, memo)):
            rows = np.concatenate([r for _, r in group]).astype(np.int64)
            for apart in _STEPS_APART:
                here, there = rows[:-apart], rows[apart:]
                table += np.bincount(here * DIMENSIONS + place[there], sign[there], ROWS * DIMENSIONS)
                table += np.bincount(there * DIMENSIONS + place[here], sign[here], ROWS * DIMENSIONS)
        table = table.reshape(ROWS, DIMENSIONS).astype(np.float32)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch([pa.array(used.astype(np.int32)), *(pa.array(c) for c in table[used].T)],
                              ["row", *names])

    names = [f"d{i}" for i in range(DIMENSIONS)]
    schema = "row int, " + ", ".join(f"{name} float" for name in names)
    found = (docs.select("text").mapInArrow(sums, schema)
             .groupBy("row").agg(*(F.sum(name).cast("float").alias(name) for name in names)).toArrow())
    table = np.zeros((ROWS, DIMENSIONS), np.float32)
    if found.num_rows:
        table[found["row"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    table = np.sign(table) * np.log1p(np.abs(table))
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def share_of_different(rows: np.ndarray, block: int = 2000) -> float:
    """Share of different parts within blocks of a text, averaged over all its parts.

    Over a whole text the share would fall with its length alone.
    """
    return sum(len(np.unique(rows[at:at + block])) for at in range(0, len(rows), block)) / len(rows)


class PooledTexts:
    """Turns texts into the mean of their words' vectors, its spread, and two measures of length."""

    size = 2 * DIMENSIONS + 2

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.memo = vectors, None

    def __getstate__(self) -> dict:
        return {"vectors": self.vectors, "memo": None}

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        self.memo = self.memo or WordMemo(word_rows)
        out = np.zeros((batch.num_rows, self.size), np.float32)
        texts = ((at, rows) for at, rows in _rows_of_texts(iter([batch]), self.memo) if len(rows))
        for group in word_batches(texts, 1 << 17):
            at, sizes = np.array([a for a, _ in group]), np.array([len(r) for _, r in group])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            found = self.vectors[np.concatenate([r for _, r in group])]
            mean = np.add.reduceat(found, starts, axis=0) / sizes[:, None]
            square = np.add.reduceat(found * found, starts, axis=0) / sizes[:, None]
            spread = np.sqrt(np.maximum(square - mean * mean, 0))
            kinds = np.array([share_of_different(r) for _, r in group])
            out[at] = np.column_stack([mean, spread, np.log1p(sizes), kinds])
        return out


class QualityNetwork:
    """Two dense layers, trained with Adam; a temperature then makes the scores match held-back labels."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, hidden: int = 32,
                 epochs: int = 60, batch: int = 256, rate: float = 3e-3) -> None:
        random = np.random.default_rng(0)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        self.temperature = 1.0
        order = random.permutation(len(labels))
        tuning, fitting = order[:len(order) // 5], order[len(order) // 5:]
        w = [random.normal(0, np.sqrt(2 / features.shape[1]), (features.shape[1], hidden)), np.zeros(hidden),
             random.normal(0, np.sqrt(1 / hidden), (hidden, 1)), np.zeros(1)]
        moment, square, step = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w], 0
        x, y, weights = (features - self.mean) / self.scale, labels.astype(float), weights / weights.mean()
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(fitting), max(1, len(fitting) // batch)):
                inner = np.maximum(x[rows] @ w[0] + w[1], 0)
                error = (sigmoid((inner @ w[2] + w[3])[:, 0]) - y[rows])[:, None] * weights[rows, None] / len(rows)
                back = (error @ w[2].T) * (inner > 0)
                slopes = [x[rows].T @ back + 1e-4 * w[0], back.sum(axis=0), inner.T @ error + 1e-4 * w[2],
                          error.sum(axis=0)]
                step += 1
                for at, slope in enumerate(slopes):
                    moment[at] = 0.9 * moment[at] + 0.1 * slope
                    square[at] = 0.999 * square[at] + 0.001 * slope * slope
                    w[at] = w[at] - rate * (moment[at] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[at] / (1 - 0.999 ** step)) + 1e-8)
        self.layers = w
        if len(tuning):
            logits = self.logits(features[tuning])
            tried = np.geomspace(0.25, 8, 41)
            losses = [self._loss(logits / t, y[tuning], weights[tuning]) for t in tried]
            self.temperature = float(tried[int(np.argmin(losses))])

    @staticmethod
    def _loss(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
        return float((weights * (np.logaddexp(0, logits) - labels * logits)).mean())

    def logits(self, features: np.ndarray) -> np.ndarray:
        w = self.layers
        return (np.maximum(((features - self.mean) / self.scale) @ w[0] + w[1], 0) @ w[2] + w[3])[:, 0]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 6000) -> tuple[PooledTexts, QualityNetwork | None]:
    """Learn word vectors from all texts and the network from a bounded sample of labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); at most ``max_examples``
    rows of each value are used, weighted so that they stand for all. Without
    any labelled document there is no network.
    """
    pool = PooledTexts(word_vectors(docs))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["label"], batch["weight"], pa.array(list(pool(batch)))],
                                  ["label", "weight", "features"])

    sample = labelled_sample(labels, "quality", max_examples)
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
            .orderBy("doc_id", "text").select("text", "label", "weight")
            .mapInArrow(features, "label int, weight double, features array<float>").toArrow())
    if not rows.num_rows:
        return pool, None
    return pool, QualityNetwork(np.stack(rows["features"].to_numpy()), rows["label"].to_numpy(),
                                rows["weight"].to_numpy())


def score_quality(docs: DataFrame, pool: PooledTexts, network: QualityNetwork | None) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher is better) for each row.

    Null and empty texts are scored as texts without words. Without a network
    every score is 0.5. Other columns of ``docs`` are never read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network(pool(batch)).astype(float) if network else np.full(batch.num_rows, 0.5)
            yield pa.record_batch([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
