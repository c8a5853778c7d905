"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.llm.words import labelled_sample, sigmoid, word_counts

BLOCK = 16


class BlockMaxIndex:
    """Inverted index over vectors of length 1 at most, in blocks of similar examples.

    A rare term has a posting list. A term of more than an eighth of the examples has a column of
    weights, and its largest weight in every block. The posting lists and these maxima bound the
    cosine of each example, so the columns are read only for examples that can still be among the
    ``k`` nearest. The result is exact.
    """

    def __init__(self, vectors: Iterable[dict[int, float]], n_terms: int) -> None:
        sizes, found = [], [(np.zeros(0, np.int32), np.zeros(0, np.float32))]
        for vector in vectors:
            sizes.append(len(vector))
            found.append((np.fromiter(vector, np.int32, len(vector)),
                          np.fromiter(vector.values(), np.float32, len(vector))))
        terms, weights = (np.concatenate(parts) for parts in zip(*found, strict=True))
        examples, self.size = np.repeat(np.arange(len(sizes)), sizes), len(sizes)

        common = np.flatnonzero(np.bincount(terms, minlength=n_terms) > self.size / 8)
        self.column = np.full(n_terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        columns = self.column[terms]
        table, shared = np.zeros((self.size, len(common) + 1), np.float32), columns >= 0
        table[examples[shared], columns[shared]] = weights[shared]
        # Examples with the same heaviest common word stand together, which keeps the bounds of blocks tight.
        self.examples = np.argsort(table.argmax(axis=1), kind="stable")
        self.common = table[self.examples]
        self.block_max = np.array([self.common[at:at + BLOCK].max(axis=0) for at in range(0, self.size, BLOCK)])

        rare = np.flatnonzero(~shared)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.places = np.argsort(self.examples)[examples[rare]].astype(np.int32)
        self.weights = weights[rare]
        self.starts = np.searchsorted(terms[rare], np.arange(n_terms + 1))

    def nearest(self, query: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above 0, and these; ties go to the first ones."""
        if not self.size or not query:
            return np.zeros(0, np.int64), np.zeros(0)
        terms, parts = np.fromiter(query, np.int64, len(query)), np.fromiter(query.values(), np.float32, len(query))
        columns = self.column[terms]
        common = np.zeros(self.common.shape[1], np.float32)
        common[columns[columns >= 0]] = parts[columns >= 0]
        terms, parts = terms[columns < 0], parts[columns < 0]
        starts = self.starts[terms]
        lengths = self.starts[terms + 1] - starts
        postings = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        scores = np.bincount(self.places[postings], self.weights[postings] * np.repeat(parts, lengths), self.size)

        bounds = scores + np.repeat(self.block_max @ common, BLOCK)[:self.size]
        least = 0.0
        if self.size > k:
            first = np.argpartition(-bounds, k - 1)[:k]
            least = (scores[first] + self.common[first] @ common).min()
        near = np.flatnonzero((bounds > 0) & (bounds >= least - 1e-6))
        cosines, examples = scores[near] + self._products(near, common), self.examples[near]
        best = np.lexsort((examples, -np.round(cosines, 6)))[:k]
        best = best[cosines[best] > 0]
        return examples[best], cosines[best]

    def _products(self, places: np.ndarray, common: np.ndarray) -> np.ndarray:
        if len(places) > self.size / 4:  # reading all rows in order is quicker than picking many
            return (self.common @ common)[places]
        return self.common[places] @ common


class TextWeights:
    """TF-IDF vectors over all words of a text, each of length 1.

    ``weights`` has the weight of each of ``words``, those of the examples. Each other word weighs
    ``rare``: no example shares it, but it counts for the length.
    """

    def __init__(self, words: pa.Array, weights: np.ndarray, rare: float) -> None:
        self.words, self.weights = words, np.append(weights, rare)

    def vectors(self, texts: pa.Array) -> Iterator[dict[int, float]]:
        """The weight of each known word of a text, by its number."""
        for n_texts, rows, codes, counts, words in word_counts(texts):
            numbers = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()[codes]
            parts = self.weights[numbers] * (1 + np.log(counts))
            parts /= np.sqrt(np.bincount(rows, parts * parts, n_texts))[rows]
            known = numbers >= 0
            edges = np.searchsorted(rows[known], np.arange(n_texts + 1)).tolist()
            numbers, parts = numbers[known].tolist(), parts[known].tolist()
            for start, end in pairwise(edges):
                yield dict(zip(numbers[start:end], parts[start:end], strict=True))


class Calibration:
    """Turns the votes for and against a label into its probability, by logistic regression.

    Votes far below 1, as of texts with hardly a word in common, differ little from none.
    """

    def __init__(self, votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1) -> None:
        x, share = self._inputs(votes), (weights @ labels + 0.5) / (weights.sum() + 1)
        weights = weights / weights.mean() if len(weights) else weights
        self.factors, penalty = np.array([np.log(share / (1 - share)), 0.0, 0.0]), ridge * np.array([0, 1, 1])

        def loss(factors: np.ndarray) -> float:
            z = x @ factors
            return weights @ (np.logaddexp(0, z) - labels * z) + penalty @ factors ** 2 / 2

        for _ in range(30):  # Newton's method; a step that overshoots is halved
            p = sigmoid(x @ self.factors)
            slope = x.T @ (weights * (labels - p)) - penalty * self.factors
            bend = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
            step, now = np.linalg.solve(bend, slope), loss(self.factors)
            while loss(self.factors + step) > now and np.abs(step).max() > 1e-9:
                step = step / 2
            self.factors = self.factors + step

    def _inputs(self, votes: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(votes)), np.log1p(votes)])

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(self._inputs(votes) @ self.factors)


class ToxicityModel:
    """Labelled examples in a search index, and what the votes of the nearest ones mean.

    ``examples`` has doc_id, label, weight (the rows that it stands for), and the words and parts of
    its vector. To calibrate the votes, each example is judged by all others.
    """

    def __init__(self, weights: TextWeights, examples: pa.Table, neighbours: int) -> None:
        self.weights, self.neighbours = weights, neighbours
        self.ids, self.labels = examples["doc_id"].to_numpy(), examples["label"].to_numpy()
        self.tells_apart = set(self.labels.tolist()) == {0, 1}
        self.index = BlockMaxIndex(_vectors(examples), len(weights.words))
        votes = np.array([self.votes(vector, leave_out=at)[0] for at, vector in enumerate(_vectors(examples))])
        self.calibration = Calibration(votes.reshape(-1, 2), self.labels.astype(float), examples["weight"].to_numpy())

    def votes(self, vector: dict[int, float], leave_out: int = -1) -> tuple[np.ndarray, list[int]]:
        """Summed cosines of the nearest clean and toxic examples, and the ids of the toxic ones."""
        near, cosines = self.index.nearest(vector, self.neighbours + (leave_out >= 0))
        others = np.flatnonzero(near != leave_out)[:self.neighbours]
        near, cosines = near[others], cosines[others]
        return (np.bincount(self.labels[near], cosines, minlength=2), self.ids[near[self.labels[near] == 1]].tolist())

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Probability of the toxic label for each text, and up to five examples that say so."""
        found = [self.votes(vector) for vector in self.weights.vectors(texts)]
        return (self.calibration.probability(np.array([votes for votes, _ in found]).reshape(-1, 2)),
                [ids[:5] for _, ids in found])


def _vectors(examples: pa.Table) -> Iterator[dict[int, float]]:
    for words, parts in zip(examples["words"], examples["parts"], strict=True):
        yield dict(zip(words.as_py(), parts.as_py(), strict=True))


def _example_words(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """All words of the examples, and how much more each one weighs for standing in toxic ones.

    This is its relevance frequency: the logarithm of 2 plus the word's share of the toxic examples
    over its share of the clean ones. It is never below 1, so every word counts.
    """
    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for n_texts, rows, codes, _, words in word_counts(batch["text"]):
                toxic = np.bincount(codes, labels[:n_texts][rows], len(words)).astype(np.int64)
                labels = labels[n_texts:]
                yield pa.record_batch([words, pa.array(np.bincount(codes, minlength=len(words)) - toxic),
                                       pa.array(toxic)], ["word", "clean", "toxic"])

    sizes = {row["label"]: row["n"] for row in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return pa.array([], pa.string()), np.zeros(0)
    found = (examples.select("text", "label").mapInArrow(presence, "word string, clean long, toxic long")
             .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where("word <> ''").toArrow().sort_by("word"))
    # The part of a single example keeps words that one of the labels lacks from weighing without bound.
    least = 1 / max(sizes.values())
    toxic, clean = (found[kind].to_numpy() / sizes[label] + least for label, kind in ((1, "toxic"), (0, "clean")))
    return found["word"].combine_chunks(), np.log2(2 + toxic / clean)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 4000, neighbours: int = 15) -> ToxicityModel:
    """Fit on at most ``max_examples`` labelled documents of each label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). How rare a word of the examples is, is counted
    over all of ``docs``. Without examples of both labels every text gets the share of toxic labels.
    """
    sample = labelled_sample(labels, "toxic", max_examples)
    examples = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
                .dropDuplicates(["doc_id"]))
    words, relevance = _example_words(examples)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words) + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for n_texts, _, codes, _, own in word_counts(batch["text"]):
                numbers = pc.fill_null(pc.index_in(own, words), -1).to_numpy()
                seen[numbers[numbers >= 0]] += np.bincount(codes, minlength=len(own))[numbers >= 0]
                seen[-1] += n_texts
        found = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(seen[found])], ["word", "n"])

    counted = (docs.select("text").mapInArrow(frequencies, "word int, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    in_docs = np.zeros(len(words) + 1)
    in_docs[counted["word"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + in_docs[-1]) / (1 + in_docs[:-1])) + 1
    weights = TextWeights(words, idf * relevance, rare=(np.log((1 + in_docs[-1]) / 2) + 1) * np.log2(3))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(weights.vectors(batch["text"]))
            yield pa.record_batch([batch["doc_id"], batch["label"], batch["weight"],
                                   pa.array([list(v) for v in found], pa.list_(pa.int32())),
                                   pa.array([list(v.values()) for v in found], pa.list_(pa.float32()))],
                                  ["doc_id", "label", "weight", "words", "parts"])

    known = (examples.select("doc_id", "text", "label", "weight").mapInArrow(
        vectors, "doc_id long, label int, weight double, words array<int>, parts array<float>").toArrow())
    return ToxicityModel(weights, known.sort_by("doc_id"), neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``evidence`` for each row.

    ``evidence`` lists up to five toxic examples that are nearest. Null and empty
    texts get the score of a text that is like no example. Other columns of
    ``docs`` are never read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = model.score(batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64()),
                                   pa.array(evidence, pa.list_(pa.int64()))],
                                  ["doc_id", "score", "evidence"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double, evidence array<bigint>"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``threshold``.

    A model without examples of both labels can't tell texts apart, so all rows stay.
    """
    if not model.tells_apart:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch["text"])[0] < threshold, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
