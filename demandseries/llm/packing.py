"""Packing tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.llm.tables import numbered_within, saved
from demandseries.llm.tokens import encoded

#: A pattern is what one sequence holds, as (length, copies) from the longest piece down.
Pattern = tuple[tuple[int, int], ...]

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _best_fills(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack for every capacity; ``values[l]`` prices a piece of length l.

    Returns for each capacity how much of it the most valuable filling uses, and
    the last piece of that filling (0 if it is empty).
    """
    lengths = np.flatnonzero(values)
    prices, best = values[lengths], np.zeros(len(values))
    fits = np.searchsorted(lengths, np.arange(len(values)), side="right")
    used, last = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for capacity in range(1, len(values)):
        best[capacity], used[capacity] = best[capacity - 1], used[capacity - 1]
        if n := fits[capacity]:
            worth = prices[:n] + best[capacity - lengths[:n]]
            top = worth.argmax()
            if worth[top] > best[capacity]:
                best[capacity], used[capacity], last[capacity] = worth[top], capacity, lengths[top]
    return used, last


def _filled(first: int, used: np.ndarray, last: np.ndarray) -> Pattern:
    """The pattern of a piece of length ``first`` and the best filling of what it leaves."""
    copies, room = defaultdict(int, {first: 1}), used[len(used) - 1 - first]
    while room:
        copies[int(last[room])] += 1
        room = used[room - last[room]]
    return tuple(sorted(copies.items(), reverse=True))


def fractional_patterns(counts: np.ndarray, rounds: int = 12, rate: float = 1.0) -> dict[Pattern, float]:
    """Solve the linear program over patterns by multiplicative weights.

    ``counts[l]`` is the number of pieces of length l; the last index is the
    sequence length. Each round has to cover one more share of every count. It
    prices the lengths, finds the best filling for them, and gives lengths that
    lag behind a pattern with that filling. Lengths that got too little then
    become dearer, those that got too much cheaper. Returns how often to use
    each pattern.
    """
    lengths = np.flatnonzero(counts)
    price = np.arange(len(counts), dtype=float) * (counts > 0)
    covered, uses = np.zeros(len(counts)), defaultdict(float)
    for done in range(1, rounds + 1):
        (used, last), due = _best_fills(price), counts * (done / rounds)
        for length in lengths[::-1].tolist():
            if (missing := due[length] - covered[length]) > 1e-9:
                pattern = _filled(length, used, last)
                times = missing / dict(pattern)[length]
                uses[pattern] += times
                for part, copies in pattern:
                    covered[part] += times * copies
        price[lengths] *= np.exp(rate * np.clip(1 - covered[lengths] / due[lengths], -1, 1))
        price[lengths] = np.clip(price[lengths], lengths * 0.5, lengths * 2.0)
    return uses


def _best_fit(counts: np.ndarray) -> dict[Pattern, int]:
    """Best-fit decreasing on counts: equal pieces go to equally filled sequences at once."""
    size = len(counts) - 1
    by_room: list[dict[Pattern, int]] = [defaultdict(int) for _ in range(size + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        by_room[size][()] = left  # as many empty sequences as could be needed
        for room in range(length, size + 1):
            while left and by_room[room]:
                pattern, there = by_room[room].popitem()
                copies = min(room // length, left)
                times = min(there, left // copies)
                if times < there:
                    by_room[room][pattern] += there - times
                by_room[room - copies * length][(*pattern, (length, copies))] += times
                left -= times * copies
            if not left:
                break
        by_room[size].clear()
    out: dict[Pattern, int] = defaultdict(int)
    for patterns in by_room:
        for pattern, times in patterns.items():
            out[pattern] += times
    return out


def _rounded(counts: np.ndarray, uses: dict[Pattern, float], share: float) -> dict[Pattern, int]:
    """Take ``share`` of the full patterns' uses as whole numbers and pack the rest best-fit."""
    left, plan = counts.astype(np.int64), defaultdict(int)
    for pattern, times in sorted(uses.items(), key=lambda item: (-item[1], item[0])):
        if sum(length * copies for length, copies in pattern) < len(counts) - 1:
            continue  # a sequence with room left is for the last step, which has small pieces to fill it
        if whole := min(int(times * share), *(int(left[length]) // copies for length, copies in pattern)):
            plan[pattern] += whole
            for length, copies in pattern:
                left[length] -= whole * copies
    for pattern, times in _best_fit(left).items():
        plan[pattern] += times
    return dict(plan)


def packing_plan(counts: np.ndarray) -> dict[Pattern, int]:
    """Patterns and how often to use each, so that every piece has exactly one place.

    The fractional solution is rounded in a few ways, from taking all of it to
    taking a small part, and the plan with the fewest sequences is kept. Work and
    memory depend on the sequence length, not on the number of pieces.
    """
    uses = fractional_patterns(counts)
    plans = (_rounded(counts, uses, share) for share in (1.0, 0.9, 0.7, 0.4, 0.2))
    return min(plans, key=lambda plan: sum(plan.values()))


class Places:
    """Finds the place of the n-th piece of a length in a packing plan."""

    def __init__(self, plan: dict[Pattern, int]) -> None:
        used, rows, sequence = defaultdict(int), [], 0
        for pattern, times in plan.items():
            offset = 0
            for length, copies in pattern:
                rows.append((length, used[length], copies, sequence, offset))
                used[length] += times * copies
                offset += length * copies
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = (table[:, 0] << 48) + table[:, 1]
        self.first, self.copies, self.sequence, self.offset = table[:, 1:].T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset; ``rank`` counts the pieces of each length from 0."""
        at = np.searchsorted(self.keys, (length << 48) + rank, side="right") - 1
        turn, copy = np.divmod(rank - self.first[at], self.copies[at])
        return self.sequence[at] + turn, self.offset[at] + copy * length


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what is longer than a sequence.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``. A null text counts as empty and gives the end id alone.
    """
    end, size = struct.pack("<I", end_id), 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, ids in encoded(rows, tokenizer_file):
                ids += end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    for column, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)),
                                             strict=True):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(out, types, strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, _PIECES))


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Give each piece of each document a place in a sequence.

    Returns the columns of ``token_pieces`` and ``sequence_id`` (from 0, gapless)
    and ``offset``, where the piece starts in its sequence. Repeated rows are
    packed as often as they stand there; an empty table gives an empty result.
    Only the counts of the lengths reach the driver. Pieces of a length are
    numbered in parallel, and the plan maps these numbers to places.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, sequence_tokens, end_id), "pieces")
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places, columns = Places(packing_plan(counts)), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.record_batch([*(batch[name] for name in columns), pa.array(sequence), pa.array(offset)],
                                  [*columns, "sequence_id", "offset"])

    ranked = numbered_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank", spread=64)
    return ranked.mapInArrow(place, _PIECES + ", sequence_id long, offset long")
