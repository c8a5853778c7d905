"""Sharding a corpus by best-fit-decreasing bin packing of indivisible groups."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandseries.llm.tables import numbered_within, saved


class RoomTree:
    """Open shards in a balanced search tree (a treap), ordered by the room they have left."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(0)

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        node = [(room, shard), self.random.random(), None, None]
        self.root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room that still holds ``size``."""
        node, found = self.root, None
        while node:
            if node[0][0] >= size:
                found, node = node[0], node[2]
            else:
                node = node[3]
        if found:
            low, rest = self._split(self.root, found)
            _, high = self._split(rest, (found[0], found[1] + 1))
            self.root = self._merge(low, high)
        return found

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            node[3] = low
            return node, high
        low, high = self._split(node[2], key)
        node[2] = high
        return low, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def pack_counted(sizes: Iterable[tuple[int, int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Best-fit decreasing for (size, class, count): ``count`` items of one size each.

    The tightest shard for an item stays the tightest for others of its size, so it takes as
    many as it holds at once. Opens a new shard where none has room; an item above ``capacity``
    gets one of its own. Returns (class, first, shard): the items of the class from the place
    ``first`` on, up to the next such place, go to that shard.
    """
    tree, placed, opened = RoomTree(), [], 0
    for size, kind, count in sorted(sizes, key=lambda x: (-x[0], x[1])):
        first = 0
        while first < count:
            if found := tree.take_tightest(size):
                room, shard = found
            else:
                room, shard, opened = max(capacity, size), opened, opened + 1
            placed.append((kind, first, shard))
            taken = min(count - first, room // size)
            first += taken
            tree.add(room - taken * size, shard)
    return placed


def best_fit_decreasing(sizes: Iterable[tuple[int, int]], capacity: int) -> dict[int, int]:
    """The shard of each (size, item), by best-fit decreasing."""
    return {item: shard for item, _, shard in pack_counted(((size, item, 1) for size, item in sizes), capacity)}


def even_shards(sizes: list[tuple[int, int, int]], n_shards: int, steps: int = 12) -> list[tuple[int, int, int]]:
    """Deal counted items into at most ``n_shards`` shards of sizes as equal as whole items allow.

    An item above an even share of what is left gets a shard of its own, so it doesn't raise
    the size of the others. The rest are packed best-fit decreasing at the smallest capacity
    for which the other shards are enough. Returns places as ``pack_counted`` does.
    """
    left, alone, own, rest = sum(size * count for size, _, count in sizes), 0, [], []
    for size, kind, count in sorted(sizes, key=lambda x: (-x[0], x[1])):
        first = 0
        while first < count and not rest and size * (n_shards - alone) > left:
            own.append((kind, first, alone))
            left, alone, first = left - size, alone + 1, first + 1
        if first < count:
            rest.append((size, kind, count, first))
    packed = _packed_evenly([(size, kind, count - first) for size, kind, count, first in rest], n_shards - alone, steps)
    moved = {kind: first for _, kind, _, first in rest}
    return own + [(kind, moved[kind] + first, alone + shard) for kind, first, shard in packed]


def _packed_evenly(sizes: list[tuple[int, int, int]], n_shards: int, steps: int) -> list[tuple[int, int, int]]:
    """Best-fit decreasing at the smallest capacity that needs at most ``n_shards`` shards."""
    def enough(placed: list[tuple[int, int, int]]) -> bool:
        return max(shard for _, _, shard in placed) < n_shards

    if not sizes:
        return []
    low = max(-(-sum(size * count for size, _, count in sizes) // n_shards), max(size for size, _, _ in sizes))
    if enough(found := pack_counted(sizes, low)):
        return found
    high = 2 * low  # every two shards hold more than one capacity, so this is enough
    best = pack_counted(sizes, high)
    for _ in range(steps):
        middle = (low + high) // 2
        if enough(found := pack_counted(sizes, middle)):
            best, high = found, middle
        else:
            low = middle
    return best


def _size_class(size: Column) -> Column:
    """``size`` rounded up to 11 binary digits: exact below 2,048, and at most 0.1 % more above."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - 10, F.lit(0)))
    return (F.ceil(size / step) * step).cast("long")


def shard_documents(docs: DataFrame, n_shards: int = 40, capacity: int | None = None, overhead: int = 16,
                    class_rows: int = 1_000_000) -> DataFrame:
    """Deal documents into ``n_shards`` shards of near equal bytes; equal texts stay together.

    With a ``capacity`` in bytes, ``n_shards`` is ignored: documents fill as few shards of that
    capacity as best-fit decreasing finds, and none is larger unless one group of equal texts is.

    Returns per row: ``doc_id``, ``size`` (UTF-8 bytes of the text and ``overhead``),
    ``text_crc32``, ``shard`` and ``slot``, a gapless number from 0 within the shard. Other
    columns of ``docs`` are left out. A null text counts as empty. Without a capacity, a group of
    equal texts that is larger than an even share fills a shard alone, and the others share the
    rest evenly. An empty table gives an empty result.

    Every group is packed by its size, rounded up by at most 0.1 %. The driver sees only how many
    groups have each such size: some thousand classes for any corpus. Classes of more than
    ``class_rows`` groups are split, so that no task numbers a whole large class.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(F.col("doc_id").cast("long"),
                             (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.md5(text).alias("copies_of")), "shard-rows")
    groups = saved(rows.groupBy("copies_of").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
                   .withColumn("class", _size_class(F.col("bytes"))), "shard-groups")
    parts = groups.groupBy("class").agg(F.ceil(F.count("*") / class_rows).alias("parts"))
    dealt = groups.join(F.broadcast(parts), "class").withColumn("part", F.pmod(F.xxhash64("copies_of"), "parts"))
    classes = dealt.groupBy("class", "part").agg(F.count("*").alias("n")).orderBy("class", "part").collect()

    counted = [(row["class"], at, row["n"]) for at, row in enumerate(classes)]
    places = pack_counted(counted, capacity) if capacity else even_shards(counted, n_shards)
    starts = docs.sparkSession.createDataFrame(
        [(classes[at]["class"], classes[at]["part"], first + 1, shard) for at, first, shard in places],
        "class long, part long, place int, starting int")
    in_class = Window.partitionBy("class", "part").orderBy("copies_of")
    so_far = Window.partitionBy("class", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    shards = saved(dealt.withColumn("place", F.row_number().over(in_class))
                   .join(F.broadcast(starts), ["class", "part", "place"], "left")
                   .select("copies_of", "copies", F.last("starting", ignorenulls=True).over(so_far).alias("shard")),
                   "shard-of-groups")

    # Groups of very many copies can't be many, so they join without a shuffle that would gather one in a task.
    is_common = F.col("copies") * 10_000 > rows.count()
    common, others = (shards.where(which).select("copies_of", "shard") for which in (is_common, ~is_common))
    placed = (rows.join(F.broadcast(common), "copies_of")
              .unionByName(rows.join(F.broadcast(common), "copies_of", "left_anti").join(others, "copies_of")))
    used = 1 + max((shard for _, _, shard in places), default=0)
    return (numbered_within(placed, "shard", ["doc_id", "text_crc32"], "slot", spread=max(1, 2560 // used))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
