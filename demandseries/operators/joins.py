"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every executor as a broadcast side.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_row_count(df: DataFrame, limit: int) -> int:
    """Rows of ``df`` counted up to ``limit + 1``; stops early on large inputs."""
    return df.limit(limit + 1).count()


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only if it is proven small.

    The small side is counted (up to ``max_rows + 1``) first. Within the bound
    it is broadcast, which avoids shuffling ``big``; beyond it the join is left
    to the planner (sort-merge with adaptive skew handling).
    """
    if bounded_row_count(small, max_rows) <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def attach_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast through a constant join key, so ``df`` is
    neither shuffled nor gathered into one task.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(scalar.limit(1).withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "inner").drop("_one")
