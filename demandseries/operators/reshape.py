"""Wide tables and calendar roll-ups of daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.operators.series import DATE, KEY, VALUE


def pivot_wide(daily: DataFrame, keys: list[str]) -> DataFrame:
    """One row per day and one column per key (mean demand, NULL when absent).

    The columns are named ``k1``, ``k2`` and so on in the order of ``keys``, so keys
    that differ only in case, or hold a backtick, are no trouble.
    """
    columns = [F.avg(F.when(F.col(KEY) == F.lit(key), F.col(VALUE))).alias(f"k{place}")
               for place, key in enumerate(keys, start=1)]
    days = daily.filter(F.col(KEY).isNotNull()).groupBy(DATE)
    return (days.agg(*columns) if columns else days.agg(F.count("*")).select(DATE)).orderBy(DATE)


def weekly_totals(daily: DataFrame) -> DataFrame:
    """Demand per key and Monday-to-Sunday week (``week`` is the Monday).

    ``days`` counts the input days of each week, so on a calendar-filled series
    the weeks cut by the calendar's ends show fewer than seven.
    """
    week = F.date_trunc("week", F.col(DATE)).cast("date")
    return (daily.filter(F.col(DATE).isNotNull())
                 .groupBy(KEY, week.alias("week"))
                 .agg(F.sum(VALUE).alias(VALUE), F.count(F.lit(1)).alias("days")))

