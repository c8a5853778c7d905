"""Approximate sketches for first looks at very many keys.

They read the clean lines (each line once), so a resend that carries other
field values than its first delivery does not leak into the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.operators.series import DATE, KEY, VALUE

RSD = 0.02


def approx_days_per_key(parsed: DataFrame) -> DataFrame:
    """Distinct need days per key from one bitmap of 4 KB per key (one partial aggregate).

    A bit stands for a day and for those 32,768 days (90 years) apart, so the
    count is exact unless dates lie that far from each other.

    A missing need date counts as one more day, as it forms its own group in
    the daily table.
    """
    has_null = F.max(F.when(F.col("need_date").isNull(), 1).otherwise(0))
    day = F.pmod(F.unix_date("need_date"), F.lit(1 << 15)).cast("long")
    return parsed.groupBy(KEY).agg(
        (F.bitmap_count(F.bitmap_construct_agg(day)) + has_null).cast("long").alias("n_approx"))


def approx_distinct_keys(parsed: DataFrame, rsd: float = RSD) -> DataFrame:
    """HyperLogLog estimates of distinct non-NULL keys and products."""
    return parsed.agg(F.approx_count_distinct(KEY, rsd).alias("keys_approx"),
                      F.approx_count_distinct("product_code", rsd).alias("products_approx"))


def approx_heavy_keys(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all delivered lines, with their counts.

    Counts come from one partial (map-side) aggregate, so a key with a third of
    the rows costs one counter per task; the total line count is a scalar
    aggregate broadcast to the per-key rows.
    """
    from demandseries.operators.joins import attach_scalar

    per_key = parsed.groupBy(KEY).agg(F.count(F.lit(1)).alias("lines_approx"))
    total = parsed.agg(F.count(F.lit(1)).alias("_total"))
    return (attach_scalar(per_key, total)
                   .filter(F.col("lines_approx") >= F.lit(share) * F.col("_total"))
                   .select(KEY, "lines_approx")
                   .orderBy(F.desc("lines_approx"), F.asc_nulls_first(KEY)))


def approx_winsor_bounds(filled: DataFrame, lower: float = 0.05, upper: float = 0.05,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate tail bounds per key with bounded memory (quantile sketch)."""
    return filled.groupBy(KEY).agg(
        F.percentile_approx(VALUE, lower, accuracy).alias("lo_approx"),
        F.percentile_approx(VALUE, 1.0 - upper, accuracy).alias("hi_approx"))


def approx_demand_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily demand per key."""
    q = F.percentile_approx(VALUE, [0.5, 0.9, 0.99], accuracy)
    return (daily.filter(F.col(DATE).isNotNull() & F.col(KEY).isNotNull())
                 .groupBy(KEY).agg(q.alias("_q"))
                 .select(KEY, F.col("_q")[0].alias("p50_approx"),
                         F.col("_q")[1].alias("p90_approx"), F.col("_q")[2].alias("p99_approx")))
