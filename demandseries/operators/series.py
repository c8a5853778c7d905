"""Daily series: totals per key and day, ranking, calendar filling.

Series tables use the column names ``model_key``, ``date`` and
``order_demand``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY, DATE, VALUE = "model_key", "date", "order_demand"

# Calendar every kept series is put on: the span over which the order feed
# is complete at both ends.
CALENDAR_START = "2012-01-05"
CALENDAR_END = "2016-12-28"


def daily_series(lines: DataFrame, key_col: str = KEY, date_col: str = "need_date",
                 value_col: str = "demand") -> DataFrame:
    """Total demand per series key and day; a NULL quantity counts as 0.

    A hash aggregate with a partial (map-side) step, so a product holding a large
    share of all lines is reduced to one row per key and day inside each task
    before anything is shuffled.
    """
    return (lines.groupBy(F.col(key_col).alias(KEY), F.col(date_col).alias(DATE))
                 .agg(F.sum(F.coalesce(F.col(value_col), F.lit(0.0))).alias(VALUE)))


def days_per_key(daily: DataFrame) -> DataFrame:
    """Number of order days (rows of the daily table) of each key."""
    return daily.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))


def top_keys(daily: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` keys with the most order days; ties go to the smaller key.

    The NULL key (lines with a missing key part) competes like any other and
    sorts first among ties. Planned as a bounded top-k (``TakeOrderedAndProject``),
    not a global sort.
    """
    return days_per_key(daily).orderBy(F.desc("n"), F.asc_nulls_first(KEY)).limit(k)


def ranked_keys(daily: DataFrame, k: int = 30) -> DataFrame:
    """``top_keys`` with ``place`` = 1..k in ranking order.

    The numbering window has no partition key, but it runs over the at most
    ``k`` rows the bounded top-k left, so it is a tiny single task.
    """
    order = Window.orderBy(F.desc("n"), F.asc_nulls_first(KEY))
    return (top_keys(daily, k)
            .select(F.row_number().over(order).cast("int").alias("place"), KEY, "n"))


def keep_top_series(daily: DataFrame, k: int = 30) -> DataFrame:
    """Daily rows of the ``k`` busiest keys.

    The key list has at most ``k`` rows, so it is broadcast. A NULL key can take
    a place in the ranking but never matches in the join.
    """
    top = top_keys(daily, k).select(KEY)
    return daily.join(F.broadcast(top), KEY, "inner")


def series_date_range(daily: DataFrame) -> DataFrame:
    """Range check per non-NULL key of a daily table with a ``lines`` column.

    First and last non-NULL order day, number of distinct order days, lines
    without a readable date and total demand, in one aggregate.
    """
    dated = F.col(DATE).isNotNull()
    return (daily.filter(F.col(KEY).isNotNull())
                 .groupBy(KEY)
                 .agg(F.min(DATE).alias("first_date"),
                      F.max(DATE).alias("last_date"),
                      F.count_distinct(F.col(DATE)).alias("days"),
                      F.coalesce(F.sum(F.when(~dated, F.col("lines"))),
                                 F.lit(0).cast("long")).alias("null_date_lines"),
                      F.sum(VALUE).alias("total_demand")))


def distinct_keys(daily: DataFrame) -> DataFrame:
    """Distinct non-NULL keys with ``ordinal`` = 1-based position in key order."""
    keys = daily.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    return keys.select(F.row_number().over(Window.orderBy(KEY)).cast("int").alias("ordinal"), KEY)


def single_series(daily: DataFrame, key: str) -> DataFrame:
    """One series by key, ordered by date (a filter the scan can push down)."""
    return daily.filter(F.col(KEY) == F.lit(key)).select(DATE, VALUE).orderBy(DATE)


def _as_date(d) -> F.Column:
    if isinstance(d, (dt.date, dt.datetime)):
        d = d.strftime("%Y-%m-%d")
    return F.to_date(F.lit(d))


def fill_calendar(daily: DataFrame, start=CALENDAR_START, end=CALENDAR_END,
                  fill: float = 0.0, extra_keys: list[str] | None = None) -> DataFrame:
    """Put every non-NULL key on the closed daily calendar ``start..end``.

    ``daily`` has one row per key and day. Days without orders get ``fill``; days
    outside the calendar are dropped. A key whose days are all NULL or outside the
    calendar gets ``fill`` on every day. Each order day is followed by the empty days up to
    the next one, so the days need no second aggregate. The result is hash-partitioned
    by key, which the series windows that follow reuse without another exchange.
    ``extra_keys`` lists columns that are constant per key and carried along.
    """
    extra = list(extra_keys or [])
    start_c, end_c = _as_date(start), _as_date(end)
    order_days = daily.filter(F.col(KEY).isNotNull()).select(
        KEY, *extra, F.when(F.col(DATE).between(start_c, end_c), F.col(DATE)).alias("_day"), F.col(VALUE).cast("double").alias("_value"))
    by_day = Window.partitionBy(KEY).orderBy("_day")  # days outside the calendar are NULL and come first
    last = F.lead(F.lit(1)).over(by_day).isNull()
    first = F.lag("_day").over(by_day).isNull()
    since = F.when(F.col("_day").isNull(), F.when(last, start_c)).otherwise(F.when(first, start_c).otherwise(F.col("_day")))
    until = F.when(last, end_c).otherwise(F.date_sub(F.lead("_day").over(by_day), 1))
    runs = (order_days.select("*", since.alias("_since"), until.alias("_until"))
            .where(F.col("_since").isNotNull()))
    days = runs.select(KEY, *extra, "_day", "_value", F.explode(F.sequence("_since", "_until", F.expr("interval 1 day"))).alias(DATE))
    return days.select(KEY, *extra, DATE, F.coalesce(F.when(F.col(DATE) == F.col("_day"), F.col("_value")), F.lit(float(fill))).alias(VALUE))


# Demand-pattern cut-offs of Syntetos, Boylan and Croston (2005): average
# interval between demands 1.32 days, squared coefficient of variation 0.49.
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49


def demand_pattern_profile(daily: DataFrame) -> DataFrame:
    """How regularly and how evenly each series key is ordered.

    Over the days from a key's first to its last order day: ``order_days``
    (days with positive demand), ``zero_share`` (share of the other days),
    ``mean_interval`` (average days between consecutive order days, the
    ADI: (last - first) / (order days - 1); NULL for a single order day) and
    ``cv2`` (squared coefficient of variation of the positive daily totals).
    ``demand_class`` is smooth, erratic, intermittent or lumpy by the two
    cut-offs (NULL with a single order day); it tells which forecaster suits
    a series before any model runs.

    One aggregate over the daily table (already one row per key and day, so a
    key holding many lines costs at most one row per day here).
    """
    ordered = daily.filter(F.col(KEY).isNotNull() & F.col(DATE).isNotNull()
                           & (F.col(VALUE) > 0))
    per_key = ordered.groupBy(KEY).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("order_days"),
        F.avg(VALUE).alias("_mean"),
        F.var_pop(VALUE).alias("_var"))
    span = F.datediff("last_date", "first_date") + 1
    adi = F.when(F.col("order_days") > 1,
                 (F.datediff("last_date", "first_date")) / (F.col("order_days") - 1))
    cv2 = F.col("_var") / (F.col("_mean") * F.col("_mean"))
    out = per_key.select(KEY, "first_date", "last_date", "order_days",
                         (1 - F.col("order_days") / span).alias("zero_share"),
                         adi.alias("mean_interval"), cv2.alias("cv2"))
    frequent = F.col("mean_interval") < ADI_CUTOFF
    even = F.col("cv2") < CV2_CUTOFF
    return out.withColumn(
        "demand_class",
        F.when(F.col("mean_interval").isNull(), F.lit(None).cast("string"))
         .when(frequent & even, F.lit("smooth"))
         .when(frequent, F.lit("erratic"))
         .when(even, F.lit("intermittent"))
         .otherwise(F.lit("lumpy")))
