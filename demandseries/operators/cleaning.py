"""Outlier clipping, zero-as-missing imputation and sanity checks per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandseries.operators.series import DATE, KEY, VALUE


def _by(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def winsor_bounds(df: DataFrame, value_col: str = VALUE, lower: float = 0.05,
                  upper: float = 0.05, by=(KEY,)) -> DataFrame:
    """Exact clipping bounds per group at the given tail fractions.

    With the ``n`` values of a group sorted ascending (0-based), the lower bound
    is the value at ``floor(lower * n)`` and the upper bound the value at
    ``n - floor(upper * n) - 1``: the rule of the classic winsorize, which cuts
    ``floor(fraction * n)`` values from each tail. Both are read with
    ``percentile_disc`` (an exact, sort-free aggregate per group):
    ``ceil((1 - f) * n)`` from the other end is the same position.
    """
    keys = _by(by)
    lo_frac, hi_frac = 1.0 - float(lower), 1.0 - float(upper)
    v = f"`{value_col}`"
    lo = F.expr(f"percentile_disc({lo_frac!r}) WITHIN GROUP (ORDER BY {v} DESC)")
    hi = F.expr(f"percentile_disc({hi_frac!r}) WITHIN GROUP (ORDER BY {v})")
    counted = F.count(F.col(value_col)).alias("n")
    if keys:
        return df.groupBy(*keys).agg(counted, lo.alias("lower_bound"), hi.alias("upper_bound"))
    return df.agg(counted, lo.alias("lower_bound"), hi.alias("upper_bound"))


def winsorize(df: DataFrame, value_col: str = VALUE, lower: float = 0.05,
              upper: float = 0.05, by=(KEY,), fit_on: F.Column | None = None) -> DataFrame:
    """Clip each group's values to its ``winsor_bounds``.

    The bounds are window aggregates over the group, so no join is needed and a
    series already partitioned by key is clipped in place. NULL values stay NULL
    and do not count in ``n``. With ``fit_on`` (a boolean column) the bounds are
    computed from the rows where it holds only, and applied to all rows.
    """
    keys = _by(by)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    if fit_on is not None:
        df = df.withColumn("_fit_value", F.when(fit_on, F.col(value_col)))
        v = "`_fit_value`"
    else:
        v = f"`{value_col}`"
    lo = F.expr(f"percentile_disc({1.0 - float(lower)!r}) WITHIN GROUP (ORDER BY {v} DESC)").over(w)
    hi = F.expr(f"percentile_disc({1.0 - float(upper)!r}) WITHIN GROUP (ORDER BY {v})").over(w)
    col = F.col(value_col)
    out = df.withColumn(value_col, F.when(col.isNull(), col)
                        .otherwise(F.least(F.greatest(col, lo), hi)))
    return out.drop("_fit_value") if fit_on is not None else out


def series_window(key: str = KEY, date: str = DATE) -> Window:
    return Window.partitionBy(key).orderBy(date)


def rolling_mean(df: DataFrame, value_col: str = VALUE, window: int = 7,
                 out_col: str = "rolling_mean", key: str = KEY, date: str = DATE) -> DataFrame:
    """Trailing ``window``-day mean of each series, zero days counted as missing.

    Mean of the non-missing values among the day and the ``window - 1`` days
    before it; NULL when all of them are missing.
    """
    w = series_window(key, date).rowsBetween(-(window - 1), 0)
    return df.withColumn(out_col, F.avg(F.nullif(F.col(value_col), F.lit(0.0))).over(w))


def impute_moving_average(df: DataFrame, value_col: str = VALUE, window: int = 7,
                          key: str = KEY, date: str = DATE) -> DataFrame:
    """Treat zero days as missing, fill them with the trailing mean, then carry forward.

    The trailing mean reads the un-imputed values (one pass, not recursive).
    Days still missing after it (gaps longer than the window) take the last
    value before them; a leading gap stays NULL. Both windows share one
    partitioning and sort order.
    """
    w = series_window(key, date)
    raw = F.nullif(F.col(value_col), F.lit(0.0))
    mean = F.avg(raw).over(w.rowsBetween(-(window - 1), 0))
    imputed = df.withColumn("_imp", F.coalesce(raw, mean))
    return (imputed
            .withColumn(value_col, F.last("_imp", ignorenulls=True)
                        .over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_imp"))


def log_transform(df: DataFrame, value_col: str = VALUE) -> DataFrame:
    """``log(1 + x)`` of the value and its inverse ``exp(x) - 1`` (round trip)."""
    return (df.withColumn("log_demand", F.log1p(F.col(value_col)))
              .withColumn("restored_demand", F.expm1(F.col("log_demand"))))


def infinite_check(df: DataFrame) -> DataFrame:
    """One row per numeric column: any infinite value, NULL count, row count.

    NULL counts as not infinite. A single aggregate computes every column's
    counts; a generator then turns that one row into one row per column.
    """
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not numeric:
        return df.sparkSession.createDataFrame(
            [], "column_name string, has_infinite boolean, nulls bigint, rows bigint")
    aggs = []
    for i, c in enumerate(numeric):
        aggs.append(F.count(F.when(F.col(c).isin(float("inf"), float("-inf")), 1)).alias(f"i{i}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 (F.col(f"i{i}") > 0).alias("has_infinite"),
                                 F.col(f"n{i}").alias("nulls"))
                        for i, c in enumerate(numeric)])
    return (counted.select(F.inline(entries), "rows")
                   .select("column_name", "has_infinite", "nulls", "rows"))
