"""Lag features, next-day targets, train/test split and per-series scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandseries.operators.series import DATE, KEY, VALUE

N_LAGS = 8
TEST_DAYS = 10
FEATURES = [VALUE] + [f"lag_{i}" for i in range(1, N_LAGS + 1)]


def lag_names(n: int = N_LAGS) -> list[str]:
    return [f"lag_{i}" for i in range(1, n + 1)]


def add_lags(df: DataFrame, n: int = N_LAGS, value_col: str = VALUE,
             drop_incomplete: bool = True) -> DataFrame:
    """Add ``lag_1..lag_n`` (the value 1..n rows earlier in the same series).

    With ``drop_incomplete`` rows with any missing value or lag are dropped: the
    first ``n`` rows of each series and its leading missing days.
    """
    w = Window.partitionBy(KEY).orderBy(DATE)
    out = df.select(*df.columns,
                    *[F.lag(value_col, i).over(w).alias(f"lag_{i}") for i in range(1, n + 1)])
    if drop_incomplete:
        out = out.na.drop(subset=[value_col] + lag_names(n))
    return out


def add_target(df: DataFrame, horizon: int = 1, value_col: str = VALUE,
               target_col: str = "y", drop_incomplete: bool = True) -> DataFrame:
    """Attach the value ``horizon`` rows ahead as the target ``y``."""
    w = Window.partitionBy(KEY).orderBy(DATE)
    out = df.withColumn(target_col, F.lead(value_col, horizon).over(w))
    if drop_incomplete:
        out = out.filter(F.col(target_col).isNotNull())
    return out


def split_last(df: DataFrame, days: int = TEST_DAYS, min_train: int = 1) -> DataFrame:
    """Mark the last ``days`` rows of each series as test rows.

    Adds ``row_in_series`` (1-based), ``n_rows`` and ``is_test``. Series with
    fewer than ``days + min_train`` rows cannot be scored and are removed
    (``skipped_series`` reports them). Counting and numbering share one
    ascending window, so no second sort is needed.
    """
    w = Window.partitionBy(KEY).orderBy(DATE)
    whole = Window.partitionBy(KEY)
    out = (df.withColumn("row_in_series", F.row_number().over(w).cast("long"))
             .withColumn("n_rows", F.count(F.lit(1)).over(whole)))
    out = out.filter(F.col("n_rows") >= days + min_train)
    return out.withColumn("is_test", F.col("row_in_series") > F.col("n_rows") - days)


def scale_per_key(df: DataFrame, features: list[str] | None = None,
                  target: str | None = None, target_from: str = VALUE) -> DataFrame:
    """Standardise features with each series' own training mean and population deviation.

    Statistics come from the training rows only (``is_test`` false) and are
    applied to all rows; a constant feature (deviation 0) is divided by 1.
    With ``target`` set, it is scaled with the statistics of ``target_from``
    (the target is the same quantity one day later). Adds ``scaled_<col>``
    columns and ``mean_<col>`` / ``std_<col>`` for the inverse.
    """
    feats = list(features or FEATURES)
    whole = Window.partitionBy(KEY)
    out = df
    for c in feats:
        train_v = F.when(~F.col("is_test"), F.col(c))
        out = (out.withColumn(f"mean_{c}", F.avg(train_v).over(whole))
                  .withColumn(f"std_{c}", F.stddev_pop(train_v).over(whole)))
        std = F.when(F.col(f"std_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{c}"))
        out = out.withColumn(f"scaled_{c}", (F.col(c) - F.col(f"mean_{c}")) / std)
    if target:
        std = F.when(F.col(f"std_{target_from}") == 0, F.lit(1.0)) \
               .otherwise(F.col(f"std_{target_from}"))
        out = out.withColumn(f"scaled_{target}", (F.col(target) - F.col(f"mean_{target_from}")) / std)
    return out


def stack_horizons(prepared: DataFrame, horizons: int = 10, days: int = TEST_DAYS) -> DataFrame:
    """Supervised rows for every horizon ``h = 1..horizons``, stacked as rows.

    For horizon ``h`` the target ``y`` is the value ``h`` days ahead; rows
    without it are dropped, the last ``days`` remaining rows are test rows and
    series with fewer than ``days + 1`` rows are left out. Horizons share the
    series partitioning, so windows by key and horizon need no new exchange.
    """
    w = Window.partitionBy(KEY).orderBy(DATE)
    ahead = prepared.select(*prepared.columns,
                            *[F.lead(VALUE, h).over(w).alias(f"_y{h}") for h in range(1, horizons + 1)])
    targets = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_y{h}").alias("y"))
                        for h in range(1, horizons + 1)])
    stacked = (ahead.select(*prepared.columns, F.explode(targets).alias("_t"))
                       .select(*prepared.columns, "_t.horizon", "_t.y")
                       .filter(F.col("y").isNotNull()))
    wh = Window.partitionBy(KEY, "horizon").orderBy(DATE)
    whole = Window.partitionBy(KEY, "horizon")
    return (stacked.withColumn("row_in_series", F.row_number().over(wh).cast("long"))
                   .withColumn("n_rows", F.count(F.lit(1)).over(whole))
                   .filter(F.col("n_rows") >= days + 1)
                   .withColumn("is_test", F.col("row_in_series") > F.col("n_rows") - days))
