"""Baseline forecasts and their scores per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandseries.functions.metrics import abs_pct_error, squared_error
from demandseries.operators.cleaning import winsorize
from demandseries.operators.series import DATE, KEY, VALUE


def baseline_forecasts(split: DataFrame, target: str = "y") -> DataFrame:
    """Persistence and average forecasts for every test row.

    Persistence predicts tomorrow = today (``order_demand`` of the row);
    average predicts the mean ``order_demand`` of the series' training rows,
    computed by a window over the series (no join).
    """
    whole = Window.partitionBy(KEY)
    train_mean = F.avg(F.when(~F.col("is_test"), F.col(VALUE))).over(whole)
    return (split.withColumn("y_average", train_mean)
                 .filter(F.col("is_test"))
                 .select(KEY, DATE, VALUE, F.col(target).alias("y"),
                         F.col(VALUE).alias("y_persistence"), "y_average"))


def seasonal_baseline_forecasts(split: DataFrame, season: int = 7,
                                 target: str = "y") -> DataFrame:
    """Persistence, average and seasonal-naive forecasts for every test row.

    The seasonal-naive forecast of the next day is the demand one ``season``
    earlier, i.e. the row's ``lag_<season - 1>`` (same weekday last week for
    ``season=7``). It reads a lag already on the row, so it adds no window.
    """
    lag = f"lag_{season - 1}"
    if lag not in split.columns:
        raise ValueError(f"season {season} needs column {lag}")
    whole = Window.partitionBy(KEY)
    train_mean = F.avg(F.when(~F.col("is_test"), F.col(VALUE))).over(whole)
    return (split.withColumn("y_average", train_mean)
                 .filter(F.col("is_test"))
                 .select(KEY, DATE, F.col(target).alias("y"),
                         F.col(VALUE).alias("y_persistence"), "y_average",
                         F.col(lag).alias("y_seasonal")))


def score_forecasts(forecasts: DataFrame, models: list[str],
                    metrics: tuple[str, ...] = ("mape", "rmse"), by=(KEY,),
                    extra_aggs: list | None = None) -> DataFrame:
    """MAPE (fraction, +inf when an actual is 0) and RMSE per group and model.

    ``forecasts`` holds the actual ``y`` and one ``y_<model>`` column per model.
    All scores come from one hash aggregate.
    """
    aggs = []
    for m in models:
        if "mape" in metrics:
            aggs.append(F.avg(abs_pct_error("y", f"y_{m}")).alias(f"mape_{m}"))
        if "rmse" in metrics:
            aggs.append(F.sqrt(F.avg(squared_error("y", f"y_{m}"))).alias(f"rmse_{m}"))
    return forecasts.groupBy(*by).agg(*aggs, *(extra_aggs or []))


def score_baselines(split: DataFrame) -> DataFrame:
    """MAPE and RMSE of the persistence and average forecasts per series."""
    scores = score_forecasts(baseline_forecasts(split), ["average", "persistence"])
    return scores.select(KEY, "mape_average", "mape_persistence",
                         "rmse_average", "rmse_persistence")


def score_summary(scores: DataFrame, columns: dict[str, float]) -> DataFrame:
    """Summary of score columns over all series, one row per score column.

    For each column (``forecaster`` is its name without the ``mape_`` or
    ``rmse_`` prefix): the number of series, the raw mean, the mean after
    clipping the upper tail by the given fraction (no lower clip) rounded
    half-to-even to 3 places, the median and the worst (max) value. The columns are
    stacked into one long table so a single aggregate per column does all of it.
    """
    stacked = None
    for col, upper in columns.items():
        part = scores.select(F.lit(col).alias("score"), F.lit(float(upper)).alias("upper_clip"),
                             F.col(col).cast("double").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.filter(F.col("value").isNotNull())
    clipped_parts = []
    for col, upper in columns.items():
        one = stacked.filter(F.col("score") == col)
        clipped_parts.append(winsorize(one, "value", lower=0.0, upper=upper, by=["score"])
                             .withColumnRenamed("value", "clipped"))
    clipped = clipped_parts[0]
    for p in clipped_parts[1:]:
        clipped = clipped.unionByName(p)
    clipped_mean = clipped.groupBy("score").agg(F.avg("clipped").alias("clipped_mean"))
    raw = stacked.groupBy("score", "upper_clip").agg(
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.max("value").alias("worst"),
        F.count(F.lit(1)).alias("n_series"))
    forecaster = F.regexp_replace(F.col("score"), "^(mape|rmse)_", "")
    return (raw.join(clipped_mean, "score", "inner")
               .select(forecaster.alias("forecaster"), F.col("n_series").alias("n_keys"),
                       F.col("mean").alias("raw_mean"),
                       F.bround("clipped_mean", 3).alias("clipped_mean"), "median", "worst"))


def multi_horizon_baseline_scores(prepared: DataFrame, horizons: int = 10,
                                  days: int = 10) -> DataFrame:
    """Baseline MAPE and RMSE per series and horizon ``h = 1..horizons``.

    See ``features.stack_horizons`` for the per-horizon split; the average
    forecast is the mean ``order_demand`` of each horizon's training rows.
    """
    from demandseries.operators.features import stack_horizons

    split = stack_horizons(prepared, horizons, days)
    whole = Window.partitionBy(KEY, "horizon")
    fc = (split.withColumn("y_average",
                           F.avg(F.when(~F.col("is_test"), F.col(VALUE))).over(whole))
               .filter("is_test")
               .withColumn("y_persistence", F.col(VALUE)))
    return score_forecasts(fc, ["average", "persistence"], by=(KEY, "horizon"))


def score_histogram(scores: DataFrame, columns: list[str], width: float = 0.25,
                    last_bucket: int = 40) -> DataFrame:
    """Number of series per score bucket, for each score column.

    Bucket ``b`` holds scores in ``[width * b, width * (b + 1))``; scores of
    ``width * last_bucket`` or more share bucket ``last_bucket``. Only buckets
    holding a series are listed. ``forecaster`` is the column name without its
    ``mape_`` or ``rmse_`` prefix.
    """
    stacked = None
    for c in columns:
        name = c.split("_", 1)[1] if c.startswith(("mape_", "rmse_")) else c
        part = scores.select(F.lit(name).alias("forecaster"), F.col(c).cast("double").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    capped = F.when(F.col("value") >= F.lit(width * last_bucket), F.lit(last_bucket)).otherwise(
        F.floor(F.col("value") / F.lit(width)))
    return (stacked.filter(F.col("value").isNotNull())
                   .groupBy("forecaster", capped.cast("int").alias("bucket"))
                   .agg(F.count(F.lit(1)).alias("keys"))
                   .orderBy("forecaster", "bucket"))
