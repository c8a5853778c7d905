"""Queries over daily series: ranking, calendar, cleaning, features, baselines.

Each public function takes ``(spark, data_dir)`` (a folder holding
``<table>.parquet``) and returns a DataFrame; nothing is collected except the
bounded list of column keys a pivot needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandseries.operators import cleaning, features, scoring, series
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import pipeline as P
from demandseries.plans.reuse import materialize

TOP_K = 30


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_table(spark, data_dir)


def kept_daily(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Daily rows of the ``k`` busiest keys; the daily table is computed once."""
    daily = materialize(_daily(spark, data_dir))
    return series.keep_top_series(daily, k)


def kept_filled(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return series.fill_calendar(kept_daily(spark, data_dir, k))


def kept_prepared(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return P.prepare_series(kept_daily(spark, data_dir, k))


# -- stage one: daily series and ranking -------------------------------------

def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total demand and number of lines per series key and need day over all keys."""
    clean = P.clean_line_table(spark, data_dir)
    return (clean.groupBy(F.col(KEY), F.col("need_date").alias(DATE))
                 .agg(F.sum(F.coalesce(F.col("demand"), F.lit(0.0))).alias(VALUE),
                      F.count(F.lit(1)).alias("lines")))


def days_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order days of every key (the NULL key included)."""
    return series.days_per_key(_daily(spark, data_dir))


def top30_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 keys with the most order days, ties by key."""
    return series.ranked_keys(_daily(spark, data_dir), TOP_K)


def etl_thirty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one: daily demand of the 30 busiest keys, saved as a table and ordered by key and day."""
    return materialize(kept_daily(spark, data_dir), "thirty-series").orderBy(KEY, DATE)


def top_k_series(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Daily series of the ``k`` busiest keys (default 100)."""
    daily = materialize(_daily(spark, data_dir))
    places = series.ranked_keys(daily, k).select(KEY, "place")
    # At most k ranked keys: broadcast (k is a parameter, not a data size).
    return (daily.join(F.broadcast(places), KEY, "inner")
                 .select(KEY, DATE, VALUE, "place").orderBy(KEY, DATE))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the daily series table in key order."""
    return series.distinct_keys(kept_daily(spark, data_dir))


def series_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-day range, day count, undated lines and total demand per key."""
    return series.series_date_range(daily_demand(spark, data_dir))


def single_series(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """One kept series ordered by date: that of ``key``, or else the busiest one."""
    daily = materialize(_daily(spark, data_dir))
    if key is not None:
        kept = series.keep_top_series(daily, TOP_K)
        return kept.filter(F.col(KEY) == F.lit(key)).select(DATE, VALUE).orderBy(F.asc_nulls_first(DATE))
    first = (series.ranked_keys(daily, TOP_K).filter(F.col(KEY).isNotNull())
             .orderBy("place").limit(1).select(KEY))
    return (daily.join(F.broadcast(first), KEY, "inner")
                 .select(DATE, VALUE).orderBy(F.asc_nulls_first(DATE)))


def calendar_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept series on the fixed calendar, zero on days without orders."""
    return kept_filled(spark, data_dir)


def infinite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any numeric value of the kept daily series is infinite."""
    return cleaning.infinite_check(kept_prepared(spark, data_dir))


# -- stage two: cleaning and features ----------------------------------------

def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5% tail bounds of each calendar-filled kept series, with the
    number of values each bound clips."""
    filled = kept_filled(spark, data_dir)
    bounds = cleaning.winsor_bounds(filled)
    # Both sides are keyed and partitioned by the series key; the join reuses it.
    joined = filled.join(bounds, KEY, "inner")
    return (joined.groupBy(KEY, "n", "lower_bound", "upper_bound")
                  .agg(F.count(F.when(F.col(VALUE) < F.col("lower_bound"), 1)).alias("clipped_low"),
                       F.count(F.when(F.col(VALUE) > F.col("upper_bound"), 1)).alias("clipped_high"))
                  .select(KEY, "n", F.col("lower_bound").alias("lo"), F.col("upper_bound").alias("hi"),
                          "clipped_low", "clipped_high"))


def winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.winsorize(kept_filled(spark, data_dir))


def rolling_mean_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day mean of each winsorized series, zero days as missing."""
    rolled = cleaning.rolling_mean(cleaning.winsorize(kept_filled(spark, data_dir)))
    return rolled.select(KEY, DATE, F.nullif(F.col(VALUE), F.lit(0.0)).alias("observed"),
                         F.col("rolling_mean").alias("mean_7"))


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorized series with zero days filled by the trailing mean, then forward."""
    return P.clip_and_impute(kept_filled(spark, data_dir))


def log_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p of the imputed demand and its expm1 inverse (switched off in the run)."""
    logged = cleaning.log_transform(P.clip_and_impute(kept_filled(spark, data_dir)))
    return logged.select(KEY, DATE, "log_demand", F.col("restored_demand").alias("back"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every imputed day with its previous eight days; days that lack any of them are left out."""
    imp = P.clip_and_impute(kept_filled(spark, data_dir))
    return features.add_lags(imp)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two: complete feature rows (value and eight lags) of the kept series, saved as a table."""
    return materialize(kept_prepared(spark, data_dir), "prepared")


def supervised_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.supervised(kept_prepared(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position by date and train/test label of each supervised row; the last
    ten rows of each series are test rows."""
    split = P.split_series(kept_prepared(spark, data_dir))
    return split.select(KEY, DATE, F.col("row_in_series").alias("row_number"),
                        F.when(F.col("is_test"), "test").otherwise("train").alias("split"))


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine features standardised with each series' training mean and deviation."""
    split = P.split_series(kept_prepared(spark, data_dir))
    scaled = features.scale_per_key(split)
    return scaled.select(KEY, DATE,
                         F.when(F.col("is_test"), "test").otherwise("train").alias("split"),
                         *[F.col(f"scaled_{c}").alias(c) for c in features.FEATURES], "y")


def skipped_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept series with fewer than eleven supervised rows, and why."""
    kept = materialize(kept_daily(spark, data_dir), "thirty-series")
    return P.skipped_series(kept, P.prepare_series(kept))


# -- baselines ----------------------------------------------------------------

def _kept_forecasts(spark, data_dir):
    return scoring.baseline_forecasts(P.split_series(kept_prepared(spark, data_dir)))


def _with_ape(fc: DataFrame) -> DataFrame:
    """Absolute percentage error of each forecast row; +infinity where y is 0."""
    ape = (F.when(F.col("y") == 0, F.lit(float("inf")))
            .otherwise(F.abs(F.col("y") - F.col("prediction")) / F.abs(F.col("y"))))
    return fc.withColumn("ape", ape)


def forecast_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow = today, for every test day of every kept series."""
    return _with_ape(_kept_forecasts(spark, data_dir).select(
        KEY, DATE, "y", F.col("y_persistence").alias("prediction")))


def forecast_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow = mean demand of the training days, for every test day."""
    return _with_ape(_kept_forecasts(spark, data_dir).select(
        KEY, DATE, "y", F.col("y_average").alias("prediction")))


def score_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of persistence and average forecasts per kept series."""
    return P.baseline_scores(kept_prepared(spark, data_dir)).select(
        KEY, "mape_average", "mape_persistence")


def score_rmse_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of persistence and average forecasts per kept series."""
    return P.baseline_scores(kept_prepared(spark, data_dir)).select(
        KEY, "rmse_average", "rmse_persistence")


def multi_horizon_baselines(spark: SparkSession, data_dir: str,
                            horizons: int = 10) -> DataFrame:
    """Baseline MAPE and RMSE per kept series for each horizon 1..``horizons``.

    The horizons are stacked as rows (target = value ``h`` days ahead) so one
    window pass and one aggregate handle them all.
    """
    prepared = kept_prepared(spark, data_dir)
    return scoring.multi_horizon_baseline_scores(prepared, horizons).select(
        KEY, "horizon", "mape_average", "mape_persistence", "rmse_average", "rmse_persistence")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped and raw summary of the two baseline MAPE columns over kept series."""
    scores = materialize(P.baseline_scores(kept_prepared(spark, data_dir)), "scores")
    return scoring.score_summary(scores, {"mape_average": 0.05, "mape_persistence": 0.04})


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline MAPE counts per fixed bucket over kept series."""
    scores = P.baseline_scores(kept_prepared(spark, data_dir))
    return scoring.score_histogram(scores, ["mape_average", "mape_persistence"])


# -- all keys -----------------------------------------------------------------

def all_keys_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared lag features of every series key, saved as a table partitioned by key.

    Each key lies whole in one file, and the files are sorted by key, so a reader
    of one series skips most row groups by their statistics. The rows are already
    dealt and sorted that way, so saving them moves nothing.
    """
    prepared = P.prepare_series(_daily(spark, data_dir))
    return materialize(prepared.sortWithinPartitions(KEY, DATE), "all-keys-prepared")


def all_keys_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence and average MAPE and RMSE of every scoreable key."""
    return P.baseline_scores(P.prepare_series(_daily(spark, data_dir)))


# -- wide tables ----------------------------------------------------------------

def _ranked_keys(daily: DataFrame, k: int) -> list[str]:
    """The ``k`` busiest non-NULL keys (at most ``k`` values reach the driver)."""
    top = series.top_keys(daily.filter(F.col(KEY).isNotNull()), k)
    return [r[KEY] for r in top.collect()]


def pivot_wide_ranked(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """One row per day, prepared demand of the ``k`` best-placed series as k1..kk.

    The columns are the non-NULL kept keys with the smallest places that have
    prepared rows. Only those ``k`` key names reach the driver, to name the
    pivot's columns.
    """
    daily = materialize(_daily(spark, data_dir))
    prepared = P.prepare_series(series.keep_top_series(daily, TOP_K))
    with_rows = prepared.select(KEY).distinct()
    places = (series.ranked_keys(daily, TOP_K).filter(F.col(KEY).isNotNull())
              .join(with_rows, KEY, "left_semi").orderBy("place").limit(k))
    keys = [r[KEY] for r in places.collect()]
    from demandseries.operators.reshape import pivot_wide
    wide = pivot_wide(prepared.filter(F.col(KEY).isin(keys)).select(KEY, DATE, VALUE), keys)
    cols = [F.col(f"k{i + 1}") for i in range(len(keys))]
    cols += [F.lit(None).cast("double").alias(f"k{i + 1}") for i in range(len(keys), k)]
    return wide.select(DATE, *cols).orderBy(DATE)


def explore_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of the kept series plus a per-day flag for infinite values."""
    daily = materialize(_daily(spark, data_dir))
    kept = series.keep_top_series(daily, TOP_K)
    keys = sorted(_ranked_keys(kept, TOP_K))
    from demandseries.operators.reshape import pivot_wide
    wide = pivot_wide(kept, keys)
    flag = F.lit(False)
    for column in wide.columns[1:]:
        flag = flag | F.coalesce(F.col(column).isin(float("inf"), float("-inf")), F.lit(False))
    return wide.withColumn("any_infinite", flag).toDF(DATE, *keys, "any_infinite")


def intermittent_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order regularity, size variation and demand class of every series key."""
    return series.demand_pattern_profile(_daily(spark, data_dir)).orderBy(KEY)


def seasonal_naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and RMSE of same-weekday-last-week, persistence and average per kept series."""
    split = P.split_series(kept_prepared(spark, data_dir))
    models = ["seasonal", "persistence", "average"]
    scores = scoring.score_forecasts(scoring.seasonal_baseline_forecasts(split), models)
    return scores.select(KEY, *[f"mape_{m}" for m in models], *[f"rmse_{m}" for m in models])
