"""Variants of the forecast run: other series levels, leak-free preparation,
walk-forward evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandseries.operators import cleaning, features, scoring, series
from demandseries.operators.series import CALENDAR_END, DATE, KEY, VALUE, _as_date
from demandseries.plans import pipeline as P
from demandseries.plans.series_queries import kept_daily


def category_daily(clean: DataFrame) -> DataFrame:
    """Daily demand per product category, in the series layout (key = category)."""
    return series.daily_series(clean, key_col="product_category")


def category_series_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline MAPE per product category, prepared like the key series."""
    daily = category_daily(P.clean_line_table(spark, data_dir))
    return P.baseline_scores(P.prepare_series(daily)).select(
        F.col(KEY).alias("product_category"), "mape_average", "mape_persistence")


def train_only_prepare(daily: DataFrame, days: int = 10, end=CALENDAR_END,
                       **calendar) -> DataFrame:
    """Preparation whose clipping bounds see only the training days.

    The last ``days`` rows with a next-day target are the test rows, and the row
    before them is not trained on either, since its target is their first value.
    So bounds are fitted on days up to ``end - days - 2``; imputation and lags only
    look back already.
    """
    filled = series.fill_calendar(daily, end=end, **calendar)
    cutoff = F.date_sub(_as_date(end), days + 2)
    clipped = cleaning.winsorize(filled, fit_on=F.col(DATE) <= cutoff)
    imputed = cleaning.impute_moving_average(clipped)
    return features.add_lags(imputed).select(*P.PREPARED_COLUMNS)


def train_only_prepare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline MAPE per kept series after leak-free clipping (bounds from training days)."""
    daily = kept_daily(spark, data_dir)
    leak_free = P.baseline_scores(train_only_prepare(daily))
    return leak_free.select(KEY, "mape_average", "mape_persistence").orderBy(KEY)


def rolling_origin_scores(prepared: DataFrame, folds: int = 5, days: int = 10) -> DataFrame:
    """Baseline scores on ``folds`` successive ``days``-day test windows per series.

    Origin 0 is the last window, origin 1 the one before it, and so on; each
    window trains on all rows before it. Folds are stacked as rows and share
    the series partitioning.
    """
    sup = features.add_target(prepared)
    w = Window.partitionBy(KEY).orderBy(DATE)
    whole = Window.partitionBy(KEY)
    ranked = (sup.withColumn("_rn", F.row_number().over(w))
                 .withColumn("_n", F.count(F.lit(1)).over(whole)))
    stacked = ranked.select("*", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    test_end = F.col("_n") - (F.col("fold") - 1) * days
    test_start = test_end - days
    stacked = stacked.filter(test_start >= 1)
    is_test = (F.col("_rn") > test_start) & (F.col("_rn") <= test_end)
    fold_w = Window.partitionBy(KEY, "fold")
    fc = (stacked.withColumn("y_average",
                             F.avg(F.when(F.col("_rn") <= test_start, F.col(VALUE))).over(fold_w))
                 .filter(is_test)
                 .withColumn("y_persistence", F.col(VALUE)))
    scores = scoring.score_forecasts(
        fc, ["average", "persistence"], by=(KEY, "fold"),
        extra_aggs=[F.min(DATE).alias("test_start"), F.max(DATE).alias("test_end")])
    return scores.select(
        KEY, (F.col("fold") - 1).cast("int").alias("origin"), "test_start", "test_end",
        "mape_average", "mape_persistence", "rmse_average", "rmse_persistence")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward baseline scores on five ten-day windows per kept series."""
    return rolling_origin_scores(P.prepare_series(kept_daily(spark, data_dir))).select(
        KEY, "origin", "mape_average", "mape_persistence")
