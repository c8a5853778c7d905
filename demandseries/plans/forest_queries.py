"""Queries with random-forest forecasts of the kept series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandseries.functions.metrics import abs_pct_error
from demandseries.operators import forecast, scoring
from demandseries.operators.features import stack_horizons
from demandseries.operators.series import DATE, KEY
from demandseries.plans import pipeline as P
from demandseries.plans.reuse import materialize
from demandseries.plans.series_queries import kept_daily, kept_prepared


def _kept_split(spark, data_dir):
    return P.split_series(kept_prepared(spark, data_dir))


def forecast_forest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest per kept series, fitted on its training days; test-day forecasts."""
    return forecast.forest_per_key(_kept_split(spark, data_dir)).withColumnRenamed(
        "y_forest", "prediction")


def forecast_forest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Spark ML forest over all kept series with per-series scaling."""
    return forecast.forest_pooled(_kept_split(spark, data_dir)).withColumnRenamed(
        "y_forest", "prediction")


def three_forecasts(spark, data_dir) -> DataFrame:
    return forecasts_of(materialize(kept_prepared(spark, data_dir), "prepared"))


def forecasts_of(prepared: DataFrame) -> DataFrame:
    """Actual, average, persistence and per-key forest forecasts of every test day."""
    split = P.split_series(prepared)
    base = scoring.baseline_forecasts(split).select(KEY, DATE, "y", "y_average", "y_persistence")
    forest = forecast.forest_per_key(split).select(KEY, DATE, "y_forest")
    return base.join(forest, [KEY, DATE], "inner")


def predictions_from(forecasts: DataFrame) -> DataFrame:
    """The prediction table from joined test-day forecasts."""
    return forecasts.select(
        KEY, DATE, "y", F.col("y_forest").alias("forest"), F.col("y_average").alias("average"),
        F.col("y_persistence").alias("persistence")).orderBy(KEY, DATE)


def scores_from(forecasts: DataFrame) -> DataFrame:
    """MAPE of average, persistence and forest per series from joined forecasts."""
    scores = scoring.score_forecasts(forecasts, ["average", "persistence", "forest"],
                                     metrics=("mape",))
    return scores.select(KEY, "mape_average", "mape_persistence", "mape_forest")


def summary_from(scores: DataFrame) -> DataFrame:
    """Clipped, rounded means and raw summary of the three per-series scores."""
    return scoring.score_summary(scores, {"mape_average": 0.05, "mape_persistence": 0.04,
                                          "mape_forest": 0.05})


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, forest, average and persistence forecast for every test day."""
    return predictions_from(three_forecasts(spark, data_dir))


def spot_check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three: MAPE of average, persistence and per-key forest per kept series.

    Saves the scores, so that reports on them do not fit the forests again, and
    beside them the series that have too few rows for a score.
    """
    kept = materialize(kept_daily(spark, data_dir), "thirty-series")
    prepared = materialize(P.prepare_series(kept), "prepared")
    materialize(P.skipped_series(kept, prepared), "skipped-series")
    return materialize(scores_from(forecasts_of(prepared)), "scores")


def forest_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of series where the forest beats the average, the persistence, both."""
    s = spot_check_scores(spark, data_dir)
    beats_avg = F.col("mape_forest") < F.col("mape_average")
    beats_per = F.col("mape_forest") < F.col("mape_persistence")
    return s.agg(F.count(F.lit(1)).alias("keys"),
                 F.count(F.when(beats_avg, 1)).alias("beats_average"),
                 F.count(F.when(beats_per, 1)).alias("beats_persistence"),
                 F.count(F.when(beats_avg & beats_per, 1)).alias("beats_both"))


def score_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage four: clipped, rounded means and raw summary of the three scores."""
    return summary_from(spot_check_scores(spark, data_dir))


def multi_horizon_forest(spark: SparkSession, data_dir: str, horizons: int = 10) -> DataFrame:
    """One forest per kept series and horizon 1..10; MAPE and RMSE per pair."""
    stacked = stack_horizons(kept_prepared(spark, data_dir), horizons)
    fc = forecast.forest_per_key_and_horizon(stacked)
    return scoring.score_forecasts(fc, ["forest"], by=(KEY, "horizon")).orderBy(KEY, "horizon")


def recursive_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-day forecasts that feed each day's forest prediction back as a lag."""
    out = forecast.recursive_forest(_kept_split(spark, data_dir))
    return out.withColumn("abs_pct_error", abs_pct_error("y", "y_forest")).orderBy(KEY, "step")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lags carry the pooled forest: importance per feature, largest first."""
    return forecast.pooled_feature_importance(_kept_split(spark, data_dir))
