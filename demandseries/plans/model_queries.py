"""Queries that compare forecasting models on the kept series and choose their settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandseries.operators import forecast, models, scoring
from demandseries.operators.features import TEST_DAYS, scale_per_key
from demandseries.operators.series import CALENDAR_END, DATE, KEY, VALUE
from demandseries.plans import pipeline as P
from demandseries.plans.reuse import materialize
from demandseries.plans.series_queries import kept_daily, kept_prepared
from demandseries.session import new_work_dir
from demandseries.sources.sinks import write_stage

# 5 % critical value of the Dickey-Fuller test with a constant.
STATIONARY_BELOW = -2.86


def _kept_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(P.split_series(kept_prepared(spark, data_dir)), "split-series")


def arima_vs_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of an automatically chosen ARIMA model per series beside those of the forest."""
    split = _kept_split(spark, data_dir)
    order = [F.first(name).alias(name) for name in ("p", "d", "q", "aic")]  # the same on all rows of a series
    fitted = scoring.score_forecasts(models.arima_per_key(split), ["arima"], extra_aggs=order)
    forest = scoring.score_forecasts(forecast.forest_per_key(split), ["forest"], metrics=("rmse",))
    return fitted.join(forest, KEY).select(KEY, "p", "d", "q", "aic", "mape_arima", "rmse_arima", "rmse_forest")


def regression_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of five kinds of regression model on every kept series, and which is best."""
    forecasts = models.compared_models(scale_per_key(_kept_split(spark, data_dir)))
    scores = scoring.score_forecasts(forecasts, models.MODELS, metrics=("mape",))
    least = F.least(*(f"mape_{name}" for name in models.MODELS))
    best = F.coalesce(*(F.when(F.col(f"mape_{name}") == least, name) for name in models.MODELS))
    return scores.withColumn("best", best)


def tune_forest_settings(spark: SparkSession, data_dir: str, grid: list[tuple[int, int]] = models.GRID) -> DataFrame:
    """Grid search over the forest's leaf size and candidate features.

    The settings are judged on the last days before the test days; only the chosen
    one is then fitted on all training days and scored on the test days. Series with too
    few training rows to hold some back are left out.
    """
    numbered = _kept_split(spark, data_dir).withColumn("_train_rows", F.col("n_rows") - TEST_DAYS).where(
        F.col("_train_rows") > TEST_DAYS)
    inner = numbered.where(~F.col("is_test")).withColumn("held_out", F.col("row_in_series") > F.col("_train_rows") - TEST_DAYS)

    def medians(rows: DataFrame, settings: list[tuple[int, int]], name: str) -> DataFrame:
        return models.setting_errors(rows, settings).groupBy("min_leaf", "candidates").agg(
            F.count("*").alias("keys"), F.median("mape").alias(name))

    judged = materialize(medians(inner, grid, "validation_mape"), "forest-settings")
    chosen = judged.orderBy("validation_mape", "min_leaf", "candidates").first()  # one row per setting
    if chosen is None:
        return judged.select("*", F.lit(False).alias("chosen"), F.lit(None).cast("double").alias("test_mape"))
    tested = medians(numbered.withColumn("held_out", F.col("is_test")), [(chosen.min_leaf, chosen.candidates)], "test_mape")
    return (judged.join(tested.drop("keys").withColumn("chosen", F.lit(True)), ["min_leaf", "candidates"], "left")
            .select("min_leaf", "candidates", "keys", "validation_mape", F.coalesce("chosen", F.lit(False)).alias("chosen"), "test_mape"))


def stationarity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each prepared series is stationary by the augmented Dickey-Fuller test."""
    return models.stationarity_per_key(kept_prepared(spark, data_dir)).withColumn(
        "stationary", F.col("statistic") < STATIONARY_BELOW)


def next_days(daily: DataFrame, horizons: int = 10) -> DataFrame:
    """Forecasts of the days after the calendar's end, one forest per series and day ahead.

    ``ordered`` is the demand that ``daily`` already has for the day.
    """
    prepared = P.prepare_series(daily)
    by_day = Window.partitionBy(KEY).orderBy(DATE)
    targets = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead(VALUE, h).over(by_day).alias("y")) for h in range(1, horizons + 1)))
    last_day = F.lit(CALENDAR_END).cast("date")
    stacked = (prepared.withColumn("_targets", targets).select(*prepared.columns, F.inline("_targets"))
               .withColumn("is_test", F.col(DATE) == last_day).where(F.col("is_test") | F.col("y").isNotNull())
               .withColumn("_fitted", F.count("y").over(Window.partitionBy(KEY, "horizon"))).where(F.col("_fitted") > 0))
    ahead = forecast.forest_per_key_and_horizon(stacked).select(
        KEY, "horizon", F.date_add(last_day, F.col("horizon")).alias(DATE), F.col("y_forest").alias("prediction"))
    return ahead.join(daily.select(KEY, DATE, F.col(VALUE).alias("ordered")), [KEY, DATE], "left").select(
        KEY, "horizon", DATE, "prediction", F.coalesce("ordered", F.lit(0.0)).alias("ordered"))


def write_next_days(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the forecasts of the kept series to ``path``, in place of earlier ones."""
    write_stage(next_days(materialize(kept_daily(spark, data_dir), "thirty-series")), path)


def forecast_next_ten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the ten days after the calendar's end for each kept series."""
    path = new_work_dir(spark, "next-ten-days")
    write_next_days(spark, data_dir, path)
    return spark.read.parquet(path)


def booked_per_day(lines: DataFrame, horizons: int = 10, last_known=None) -> DataFrame:
    """Demand per key and need day, all of it and what was ordered 1 to ``horizons`` days ahead.

    ``lines`` are clean lines. ``booked`` holds, for each number of days ahead, the demand of
    the lines received by the end of that day; ``known`` is the demand received by the end of ``last_known``.
    """
    arrived = F.col("received_at").cast("date")
    ahead = F.datediff("need_date", arrived)
    booked = [F.sum(F.when(ahead >= h, F.col("demand")).otherwise(0.0)) for h in range(1, horizons + 1)]
    return (lines.groupBy(KEY, F.col("need_date").alias(DATE))
            .agg(F.sum("demand").alias(VALUE), F.array(*booked).alias("booked"),
                 F.sum(F.when(arrived <= last_known, F.col("demand")).otherwise(0.0)).alias("known")))


def booked_orders_forecast(spark: SparkSession, data_dir: str, horizons: int = 10) -> DataFrame:
    """Forecast each test day from the orders already booked for it, one to ten days ahead.

    A series' usual share of demand that is booked so far ahead, measured on the days
    that were over before the first forecast, scales the bookings up. All shares and bookings
    come from one aggregate over the lines.
    """
    from demandseries.operators.series import CALENDAR_START, keep_top_series
    end = F.lit(CALENDAR_END).cast("date")
    first = F.date_sub(end, TEST_DAYS - 1)
    last_known = F.date_sub(first, horizons)
    kept = materialize(keep_top_series(materialize(booked_per_day(P.clean_line_table(spark, data_dir), horizons, last_known))),
                       "booked-days")
    past = kept.where(F.col(DATE).between(F.lit(CALENDAR_START).cast("date"), last_known))
    sums = past.groupBy(KEY).agg(F.sum("known").alias("_known"), F.array(*(F.sum(F.col("booked")[h]) for h in range(horizons))).alias("_past"))
    days = kept.select(KEY).distinct().select(KEY, F.explode(F.sequence(first, end, F.expr("interval 1 day"))).alias(DATE))
    share = F.when(F.col("_known") != 0, F.col("_past")[F.col("horizon") - 1] / F.col("_known"))
    return (days.join(kept, [KEY, DATE], "left").join(sums, KEY, "left")
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
            .select(KEY, DATE, "horizon", F.coalesce(F.col("booked")[F.col("horizon") - 1], F.lit(0.0)).alias("booked"),
                    share.alias("share"), F.coalesce(VALUE, F.lit(0.0)).alias("actual"))
            .select(KEY, DATE, "horizon", "booked", "share",
                    F.when(F.col("share") != 0, F.col("booked") / F.col("share")).alias("prediction"), "actual"))
