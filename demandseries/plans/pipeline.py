"""The forecast pipeline as composable DataFrame steps.

raw lines -> clean lines -> daily series -> kept series -> calendar fill ->
winsorize -> impute -> lags (prepared) -> target -> split -> forecasts -> scores.
Each step takes and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.operators.cleaning import impute_moving_average, winsorize
from demandseries.operators.features import N_LAGS, TEST_DAYS, add_lags, add_target, split_last
from demandseries.operators.lines import apply_corrections, clean_lines
from demandseries.operators.scoring import score_baselines
from demandseries.operators.series import (
    CALENDAR_END,
    CALENDAR_START,
    DATE,
    KEY,
    VALUE,
    daily_series,
    fill_calendar,
    keep_top_series,
)
from demandseries.sources.tables import read_corrections, read_order_lines

PREPARED_COLUMNS = [KEY, DATE, VALUE] + [f"lag_{i}" for i in range(1, N_LAGS + 1)]


def clean_line_table(spark, data_dir: str, parentheses: str = "null") -> DataFrame:
    return clean_lines(read_order_lines(spark, data_dir), parentheses)


def corrected_line_table(spark, data_dir: str, parentheses: str = "null") -> DataFrame:
    return apply_corrections(clean_line_table(spark, data_dir, parentheses),
                             read_corrections(spark, data_dir), parentheses)


def daily_table(spark, data_dir: str) -> DataFrame:
    """Daily demand per series key and need day over all keys."""
    return daily_series(clean_line_table(spark, data_dir))


def thirty_series(daily: DataFrame, k: int = 30) -> DataFrame:
    """Daily rows of the ``k`` keys with the most order days."""
    return keep_top_series(daily, k)


def clip_and_impute(filled: DataFrame, lower: float = 0.05, upper: float = 0.05,
                    window: int = 7) -> DataFrame:
    return impute_moving_average(winsorize(filled, VALUE, lower, upper), VALUE, window)


def prepare_series(daily: DataFrame, start=CALENDAR_START, end=CALENDAR_END,
                   lower: float = 0.05, upper: float = 0.05, window: int = 7,
                   n_lags: int = N_LAGS) -> DataFrame:
    """Calendar fill, 5% tail clipping, moving-average imputation, lags.

    Rows with a missing value or lag (each series' leading gap and first
    ``n_lags`` days) are dropped. All-zero series leave no rows.
    """
    filled = fill_calendar(daily, start, end)
    prepared = add_lags(clip_and_impute(filled, lower, upper, window), n_lags)
    return prepared.select(KEY, DATE, VALUE, *[f"lag_{i}" for i in range(1, n_lags + 1)])


def supervised(prepared: DataFrame, horizon: int = 1) -> DataFrame:
    return add_target(prepared, horizon)


def split_series(prepared: DataFrame, horizon: int = 1, days: int = TEST_DAYS) -> DataFrame:
    return split_last(supervised(prepared, horizon), days)


def baseline_scores(prepared: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    return score_baselines(split_series(prepared, 1, days))


def skipped_series(daily: DataFrame, prepared: DataFrame, days: int = TEST_DAYS,
                   start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Series of ``daily`` with too few supervised rows to be scored, and why.

    ``all_zero``: the calendar-filled series is 0 on every day, so imputation
    leaves nothing; ``too_few_rows`` otherwise. ``rows`` is the number of
    supervised rows. Three per-key aggregates joined on the key.
    """
    keys = daily.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    nonzero = (fill_calendar(daily, start, end).groupBy(KEY)
               .agg(F.count(F.when(F.col(VALUE) != 0, 1)).alias("_nonzero")))
    rows = supervised(prepared).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    n = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    reason = (F.when(F.coalesce(F.col("_nonzero"), F.lit(0)) == 0, "all_zero")
               .otherwise("too_few_rows"))
    return (keys.join(nonzero, KEY, "left").join(rows, KEY, "left")
                .filter(n < days + 1).select(KEY, reason.alias("reason"), n.alias("rows")))
