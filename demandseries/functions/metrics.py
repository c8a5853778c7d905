"""Per-row error terms; averaging them per series gives MAPE and RMSE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def abs_pct_error(actual, predicted) -> Column:
    """|y - p| / |y| as a fraction; +infinity when the actual is 0.

    A zero actual makes the percentage error undefined; +infinity keeps such a
    series visibly unscorable instead of silently dropping the day.
    """
    y = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return (F.when(y == 0, F.lit(float("inf")))
             .otherwise(F.try_divide(F.abs(y - p), F.abs(y))))


def squared_error(actual, predicted) -> Column:
    y = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.pow(y - p, F.lit(2.0))
