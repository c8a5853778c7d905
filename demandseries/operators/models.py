"""Models fitted per series inside tasks, to compare them and to choose their settings.

Spark groups the rows of one series, at most one calendar of days, into one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.functions import arima
from demandseries.functions.forest import boosted_prediction, fit_forest, fit_tree, predict_forest, predict_tree, series_seed
from demandseries.operators.features import FEATURES, N_LAGS
from demandseries.operators.forecast import FOREST, _per_key_forecast, _spread_groups
from demandseries.operators.series import DATE, KEY, VALUE

# The code of the models travels with the task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(arima)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODELS = ["linear", "neighbours", "tree", "boosted", "forest"]
GRID = [(min_leaf, candidates) for min_leaf in (1, 5, 20) for candidates in (3, 9)]


def _arima_forecast(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(DATE)
    x, test = series[VALUE].to_numpy(float), series["is_test"].to_numpy()
    order, aic, coefficients = arima.choose_arima(x[~test])
    forecasts = arima.predict_next(x, order, coefficients)
    return series.loc[test, [KEY, DATE, "y"]].assign(
        y_arima=forecasts[test], **dict(zip("pdq", order, strict=True)), aic=np.nan if aic is None else aic)


def arima_per_key(split: DataFrame) -> DataFrame:
    """Next-day forecasts of the test rows by the ARIMA model that fits a series' training rows best."""
    schema = f"{KEY} string, {DATE} date, y double, y_arima double, p int, d int, q int, aic double"
    return (_spread_groups(split.select(KEY, DATE, VALUE, "y", "is_test"), KEY).groupBy(KEY)
            .applyInPandas(_arima_forecast, schema).withColumn("aic", F.nanvl("aic", F.lit(None))))


def linear_prediction(X: np.ndarray, y: np.ndarray, X_new: np.ndarray) -> np.ndarray:
    """Least squares with the squared coefficients, but not the intercept, added to the sum."""
    middle = X.mean(axis=0)
    centred = X - middle
    coefficients = np.linalg.solve(centred.T @ centred + np.eye(X.shape[1]), centred.T @ (y - y.mean()))
    return y.mean() + (X_new - middle) @ coefficients


def neighbour_prediction(X: np.ndarray, y: np.ndarray, X_new: np.ndarray, k: int = 5) -> np.ndarray:
    """Mean target of the ``k`` nearest rows."""
    distances = ((X_new[:, None, :] - X[None, :, :]) ** 2).sum(axis=2)
    return y[np.argsort(distances, axis=1, kind="stable")[:, :k]].mean(axis=1)


def _tree_prediction(X: np.ndarray, y: np.ndarray, X_new: np.ndarray) -> np.ndarray:
    return predict_tree(fit_tree(X, y, np.random.default_rng(0), X.shape[1], FOREST["min_leaf"]), X_new)


def _model_forecasts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(DATE)
    test = series["is_test"].to_numpy()
    X, y = series[[f"scaled_{name}" for name in FEATURES]].to_numpy(float), series["y"].to_numpy(float)
    methods = {"linear": linear_prediction, "neighbours": neighbour_prediction, "tree": _tree_prediction,
               "boosted": boosted_prediction}
    found = {f"y_{name}": predict(X[~test], y[~test], X[test]) for name, predict in methods.items()}
    forest = _per_key_forecast(FOREST)(series[[KEY, DATE, *FEATURES, "y", "is_test"]])
    return series.loc[test, [KEY, DATE, "y"]].assign(**found, y_forest=forest["y_forest"].to_numpy())


def compared_models(scaled: DataFrame) -> DataFrame:
    """Forecasts of every test row by each of ``MODELS``, fitted on the training rows of its series.

    ``scaled`` has the columns that ``scale_per_key`` adds.
    """
    columns = [KEY, DATE, *FEATURES, *(f"scaled_{name}" for name in FEATURES), "y", "is_test"]
    schema = ", ".join([f"{KEY} string, {DATE} date, y double", *(f"y_{name} double" for name in MODELS)])
    return _spread_groups(scaled.select(columns), KEY).groupBy(KEY).applyInPandas(_model_forecasts, schema)


def _setting_error(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(DATE)
    held = series["held_out"].to_numpy()
    X, y = series[FEATURES].to_numpy(float), series["y"].to_numpy(float)
    first = series.iloc[0]
    trees = fit_forest(X[~held], y[~held], FOREST["n_trees"], int(first["candidates"]), int(first["min_leaf"]),
                       series_seed(FOREST["seed"], first[KEY]))
    off = np.abs(y[held] - predict_forest(trees, X[held]))
    errors = np.where(y[held] == 0, np.inf, off / np.where(y[held] == 0, 1, np.abs(y[held])))
    return pd.DataFrame({"min_leaf": [first["min_leaf"]], "candidates": [first["candidates"]], KEY: [first[KEY]],
                         "mape": [errors.mean()]})


def setting_errors(rows: DataFrame, settings: list[tuple[int, int]]) -> DataFrame:
    """Error on the ``held_out`` rows of each series for each setting (rows per leaf, features tried per split).

    Each pair of setting and series is fitted on the other rows by itself, so the grid spreads over all tasks.
    """
    pairs = F.array(*(F.struct(F.lit(leaf).alias("min_leaf"), F.lit(tried).alias("candidates")) for leaf, tried in settings))
    every = rows.select(KEY, DATE, *FEATURES, "y", "held_out", F.inline(pairs))
    return (_spread_groups(every, "min_leaf", "candidates", KEY).groupBy("min_leaf", "candidates", KEY)
            .applyInPandas(_setting_error, f"min_leaf int, candidates int, {KEY} string, mape double"))


def unit_root_statistic(x: np.ndarray) -> float | None:
    """Augmented Dickey-Fuller statistic with a constant; None where the regression has no unique or only a perfect fit.

    ``x`` has a row per day: its value and the ``N_LAGS`` values before it, newest first.
    """
    changes = -np.diff(x, axis=1)
    terms = np.column_stack([np.ones(len(x)), x[:, 1], changes[:, 1:N_LAGS]])
    sizes = np.sqrt((terms ** 2).sum(axis=0))
    free = len(x) - terms.shape[1]
    if free < 1 or not sizes.all():
        return None
    left, singular, right = np.linalg.svd(terms / sizes, full_matrices=False)
    if singular[-1] < 1e-10 * singular[0]:
        return None
    coefficients = right.T @ ((left.T @ changes[:, 0]) / singular)
    residuals = changes[:, 0] - (terms / sizes) @ coefficients
    squares = float(residuals @ residuals)
    if squares <= 1e-20 * float((x ** 2).sum()):
        return None
    return float(coefficients[1] / np.sqrt(squares / free * ((right[:, 1] / singular) ** 2).sum()))


def _stationarity(series: pd.DataFrame) -> pd.DataFrame:
    statistic = unit_root_statistic(series[FEATURES].to_numpy(float))
    return pd.DataFrame({KEY: [series[KEY].iloc[0]], "rows": [len(series)],
                         "statistic": pd.array([statistic], "Float64")})


def stationarity_per_key(prepared: DataFrame) -> DataFrame:
    """Rows and unit-root statistic of every prepared series."""
    return (_spread_groups(prepared.select(KEY, *FEATURES), KEY).groupBy(KEY)
            .applyInPandas(_stationarity, f"{KEY} string, rows long, statistic double"))
