"""ARIMA models fitted by least squares of the one-day-ahead errors."""

from __future__ import annotations

import math

import numpy as np

# Errors count from this row on, so that all orders are judged on the same rows.
FIRST_ERROR = 3
MIN_ERRORS = 20
ORDERS = [(p, d, q) for d in (0, 1) for p in (0, 1, 2) for q in (0, 1, 2)]


def _recursion(inputs: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """``out[t] = inputs[t] - theta[0] * out[t-1] - theta[1] * out[t-2]``, from zeros on."""
    one, two = (*theta.tolist(), 0.0, 0.0)[:2]
    before = earlier = 0.0
    out = []
    for value in inputs.tolist():
        before, earlier = value - one * before - two * earlier, before
        out.append(before)
    return np.array(out)


def _terms(x: np.ndarray, p: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    """The modelled values from ``FIRST_ERROR`` on, and beside each a constant and the ``p`` values before it."""
    w = np.diff(x, prepend=x[0]) if d else x
    before = [w[FIRST_ERROR - lag:len(w) - lag] for lag in range(1, p + 1)]
    return w[FIRST_ERROR:], np.column_stack([np.ones(len(w) - FIRST_ERROR), *before])


def _errors(x: np.ndarray, order: tuple[int, int, int], coefficients: np.ndarray) -> np.ndarray:
    p, d, _ = order
    w, terms = _terms(x, p, d)
    return _recursion(w - terms @ coefficients[:p + 1], coefficients[p + 1:])


def fit_order(x: np.ndarray, order: tuple[int, int, int], steps: int = 30) -> tuple[np.ndarray, float]:
    """Coefficients (constant, ``p`` for earlier values, ``q`` for earlier errors) and the sum of squared errors.

    Without error terms the solution is direct. From there damped Gauss-Newton steps
    look for the others; a step that doesn't lower the sum is not taken.
    """
    p, d, q = order
    w, terms = _terms(x, p, d)
    coefficients = np.concatenate([np.linalg.lstsq(terms, w, rcond=None)[0], np.zeros(q)])
    errors = _errors(x, order, coefficients)
    total, damping = float(errors @ errors), 1e-3
    for _ in range(steps if q else 0):
        theta = coefficients[p + 1:]
        late = [np.concatenate([np.zeros(lag), errors[:-lag]]) for lag in range(1, q + 1)]
        slopes = np.column_stack([_recursion(-column, theta) for column in (*terms.T, *late)])
        normal = slopes.T @ slopes
        with np.errstate(over="ignore", invalid="ignore"):
            step = np.linalg.lstsq(normal + damping * np.diag(np.diag(normal) + 1e-12), -slopes.T @ errors, rcond=None)[0]
            tried = _errors(x, order, coefficients + step)
            lower = float(tried @ tried)
        if lower < total:
            done = total - lower <= 1e-9 * total
            coefficients, errors, total, damping = coefficients + step, tried, lower, damping / 5
            if done:
                break
        else:
            damping *= 10
            if damping > 1e8:
                break
    return coefficients, total


def choose_arima(x: np.ndarray) -> tuple[tuple[int, int, int], float | None, np.ndarray]:
    """The order with the smallest AIC, that AIC, and its coefficients.

    Too short or constant series get their mean, order 0,0,0 without an AIC.
    """
    n = len(x) - FIRST_ERROR
    if n < MIN_ERRORS or np.ptp(x[FIRST_ERROR:]) == 0:
        return (0, 0, 0), None, np.array([x.mean()])
    scale = float(np.abs(x).max())  # keeps the steps well-conditioned, whatever the unit of demand
    best = None
    for order in ORDERS:
        coefficients, total = fit_order(x / scale, order)
        aic = n * math.log(max(total * scale * scale / n, 1e-300)) + 2 * (order[0] + order[2] + 1)
        if best is None or aic < best[1]:
            best = order, aic, coefficients
    order, aic, coefficients = best
    return order, aic, np.concatenate([coefficients[:1] * scale, coefficients[1:]])


def predict_next(x: np.ndarray, order: tuple[int, int, int], coefficients: np.ndarray) -> np.ndarray:
    """For every day of ``x`` the forecast of the day after it, from the days up to it.

    The first ``FIRST_ERROR`` days have too little before them and get NaN.
    """
    p, d, _ = order
    if len(coefficients) == 1 and not d:
        return np.full(len(x), coefficients[0])
    longer = np.append(x, x[-1])
    w, _ = _terms(longer, p, d)
    forecasts = w - _errors(longer, order, coefficients) + (longer[FIRST_ERROR - 1:-1] if d else 0)
    return np.concatenate([np.full(FIRST_ERROR - 1, np.nan), forecasts])
