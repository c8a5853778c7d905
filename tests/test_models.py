"""Models per series: known coefficients are found, and results follow their definitions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandseries.functions import arima
from demandseries.functions.forest import boosted_prediction
from demandseries.operators import models
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import line_queries, model_queries as mq, series_queries as sq


def made_up_arma(n, constant, phi, theta, seed=1):
    noise = np.random.default_rng(seed).normal(size=n)
    x = np.zeros(n)
    for t in range(2, n):
        x[t] = constant + phi * x[t - 1] + noise[t] + theta * noise[t - 1]
    return x


def test_arima_gives_back_the_coefficients_of_a_made_up_series():
    x = made_up_arma(6000, 2.0, 0.6, 0.4)
    coefficients, total = arima.fit_order(x, (1, 0, 1))
    assert coefficients == pytest.approx([2.0, 0.6, 0.4], abs=0.08) and total / len(x) == pytest.approx(1, abs=0.05)
    walk = np.cumsum(made_up_arma(3000, 0.0, 0.0, -0.5))
    coefficients, total = arima.fit_order(walk, (0, 1, 1))
    assert coefficients == pytest.approx([0.0, -0.5], abs=0.08)
    n = len(walk) - arima.FIRST_ERROR
    assert arima.choose_arima(walk)[1] <= n * np.log(total / n) + 4 + 1e-6  # the true order is a candidate


@pytest.mark.parametrize("x", [made_up_arma(300, 50.0, 0.3, 0.0), np.arange(60.0) % 7 * 1000, np.arange(30.0) ** 2])
def test_arima_is_no_worse_than_a_mean(x):
    _, aic, _ = arima.choose_arima(x)
    for values in (x[3:], np.diff(x)[2:]):  # orders 0,0,0 and 0,1,0
        squares = ((values - values.mean()) ** 2).sum()
        assert squares == 0 or aic <= len(values) * np.log(squares / len(values)) + 2 + 1e-6


def test_arima_forecasts_use_earlier_days_only():
    x = made_up_arma(200, 5.0, 0.5, 0.3)
    order, _, coefficients = arima.choose_arima(x[:150])
    later = x.copy()
    later[180:] += 100
    before, after = (arima.predict_next(series, order, coefficients) for series in (x, later))
    assert before[:180] == pytest.approx(after[:180], nan_ok=True) and len(before) == len(x)
    plain = np.array([2.0, 0.5])  # constant and one earlier value, written out
    assert arima.predict_next(x, (1, 0, 0), plain)[2:] == pytest.approx(2 + 0.5 * x[2:])
    assert arima.choose_arima(np.full(100, 3.0))[:2] == ((0, 0, 0), None)


def test_linear_and_neighbour_models_equal_direct_solutions():
    draw = np.random.default_rng(0)
    X, y, X_new = draw.normal(size=(80, 9)), draw.normal(size=80), draw.normal(size=(10, 9))
    # The penalty as nine more rows, whose intercept is 0.
    longer = np.vstack([np.column_stack([np.ones(80), X]), np.column_stack([np.zeros(9), np.eye(9)])])
    solved = np.linalg.lstsq(longer, np.append(y, np.zeros(9)), rcond=None)[0]
    assert models.linear_prediction(X, y, X_new) == pytest.approx(solved[0] + X_new @ solved[1:])
    for row, found in zip(X_new, models.neighbour_prediction(X, y, X_new), strict=True):
        nearest = sorted(range(80), key=lambda i: np.linalg.norm(X[i] - row))[:5]
        assert found == pytest.approx(y[nearest].mean())
    assert models.neighbour_prediction(X[:3], y[:3], X_new) == pytest.approx(np.full(10, y[:3].mean()))
    target = np.where(X[:, 0] > 0, 5.0, 1.0)
    assert boosted_prediction(X, target, X[:20]) == pytest.approx(target[:20], abs=0.01)


def test_unit_root_statistic_equals_the_textbook_formula():
    values = np.random.default_rng(3).normal(size=120).cumsum() + 50
    x = np.column_stack([values[8 - lag:len(values) - lag] for lag in range(9)])
    changes = x[:, :-1] - x[:, 1:]
    terms = np.column_stack([np.ones(len(x)), x[:, 1], changes[:, 1:]])
    inverse = np.linalg.inv(terms.T @ terms)
    solved = inverse @ terms.T @ changes[:, 0]
    variance = ((changes[:, 0] - terms @ solved) ** 2).sum() / (len(x) - 9)
    wanted = solved[1] / np.sqrt(variance * inverse[1, 1])
    assert models.unit_root_statistic(x) == pytest.approx(wanted)
    assert models.unit_root_statistic(x * 1e6) == pytest.approx(wanted)
    assert models.unit_root_statistic(x[:9]) is None and models.unit_root_statistic(x[:10]) is not None
    assert models.unit_root_statistic(np.full((50, 9), 4.0)) is None
    assert models.unit_root_statistic(np.arange(50.0)[:, None] - np.arange(9.0)) is None


def test_comparisons_of_the_kept_series(spark, sf0001):
    scored = {r[KEY]: r for r in sq.score_baselines(spark, sf0001).collect()}
    compared = {r[KEY]: r for r in mq.regression_model_comparison(spark, sf0001).collect()}
    arimas = {r[KEY]: r for r in mq.arima_vs_forest(spark, sf0001).collect()}
    assert scored.keys() == compared.keys() == arimas.keys()
    for row in compared.values():
        errors = {name: row[f"mape_{name}"] for name in models.MODELS}
        assert row.best == min(errors, key=errors.get) and min(errors.values()) >= 0
    stationary = mq.stationarity_check(spark, sf0001).collect()
    assert {r[KEY] for r in stationary} >= scored.keys()
    assert all((r.stationary is None) == (r.statistic is None) for r in stationary)


def test_test_rows_do_not_change_the_chosen_setting(spark, sf0001, monkeypatch):
    grid = [(5, 3), (40, 9)]
    first = {(r.min_leaf, r.candidates): r for r in mq.tune_forest_settings(spark, sf0001, grid).collect()}
    split = mq._kept_split(spark, sf0001)
    monkeypatch.setattr(mq, "_kept_split", lambda *_: split.withColumn("y", F.when(F.col("is_test"), 1.0).otherwise(F.col("y"))))
    second = {(r.min_leaf, r.candidates): r for r in mq.tune_forest_settings(spark, sf0001, grid).collect()}
    assert first.keys() == second.keys() == set(grid) and sum(r.chosen for r in first.values()) == 1
    for setting, row in first.items():
        assert (row.chosen, row.validation_mape) == (second[setting].chosen, second[setting].validation_mape)
        assert row.chosen == (row.test_mape is not None)
        assert not row.chosen or row.test_mape != second[setting].test_mape


def test_next_days_lie_within_the_past_and_show_orders(spark):
    start = dt.date(2016, 9, 1)
    # Made-up series: one that ends with the calendar and has orders beyond it, one with a single day.
    rows = [("a", start + dt.timedelta(i), float(10 + i % 7)) for i in range(125)] + [("b", dt.date(2016, 12, 28), 5.0)]
    found = mq.next_days(spark.createDataFrame(rows, f"{KEY} string, {DATE} date, {VALUE} double")).collect()
    assert sorted((r[KEY], r.horizon) for r in found) == [("a", h) for h in range(1, 11)]
    ordered = {row[1]: row[2] for row in rows[:125]}
    for row in found:
        assert row[DATE] == dt.date(2016, 12, 28) + dt.timedelta(row.horizon)
        assert 10 <= row.prediction <= 16 and row.ordered == ordered.get(row[DATE], 0.0)


def test_booked_orders_equal_a_direct_count(spark, sf0001):
    found = mq.booked_orders_forecast(spark, sf0001).toPandas()
    lines = line_queries.clean_order_lines(spark, sf0001).where("order_date is not null").toPandas()
    lines["ahead"] = [(day - at.date()).days for day, at in zip(lines.order_date, lines.received_at, strict=True)]
    keys = sorted(set(found[KEY]))
    assert len(found) == len(keys) * 100 and len(keys) >= 20
    past = lines[(lines.order_date >= dt.date(2012, 1, 5)) & (lines.order_date <= dt.date(2016, 12, 9))]
    known = past[past.received_at < "2016-12-10"]
    for key in keys[:3]:
        of_key, rows = lines[lines[KEY] == key], found[found[KEY] == key]
        for row in rows.itertuples():
            day = of_key[of_key.order_date == row.date]
            assert row.booked == pytest.approx(day[day.ahead >= row.horizon].order_demand.sum())
            assert row.actual == pytest.approx(day.order_demand.sum())
            mine = known[known[KEY] == key]
            share = mine[mine.ahead >= row.horizon].order_demand.sum() / mine.order_demand.sum()
            assert row.share == pytest.approx(share)
            assert share == 0 or row.prediction == pytest.approx(row.booked / share)
    falling = found.sort_values([KEY, DATE, "horizon"]).groupby([KEY, DATE]).booked.diff().dropna()
    assert (falling <= 1e-9).all() and (found.booked <= found.actual + 1e-9).all()
