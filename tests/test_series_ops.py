"""Operator tests on small hand-made series."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandseries.operators import cleaning, features, series
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import pipeline as P

D0 = dt.date(2012, 1, 5)


def frame(spark, rows):
    return spark.createDataFrame(rows, f"{KEY} string, {DATE} date, {VALUE} double")


def days(key, values, start=D0):
    return [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]


def scipy_bounds(values, lower=0.05, upper=0.05):
    s = sorted(values)
    n = len(s)
    return s[int(lower * n)], s[n - int(upper * n) - 1]


@pytest.mark.parametrize("n", [1, 2, 19, 20, 21, 30, 37, 100, 1820])
def test_winsor_bounds_follow_sorted_index_rule(spark, n):
    rng = np.random.default_rng(n)
    values = rng.integers(0, 50, n).tolist()
    df = frame(spark, days("k", values))
    b = cleaning.winsor_bounds(df).collect()[0]
    assert (b["lower_bound"], b["upper_bound"]) == scipy_bounds(values)
    clipped = sorted(r[VALUE] for r in cleaning.winsorize(df).collect())
    lo, hi = scipy_bounds(values)
    assert clipped == sorted(min(max(v, lo), hi) for v in values)


def test_winsorize_is_idempotent_and_lifts_rare_zeros(spark):
    values = [0, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23]
    df = frame(spark, days("k", values))
    once = cleaning.winsorize(df)
    twice = cleaning.winsorize(once)
    a = sorted(r[VALUE] for r in once.collect())
    assert a == sorted(r[VALUE] for r in twice.collect())
    # int(0.05 * 20) = 1 value is cut from each tail: the single zero is raised.
    assert min(a) == 5.0 and max(a) == 22.0


def test_impute_gaps_of_six_seven_and_eight_days(spark):
    values = [10, 20] + [0] * 6 + [30] + [0] * 7 + [40] + [0] * 8 + [50]
    df = frame(spark, days("k", values))
    out = [r[VALUE] for r in cleaning.impute_moving_average(df).orderBy(DATE).collect()]
    # Days of a gap see the non-zero values among themselves and the 6 days before.
    expected = []
    raw = [None if v == 0 else float(v) for v in values]
    last = None
    for i, v in enumerate(raw):
        window = [x for x in raw[max(0, i - 6): i + 1] if x is not None]
        x = v if v is not None else (sum(window) / len(window) if window else None)
        last = x if x is not None else last
        expected.append(last)
    assert out == expected
    assert out[2] == 15.0 and out[8] == 30.0


def test_leading_gap_and_lags_are_dropped(spark):
    values = [0] * 5 + list(range(1, 31))
    df = frame(spark, days("k", values))
    imp = cleaning.impute_moving_average(df)
    lagged = features.add_lags(imp).orderBy(DATE).collect()
    assert len(lagged) == 30 - 8
    first = lagged[0]
    assert first[VALUE] == 9.0
    assert [first[f"lag_{i}"] for i in range(1, 9)] == [8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0]


def test_all_zero_series_has_no_prepared_rows_and_is_reported(spark):
    daily = frame(spark, days("zero", [0] * 40) + days("live", list(range(1, 41))))
    prepared = P.prepare_series(daily, "2012-01-05", "2012-02-13")
    assert prepared.filter(F.col(KEY) == "zero").count() == 0
    skipped = {r[KEY]: r["reason"] for r in P.skipped_series(daily, prepared, 10,
                                                             "2012-01-05", "2012-02-13").collect()}
    assert skipped == {"zero": "all_zero"}


@pytest.mark.parametrize("n_rows,scored", [(10, False), (11, True)])
def test_split_needs_eleven_supervised_rows(spark, n_rows, scored):
    df = frame(spark, days("k", range(1, n_rows + 2))).withColumn("y", F.lit(1.0))
    sup = features.add_target(df.drop("y"))
    assert sup.count() == n_rows
    split = features.split_last(sup)
    rows = split.collect()
    assert (len(rows) > 0) == scored
    if scored:
        assert sum(r["is_test"] for r in rows) == 10


def test_constant_series_scales_by_one(spark):
    df = frame(spark, days("c", [7] * 30))
    split = features.split_last(features.add_target(features.add_lags(df)))
    scaled = features.scale_per_key(split).collect()
    assert all(r["scaled_order_demand"] == 0.0 and r["std_order_demand"] == 0.0 for r in scaled)


def test_top_keys_ties_go_to_smaller_key_and_null_key_competes(spark):
    rows = days(None, range(1, 6)) + days("b", range(1, 4)) + days("a", range(1, 4)) \
        + days("c", range(1, 3))
    daily = frame(spark, rows)
    top = series.top_keys(daily, 3).collect()
    assert [r[KEY] for r in top] == [None, "a", "b"]
    kept = series.keep_top_series(daily, 3)
    assert sorted({r[KEY] for r in kept.collect()}) == ["a", "b"]


def test_calendar_fill_has_keys_times_days_rows(spark):
    rows = days("a", [1, 0, 3]) + [("a", dt.date(2011, 1, 1), 9.0), ("a", None, 4.0)] \
        + days("b", [5], start=dt.date(2012, 1, 7))
    filled = series.fill_calendar(frame(spark, rows), "2012-01-05", "2012-01-10")
    got = {(r[KEY], r[DATE]): r[VALUE] for r in filled.collect()}
    assert len(got) == 2 * 6
    assert got[("a", dt.date(2012, 1, 6))] == 0.0 and got[("a", dt.date(2012, 1, 7))] == 3.0
    assert got[("b", dt.date(2012, 1, 7))] == 5.0 and got[("b", dt.date(2012, 1, 5))] == 0.0


GOLDEN = os.environ.get("DEMAND_GOLDEN_SERIES")


@pytest.mark.skipif(not GOLDEN or not os.path.exists(GOLDEN or ""),
                    reason="set DEMAND_GOLDEN_SERIES to a filled Date,Order_Demand CSV")
def test_golden_series_scores(spark):
    import pandas as pd

    from demandseries.operators.scoring import score_baselines

    pdf = pd.read_csv(GOLDEN)
    pdf.columns = [DATE, VALUE]
    pdf[DATE] = pd.to_datetime(pdf[DATE]).dt.date
    pdf.insert(0, KEY, "golden")
    daily = spark.createDataFrame(pdf, f"{KEY} string, {DATE} date, {VALUE} double")
    b = cleaning.winsor_bounds(daily).collect()[0]
    assert (b["lower_bound"], b["upper_bound"]) == (0.0, 53300.0)
    clipped = cleaning.winsorize(daily)
    rolled = cleaning.rolling_mean(clipped)
    n_missing = rolled.filter(F.col("rolling_mean").isNull()).count()
    assert n_missing == 12
    imputed = cleaning.impute_moving_average(clipped).orderBy(DATE).limit(5).collect()
    assert [r[VALUE] for r in imputed] == [24100.0, 23100.0, 23600.0, 23600.0, 23600.0]
    prepared = P.prepare_series(daily)
    assert prepared.count() == 1812
    split = P.split_series(prepared)
    assert split.filter(~F.col("is_test")).count() == 1801
    s = score_baselines(split).collect()[0]
    assert math.isclose(s["mape_persistence"], 1.3802988306738304, rel_tol=1e-12)
    assert math.isclose(s["mape_average"], 2.532809139569456, rel_tol=1e-12)


def test_clean_lines_quarantine_holds_unreadable_lines(spark, tmp_path):
    from demandseries.plans import line_queries as lq
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    clean = P.clean_line_table(spark, odd).select(
        "line_id", "date_ok", "demand_ok", F.col("need_date").alias("order_date"))
    table, quarantine = lq.write_clean_lines(clean, str(tmp_path / "run"))
    got = sorted(r[0] for r in spark.read.parquet(quarantine).select("line_id").collect())
    want = sorted(r[0] for r in clean.filter(~F.col("date_ok") | ~F.col("demand_ok"))
                  .select("line_id").collect())
    assert got == want and want
    assert spark.read.parquet(table).count() == clean.count()


def test_demand_classes_on_made_up_series(spark):
    # Made-up daily totals for the test.
    start = dt.date(2015, 1, 1)
    rows = [("daily", start + dt.timedelta(days=d), 5.0) for d in range(20)]
    rows += [("sparse", start + dt.timedelta(days=3 * d), 5.0) for d in range(10)]
    rows += [("spiky", start + dt.timedelta(days=d), 1.0 if d % 2 else 40.0) for d in range(20)]
    rows += [("lumpy", start + dt.timedelta(days=4 * d), 1.0 if d % 2 else 40.0)
             for d in range(10)]
    rows += [("once", start, 3.0), ("daily", start + dt.timedelta(days=30), 0.0),
             (None, start, 9.0)]
    daily = spark.createDataFrame(rows, f"{KEY} string, {DATE} date, {VALUE} double")
    got = {r[KEY]: r for r in series.demand_pattern_profile(daily).collect()}
    assert set(got) == {"daily", "sparse", "spiky", "lumpy", "once"}
    assert got["daily"]["demand_class"] == "smooth" and got["daily"]["zero_share"] == 0.0
    assert got["sparse"]["demand_class"] == "intermittent"
    assert got["sparse"]["mean_interval"] == 3.0
    assert got["spiky"]["demand_class"] == "erratic"
    assert got["lumpy"]["demand_class"] == "lumpy"
    assert got["once"]["demand_class"] is None and got["once"]["mean_interval"] is None
