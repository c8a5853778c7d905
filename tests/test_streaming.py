"""Streaming jobs produce the same tables as the batch queries on the same feed."""

import os

from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import series_queries as sq


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))


def test_incremental_upsert_counts_each_line_once(spark, sf0001):
    from demandseries.plans import runs
    batch = sq.daily_demand(spark, sf0001)
    got = runs.incremental_daily_upsert(spark, sf0001, "2014-06-01 00:00:00")
    assert rows(got, [KEY, DATE, VALUE, "lines"]) == rows(batch, [KEY, DATE, VALUE, "lines"])


def test_forecast_run_resumes_from_saved_stages(spark, sf0001, tmp_path):
    from demandseries.plans import runs
    run_dir = str(tmp_path / "run")
    first = runs.forecast_run(spark, sf0001, run_dir, stop_after="thirty_series")
    assert [s[2] for s in first] == ["ran", "ran"]
    second = runs.forecast_run(spark, sf0001, run_dir)
    assert [s[2] for s in second] == ["resumed", "resumed", "ran", "ran", "ran"]
    names = [n for _, dirs, files in os.walk(run_dir) for n in dirs + files]
    assert names and not any(n.startswith(("_", ".")) for n in names)
    scores = spark.read.parquet(str(tmp_path / "run" / "scores"))
    assert scores.count() > 0
    assert set(scores.columns) >= {KEY, "mape_average", "mape_persistence", "mape_forest"}


def test_forecast_run_rebuilds_what_is_out_of_date(spark, sf0001, sf001, tmp_path):
    from demandseries.plans import runs
    run_dir = str(tmp_path / "run")

    def states(data_dir=sf0001, stop="thirty_series", **options):
        return [s[2] for s in runs.forecast_run(spark, data_dir, run_dir, stop_after=stop, **options)]

    assert states(stop="prepared") == ["ran"] * 3
    assert states(rerun=True) == ["ran"] * 2
    assert states(stop="prepared") == ["resumed", "resumed", "ran"]  # its source was built again
    assert states(k=5) == ["ran"] * 2
    assert states(sf001, k=5) == ["ran"] * 2
    # As if stopped while the second stage was written.
    runs._mark(spark, os.path.join(run_dir, "finished", "thirty_series"), None, "stopped")
    assert states(sf001, k=5) == ["resumed", "ran"]
    assert spark.read.parquet(os.path.join(run_dir, "thirty_series")).select(KEY).distinct().count() <= 5


def test_csv_export_has_headers_and_no_marker_files(spark, tmp_path):
    import datetime
    from demandseries.plans import runs
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [("k1", datetime.date(2015, 1, 2), 3.0), ("k2", datetime.date(2015, 1, 3), None)],
        f"{KEY} string, {DATE} date, {VALUE} double")
    out = str(tmp_path / "csv")
    for _ in range(2):  # a rerun replaces the earlier export
        listing = runs.export_tables(spark, {"daily": df, "keys": df.select(KEY)}, out)
        got = {r["table_name"]: (r["rows"], r["columns"]) for r in listing.collect()}
        assert got == {"daily": (2, 3), "keys": (2, 1)}
    names = [n for _, dirs, files in os.walk(out) for n in dirs + files]
    assert names and not any(n.startswith(("_", ".")) for n in names)
    text = "".join(open(os.path.join(out, "daily", f)).read()
                   for f in sorted(os.listdir(os.path.join(out, "daily"))))
    assert text.splitlines()[0] == f"{KEY},{DATE},{VALUE}" and "2015-01-02" in text
