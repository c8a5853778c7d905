"""Refreshed scores equal those of a full run, and only changed series are computed."""

import pytest
from pyspark.sql import functions as F

from demandseries.operators.lines import clean_lines
from demandseries.operators.series import KEY
from demandseries.plans import pipeline as P
from demandseries.plans import score_refresh, series_queries
from demandseries.session import new_work_dir
from demandseries.sources.tables import read_order_lines
from demandseries.streaming.merge import merge_lines


def by_key(scores):
    return {r[KEY]: pytest.approx(tuple(r)[1:], nan_ok=True) for r in scores.collect()}


def test_refresh_equals_a_full_run(spark, sf0001, monkeypatch):
    prepared, prepare = [], P.prepare_series

    def recording(daily, *args, **options):
        prepared.append({r[0] for r in daily.select(KEY).distinct().collect()})
        return prepare(daily, *args, **options)

    monkeypatch.setattr(P, "prepare_series", recording)
    root, lines = new_work_dir(spark, "test-refresh"), read_order_lines(spark, sf0001)
    late = F.col("received_at") >= F.lit("2016-10-01").cast("timestamp_ntz")
    merge_lines(lines.where(~late), root)
    score_refresh.refresh_scores(spark, root)
    merge_lines(lines.where(late), root)
    report = {r[KEY]: r for r in score_refresh.refresh_scores(spark, root).collect()}
    assert prepared[1] == report.keys() and 0 < len(report) < len(prepared[0] | prepared[1])

    # Lines count by their earliest delivery, so resends of older lines change no series.
    new = (clean_lines(lines).where(late & (F.col("demand") != 0) & F.col(KEY).isNotNull()
                                    & F.col("need_date").between("2012-01-05", "2016-12-28"))
           .groupBy(KEY).agg(F.count("*"), F.count_distinct("need_date")))
    assert {k: (r.new_lines, r.changed_days) for k, r in report.items()} == {r[0]: (r[1], r[2]) for r in new.collect()}

    full = by_key(series_queries.all_keys_baseline_scores(spark, sf0001))
    assert {r[KEY]: tuple(r)[1:] for r in score_refresh.saved_scores(spark, root).collect()} == full
    for key, row in report.items():
        assert (row.new_average is not None) == (key in full)

    count = len(prepared)
    merge_lines(lines.where(late), root)
    assert score_refresh.refresh_scores(spark, root).count() == 0 and len(prepared) == count


def test_series_are_prepared_in_tasks_of_a_bounded_number(spark, sf0001, monkeypatch):
    tasks, prepare = [], P.prepare_series

    def recording(daily, *args, **options):
        tasks.append((daily.rdd.getNumPartitions(), daily.select(KEY).distinct().count()))
        return prepare(daily, *args, **options)

    monkeypatch.setattr(P, "prepare_series", recording)
    monkeypatch.setattr(score_refresh, "SERIES_PER_TASK", 20)
    root = new_work_dir(spark, "test-refresh")
    merge_lines(read_order_lines(spark, sf0001), root)
    score_refresh.refresh_scores(spark, root)
    (n_tasks, n_series), = tasks
    assert n_tasks == n_series // 20 + 1 > 2
