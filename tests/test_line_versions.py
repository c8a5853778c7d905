"""Monthly versions of the line table against the table computed from the rows known at the time."""

import os

import pytest
from pyspark.sql import functions as F

from demandseries.operators.lines import apply_corrections, clean_lines
from demandseries.plans import line_versions as lv
from demandseries.session import new_work_dir
from demandseries.sources import versions
from demandseries.sources.tables import read_corrections, read_order_lines


def state_before(spark, data_dir, end):
    """Line id, demand and correction of the lines, computed from what was received before ``end`` alone."""
    known = [df.where(F.col(moment) < F.lit(end).cast("timestamp_ntz")) for df, moment in
             ((read_order_lines(spark, data_dir), "received_at"), (read_corrections(spark, data_dir), "corrected_at"))]
    return {r[0]: (r[1], r[2]) for r in apply_corrections(clean_lines(known[0]), known[1])
            .select("line_id", "demand", "correction_id").collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_the_table_of_their_month(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.exists(data_dir):
        pytest.skip(f"no folder {folder}")
    root = new_work_dir(spark, "test-versions")
    lv.publish_line_versions(spark, data_dir, root)
    summary = lv.version_summary(spark, root).orderBy("version").collect()
    assert [r.version for r in summary] == list(range(1, len(summary) + 1)) == versions.published_versions(spark, root)
    for at in (0, len(summary) // 2, len(summary) - 1):
        row = summary[at]
        end = (row.month.replace(day=1).toordinal() + 32)
        end = type(row.month).fromordinal(end).replace(day=1)
        now, before = state_before(spark, data_dir, str(end)), state_before(spark, data_dir, str(row.month))
        assert {r.line_id: (r.order_demand, r.correction_id) for r in lv.line_table_at(spark, root, row.version).collect()} == now
        assert (row.lines, row.added) == (len(now), len(now.keys() - before.keys()))
        assert row.changed == sum(now[i] != before[i] for i in now.keys() & before.keys())
        assert row.order_demand == pytest.approx(sum(demand for demand, _ in now.values()))


def test_a_stopped_run_resumes_after_the_last_version(spark, sf0001, monkeypatch):
    root, whole = new_work_dir(spark, "test-versions"), new_work_dir(spark, "test-versions")
    lv.publish_line_versions(spark, sf0001, whole)
    publish = versions.publish

    def stop_at_ten(spark, root, version):
        if version.number == 10:
            raise KeyboardInterrupt
        publish(spark, root, version)

    with monkeypatch.context() as patched:
        patched.setattr(lv, "publish", stop_at_ten)
        with pytest.raises(KeyboardInterrupt):
            lv.publish_line_versions(spark, sf0001, root)
    assert versions.published_versions(spark, root) == list(range(1, 10))
    ninth = lv.line_table_at(spark, root).count()
    lv.publish_line_versions(spark, sf0001, root)
    assert lv.version_summary(spark, root).collect() == lv.version_summary(spark, whole).collect()
    assert lv.line_table_at(spark, root, 9).count() == ninth
