"""The store of versioned tables: merges in any order, stopped halfway or repeated, equal the batch queries."""

import os

import pytest
from pyspark.sql import functions as F

from demandseries.operators.lines import apply_corrections, clean_lines
from demandseries.operators.reports import arrival_volume
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import line_queries as lq
from demandseries.plans import series_queries as sq
from demandseries.session import new_work_dir
from demandseries.sources import versions
from demandseries.sources.tables import CORRECTIONS_SCHEMA, ORDER_LINES_SCHEMA, read_corrections, read_order_lines
from demandseries.streaming import jobs, merge


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=str)


@pytest.fixture(scope="module")
def feed(spark, sf0001, tmp_path_factory):
    """The line feed in several files, in no order of arrival, with made-up repeats whose content differs."""
    root = str(tmp_path_factory.mktemp("feed"))
    lines = read_order_lines(spark, sf0001)
    altered = (lines.where("line_id % 97 = 0").withColumn("order_demand", F.lit("7"))
               .withColumn("order_date", F.lit("2015/3/4"))
               .withColumn("received_at", F.col("received_at") + F.expr("make_dt_interval(0, 1) * ((line_id % 3) - 1)"))
               .where("line_id % 3 <> 1"))
    lines.unionByName(altered).repartition(4, "received_at").write.parquet(os.path.join(root, "order_lines.parquet"))
    read_corrections(spark, sf0001).repartition(3).write.parquet(os.path.join(root, "line_corrections.parquet"))
    return root


def test_a_long_feed_is_merged_in_few_batches_that_only_add_parts(spark, feed):
    root = new_work_dir(spark, "test-store")
    jobs.stream_lines(spark, feed, root)
    kept = [versions.read_version(spark, root, number).parts["lines"].items() for number in range(1, 5)]
    assert all(before < after for before, after in zip(kept, kept[1:]))
    together = new_work_dir(spark, "test-store")
    jobs.stream_lines(spark, feed, together, 1 << 30)
    assert len(versions.published_versions(spark, together)) == 1
    for table in ("lines", "arrivals"):
        columns = merge.stored_table(spark, root, table).columns
        assert rows(merge.stored_table(spark, together, table), *columns) == rows(merge.stored_table(spark, root, table))


def test_daily_demand_is_kept_from_the_first_merge_on(spark, sf0001):
    root, lines = new_work_dir(spark, "test-store"), read_order_lines(spark, sf0001)
    merge.merge_lines(lines, root, sums=())
    with pytest.raises(ValueError, match="daily demand"):
        merge.merge_lines(lines, root)


def test_a_stream_reads_in_small_pieces_and_restores_the_setting(spark, sf0001, monkeypatch):
    name, seen = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(name)
    monkeypatch.setattr(jobs, "merge_lines", lambda batch, *args: seen.append(batch.sparkSession.conf.get(name)))
    jobs.stream_lines(spark, sf0001, new_work_dir(spark, "test-store"))
    assert set(seen) == {jobs.READ_BYTES} and spark.conf.get(name) == before


def test_a_merge_reads_the_feed_once(spark, sf0001):
    lines, read = read_order_lines(spark, sf0001), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    root, n_rows = new_work_dir(spark, "test-store"), lines.count()
    for number in (1, 2):  # the second merge also compares with the stored lines
        merge.merge_lines(lines.mapInArrow(counted, lines.schema), root, number)
        assert read.value == number * n_rows
    assert merge.stored_table(spark, root, "arrivals").agg(F.sum("rows")).first()[0] == 2 * n_rows


def test_a_merge_stopped_halfway_loses_nothing(spark, sf0001, monkeypatch):
    root = new_work_dir(spark, "test-store")
    lines = read_order_lines(spark, sf0001)
    early = F.col("received_at") < F.lit("2015-01-01").cast("timestamp_ntz")
    merge.merge_lines(lines.where(early), root)
    first = rows(merge.stored_table(spark, root, "daily"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # all parts are written, but the version isn't published
        patched.setattr(merge, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.merge_lines(lines.where(~early), root)
    assert rows(merge.stored_table(spark, root, "daily")) == first
    for _ in range(2):  # the second time changes nothing
        merge.merge_lines(lines.where(~early), root)
        assert rows(merge.stored_table(spark, root, "daily").where("lines > 0"), KEY, DATE, VALUE, "lines") == \
            rows(sq.daily_demand(spark, sf0001), KEY, DATE, VALUE, "lines")
    assert rows(merge.stored_table(spark, root, "daily", version=1)) == first
    last = versions.read_version(spark, root).notes["last_received_at"]
    assert last == lines.agg(F.max("received_at")).first()[0].strftime("%Y-%m-%d %H:%M:%S.%f")


def test_corrections_are_merged_into_the_line_table(spark):
    # Made-up lines and corrections: several of one line, two at one instant, copies, one without a line.
    lines = spark.createDataFrame(
        [(i, "P", "W", "C", "2014/1/2", str(i)) for i in range(5)],
        "line_id long, product_code string, warehouse string, product_category string, order_date string, order_demand string"
    ).withColumn("received_at", F.lit("2014-01-01").cast("timestamp_ntz")).select(ORDER_LINES_SCHEMA.fieldNames())
    feed = [(10, 1, 1, "100"), (11, 1, 3, "101"), (12, 1, 2, "102"), (13, 2, 5, "103"), (14, 2, 5, None), (11, 1, 3, "101"), (15, 77, 1, "9")]
    feed = [spark.createDataFrame([row], "correction_id long, line_id long, day int, new_demand string")
            .select("correction_id", "line_id", F.expr("timestamp_ntz '2014-02-01' + make_dt_interval(day)").alias("corrected_at"),
                    "new_demand", F.lit(None).cast("string").alias("reason")).to(CORRECTIONS_SCHEMA) for row in feed]
    root = new_work_dir(spark, "test-store")
    merge.merge_lines(lines, root)
    for one in feed:
        merge.merge_corrections(one, root)
    found = merge.corrected_lines(merge.stored_table(spark, root, "lines"))
    assert rows(found, "line_id", VALUE, "correction_id", "corrections") == [
        (0, 0.0, None, 0), (1, 101.0, 11, 3), (2, 0.0, 14, 2), (3, 3.0, None, 0), (4, 4.0, None, 0)]
    count = len(versions.published_versions(spark, root))
    merge.merge_corrections(feed[0].unionByName(feed[3]), root)
    assert len(versions.published_versions(spark, root)) == count


def test_corrected_lines_equal_a_join(spark, sf001):
    joined = apply_corrections(clean_lines(read_order_lines(spark, sf001)), read_corrections(spark, sf001))
    assert rows(lq.apply_line_corrections(spark, sf001), "line_id", VALUE, "correction_id") == \
        rows(joined, "line_id", "demand", "correction_id")
