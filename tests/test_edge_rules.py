"""Rules that only show on unusual rows; all rows are made up for the tests."""

import datetime as dt

import pytest

from demandseries.functions.parsing import parse_need_date, parse_quantity
from demandseries.operators.approx import approx_days_per_key
from demandseries.operators.reshape import pivot_wide
from demandseries.operators.series import fill_calendar
from demandseries.plans import line_queries as lq
from demandseries.plans import series_queries as sq
from demandseries.sources.tables import ORDER_LINES_SCHEMA

DAY = dt.date(2014, 3, 1)
DAILY = "model_key string, date date, order_demand double"


def test_white_space_around_dates_and_quantities_is_skipped(spark):
    texts = [" 2014/3/1\n", "\v2014-03-01\f", "2014-3-1", "2014/2/30", "2014/3-1", "2014-03", "\t+12.5\r", "12d", "1e3", "( 7 )", ""]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", parse_need_date("text"), parse_quantity("text")).collect()
    assert {r[0]: r[1] for r in found if r[1]} == {texts[0]: DAY, texts[1]: DAY}
    assert {r[0]: r[2] for r in found if r[2] is not None} == {texts[6]: 12.5}


def test_keys_without_a_day_in_the_calendar_keep_all_rows(spark):
    rows = [("a", DAY, 5.0), ("none", None, 1.0), ("late", dt.date(2019, 1, 1), 2.0), (None, DAY, 3.0)]
    filled = fill_calendar(spark.createDataFrame(rows, DAILY), "2014-02-27", "2014-03-02").collect()
    assert len(filled) == 12 and {r["model_key"] for r in filled} == {"a", "none", "late"}
    assert [(r["model_key"], r["date"]) for r in filled if r["order_demand"]] == [("a", DAY)]


def test_wide_table_tells_keys_apart_that_differ_in_case(spark):
    rows = [("a`b", DAY, 1.0), ("A`B", DAY, 2.0), ("c", DAY + dt.timedelta(1), 3.0)]
    wide = pivot_wide(spark.createDataFrame(rows, DAILY), ["a`b", "A`B", "c"]).collect()
    assert [tuple(r)[1:] for r in wide] == [(1.0, 2.0, None), (None, None, 3.0)]


def test_days_per_key_count_each_day_once(spark):
    days = [DAY + dt.timedelta(i) for i in range(14)]
    rows = [("k", d) for d in [*days, *days, None]] + [("only null", None), (None, DAY)]
    found = approx_days_per_key(spark.createDataFrame(rows, "model_key string, need_date date")).collect()
    assert {tuple(r) for r in found} == {("k", 15), ("only null", 1), (None, 1)}


@pytest.fixture(scope="module")
def late_feed(spark, tmp_path_factory):
    """Files out of arrival order, one with a repeat eight months later."""
    folder = tmp_path_factory.mktemp("feed")

    def line(line_id, day, warehouse="DC-01", date="2014/3/1"):
        return (line_id, "PRD-000001", warehouse, "CAT-001", date, "4", dt.datetime.combine(day, dt.time(8)))

    later = DAY + dt.timedelta(240)
    files = [[line(1, DAY), line(2, DAY, "nowhere")], [line(1, later), line(3, later, None)],
             [line(4, DAY - dt.timedelta(9), date=None), line(2, DAY - dt.timedelta(1), "nowhere")]]
    for rows in files:
        (spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1)
         .write.mode("append").parquet(str(folder / "order_lines.parquet")))
    spark.createDataFrame([("DC-01", "north")], "warehouse_code string, region string").write.parquet(
        str(folder / "warehouses.parquet"))
    return str(folder)


def test_lines_of_no_known_warehouse_have_a_region(spark, late_feed):
    found = {(r["region"], r["lines"]) for r in lq.region_daily_demand(spark, late_feed).collect()}
    assert found == {("north", 1), ("unknown", 2)}


def test_single_series_by_key(spark, sf0001):
    key = sq.top30_keys(spark, sf0001).where("place = 5").first()["model_key"]
    rows = sq.etl_thirty_series(spark, sf0001).collect()
    assert [tuple(r) for r in sq.single_series(spark, sf0001, key).collect() if r["date"]] == sorted(
        (r["date"], r["order_demand"]) for r in rows if r["model_key"] == key and r["date"])
