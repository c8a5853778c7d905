"""Feed reports on a few made-up deliveries, with written-out results."""

import datetime as dt

import pytest

from demandseries.operators import reports
from demandseries.operators.lines import orphan_corrections

LINES = ("line_id long, product_code string, warehouse string, product_category string, order_date string, "
         "order_demand string, received_at timestamp_ntz")


def at(day, hour=8):
    return dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00")


@pytest.fixture(scope="module")
def lines(spark):
    def row(line, need, demand, received):
        return (line, "P", "W", "C", need, demand, received)

    return spark.createDataFrame([
        row(1, "2014/3/1", "10", at("2014-02-20")), row(1, "2014/3/1", "10", at("2014-02-20")),
        row(1, "2014/3/1", "99", at("2014-04-02")),
        row(2, "2014/3/1", "(5)", at("2014-02-20", 9)),
        row(3, "2014/2/30", "7", at("2014-04-02")), row(3, "2014/2/30", "7", at("2014-05-01")),
        row(3, "2014/2/30", "7", at("2014-05-01")),
        row(4, "2014/3/2", None, at("2014-04-02"))], LINES)


def test_repeated_deliveries_by_month(lines):
    # Two equal rows that arrive after the first delivery are one resend and one copy of it.
    found = {r["month"].isoformat(): (r["copies"], r["resends"], r["lines"]) for r in reports.duplicate_deliveries(lines).collect()}
    assert found == {"2014-02-01": (1, 0, 1), "2014-04-01": (0, 1, 1), "2014-05-01": (1, 1, 1)}


def test_arrival_days(lines):
    found = {r["arrival_day"].isoformat(): tuple(r)[1:] for r in reports.arrival_volume(lines).collect()}
    # rows, new lines, repeats, unreadable dates, late rows, demand of new lines
    assert found["2014-02-20"] == (3, 2, 1, 0, 0, 10.0)
    assert found["2014-04-02"] == (3, 2, 1, 1, 2, 7.0)
    assert found["2014-05-01"] == (2, 0, 2, 2, 0, 0.0)


def test_late_lines_by_need_month(spark):
    need = dt.date(2014, 3, 1)
    rows = [("W", need, 4.0, at("2014-03-31", 23)), ("W", need, 5.0, at("2014-04-01", 0)), ("W", need, None, at("2014-04-09")),
            (None, need, 2.0, at("2014-02-20")), ("W", None, 8.0, at("2015-01-01"))]
    clean = spark.createDataFrame(rows, "warehouse string, need_date date, demand double, received_at timestamp_ntz")
    month = dt.date(2014, 3, 1)
    assert [tuple(r) for r in reports.late_arrivals(clean).collect()] == [(month, None, 1, 0, 0.0, -9), (month, "W", 3, 2, 5.0, 39)]


def test_corrections_of_lines_that_never_arrived(spark, lines):
    rows = [(10, 1, at("2014-05-01"), "3", "typo"), (11, 77, at("2014-05-01"), " 4 ", None),
            (11, 77, at("2014-05-01"), " 4 ", None), (12, None, at("2014-05-02"), "5", "x")]
    corrections = spark.createDataFrame(
        rows, "correction_id long, line_id long, corrected_at timestamp_ntz, new_demand string, reason string")
    found = orphan_corrections(corrections, lines).collect()
    assert sorted((r["correction_id"], r["line_id"], r["new_demand"]) for r in found) == [(11, 77, " 4 "), (12, None, "5")]
