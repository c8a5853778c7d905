"""Merging of newly arrived lines and corrections into a store of versioned tables.

The store holds the tables

* ``lines``: every order line once, as first delivered, with its latest correction,
* ``daily``: demand and lines per series key and need day,
* ``arrivals``: the volume of the feed per arrival day (see ``reports.arrival_volume``).

A merge only adds parts: the merged deliveries, later states of lines that the store has, and what
these add to the sums of the other tables. It reads and parses the merged rows once; the sums come from the written part. So its work grows with the merged rows, apart from one look at
the ids and times of the stored lines. Reading a table puts its parts together. The changes of
all tables are published as one version. The order of arrival doesn't matter, and merging
the same rows again changes nothing, so a merge that was stopped is simply repeated.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandseries.operators.joins import join_small
from demandseries.operators.lines import latest_corrections, numbered_deliveries, parse_lines
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.sources.versions import Version, publish, read_parts, read_version, write_part

# A line is on time if it arrives at most this many days after its need date.
ON_TIME_DAYS = 30

DELIVERY = f"{KEY} string, {DATE} date, {VALUE} double, received_at timestamp_ntz"
CORRECTION = "correction_id long, corrected_at timestamp_ntz, corrected_demand double, correction_ids array<long>"
SCHEMAS = {
    # All deliveries. ``repeated`` is true for those that come after another one of their line, else null. ``known_at``
    # is the time of the line's delivery in earlier parts; a row that precedes it stands in ``changes`` too.
    "lines": f"line_id long, {DELIVERY}, known_at timestamp_ntz, repeated boolean",
    "changes": f"line_id long, {DELIVERY}, {CORRECTION}, merged long",
    "daily": f"{KEY} string, {DATE} date, {VALUE} double, lines long, on_time_demand double, on_time_lines long",
    "arrivals": "arrival_day date, rows long, new_lines long, bad_date long, late long, demand double",
}
SUM_KEYS = {"daily": [KEY, DATE], "arrivals": ["arrival_day"]}


def stored_table(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """One table of the store, as of the last or an earlier version."""
    return table_of(spark, root, read_version(spark, root, version), table)


def table_of(spark: SparkSession, root: str, version: Version, table: str) -> DataFrame:
    """One table of the store, put together from the parts that ``version`` lists."""
    if table == "lines":
        return _lines(spark, root, version)
    rows = read_parts(spark, root, version, table, SCHEMAS[table])
    return _summed(rows, SUM_KEYS[table]) if len(version.parts.get(table, {})) > 1 else rows


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in rows.columns if name not in keys))


def _lines(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The last state of each line."""
    first = (read_parts(spark, root, version, "lines", SCHEMAS["lines"])
             .where("known_at is null and repeated is null").drop("known_at", "repeated"))
    changes = read_parts(spark, root, version, "changes", SCHEMAS["changes"])
    if not version.parts.get("changes"):
        return first.unionByName(changes.drop("merged"), allowMissingColumns=True)
    last = (changes.groupBy("line_id").agg(F.max_by(F.struct(*changes.columns), "merged").alias("last"))
            .select("last.*").drop("merged"))
    return join_small(first, last.select("line_id"), "line_id", "left_anti").unionByName(last, allowMissingColumns=True)


def changed_deliveries(spark: SparkSession, root: str, then: Version, now: Version) -> tuple[DataFrame, DataFrame]:
    """Deliveries that count in ``now`` but not in ``then``, and those that count only in ``then``.

    Reads the parts that ``now`` has in addition, and of the others only the lines that these change.
    """
    newer = Version(now.number, {table: {value: folder for value, folder in parts.items() if value not in then.parts.get(table, {})}
                                 for table, parts in now.parts.items()})
    came = _lines(spark, root, newer)
    changes = read_parts(spark, root, newer, "changes", SCHEMAS["changes"])
    if not newer.parts.get("changes"):
        return came, came.limit(0)
    went = join_small(_lines(spark, root, then), changes.select("line_id").distinct(), "line_id", "left_semi")
    delivery = ["line_id", "received_at"]  # a correction leaves both as they are
    return (join_small(came, went.select(delivery), delivery, "left_anti"),
            went.join(came.select(delivery), delivery, "left_anti"))


def _with(version: Version, parts: dict[str, str], notes: dict | None = None) -> Version:
    """The version after ``version``, with one more part of some tables."""
    number = version.number + 1
    tables = {table: version.parts.get(table, {}) | ({str(number): parts[table]} if table in parts else {})
              for table in version.parts | parts}
    return Version(number, tables, version.notes if notes is None else notes)


def _write_lines(rows: DataFrame, root: str, version: Version) -> dict[str, str]:
    """Write all deliveries, and the new state of lines that the store holds from a later time."""
    spark, number = rows.sparkSession, version.number + 1
    parsed = parse_lines(rows).select("line_id", KEY, F.col("need_date").alias(DATE), F.col("demand").alias(VALUE), "received_at")
    arrived, repeated = numbered_deliveries(parsed, "delivery"), F.col("delivery") > 1
    stored = _lines(spark, root, version)
    if version.parts.get("lines"):
        known = stored.select("line_id", F.col("received_at").alias("known_at"))
        arrived = arrived.join(known, "line_id", "left")
        repeated |= F.col("known_at").isNotNull() & F.coalesce(F.col("received_at") >= F.col("known_at"), F.lit(True))
    parts = {"lines": write_part(arrived.withColumn("repeated", F.when(repeated, True)).drop("delivery"), root, "lines")}
    earlier = (read_parts(spark, root, _with(version, parts), "lines", SCHEMAS["lines"], [str(number)])
               .where("known_at is not null and repeated is null").drop("known_at", "repeated"))
    if not earlier.isEmpty():
        corrected = stored.select("line_id", *(name for name in stored.columns if name not in earlier.columns))
        changes = join_small(corrected, earlier, "line_id").withColumn("merged", F.lit(number).cast("long"))
        parts["changes"] = write_part(changes, root, "changes")
    return parts


def merge_lines(rows: DataFrame, root: str, batch: int | None = None, sums: Collection[str] = tuple(SUM_KEYS)) -> None:
    """Merge raw order lines into the store at ``root``.

    Of the deliveries of a line the earliest counts, whenever it is merged. With
    ``batch``, the number of a batch in a stream, the arrivals are counted too. They count
    every delivery, also repeated ones, so a batch up to the last one merged is skipped.
    ``sums`` names the tables that the store keeps beside the lines; all its merges must name the same.
    """
    spark = rows.sparkSession
    version = read_version(spark, root)
    if batch is not None and batch <= version.notes.get("lines_batch", -1):
        return
    if "daily" in sums and "lines" in version.parts and "daily" not in version.parts:
        raise ValueError(f"the store at {root} has lines that no daily demand was kept of")
    parts = _write_lines(rows, root, version)

    # What each line adds, less what its stored delivery had added.
    came, went = changed_deliveries(spark, root, version, _with(version, parts))
    signed = came.withColumn("sign", F.lit(1))
    if "changes" in parts:
        signed = signed.unionByName(went.withColumn("sign", F.lit(-1)))
    if "daily" in sums:
        on_time = F.when(F.datediff(F.col("received_at").cast("date"), DATE) <= ON_TIME_DAYS, F.col("sign")).otherwise(0)
        by_day = signed.groupBy(KEY, DATE).agg(
            F.sum(F.col(VALUE) * F.col("sign")).alias(VALUE), F.sum("sign").alias("lines"),
            F.sum(F.col(VALUE) * on_time).alias("on_time_demand"), F.sum(on_time).alias("on_time_lines"))
        parts["daily"] = write_part(by_day, root, "daily")

    def added(table: str, schema: str) -> DataFrame:
        return read_parts(spark, root, _with(version, parts), table, schema, [str(version.number + 1)])

    notes = dict(version.notes)
    if batch is not None:
        notes["lines_batch"] = batch
        if "arrivals" in sums:
            parts["arrivals"] = write_part(_arrivals(added("lines", SCHEMAS["lines"]), signed), root, "arrivals")
    times = added("arrivals" if "arrivals" in parts else "lines", "received_at timestamp_ntz")
    last = times.agg(F.date_format(F.max("received_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    notes["last_received_at"] = max(filter(None, (last, notes.get("last_received_at"))), default=None)
    publish(spark, root, _with(version, parts, notes))


def _arrivals(deliveries: DataFrame, signed: DataFrame) -> DataFrame:
    """Volume of the feed per arrival day that newly merged deliveries add, and the day's last ``received_at``."""
    day, none = F.col("received_at").cast("date").alias("arrival_day"), F.lit(0).cast("long")
    late = F.datediff(F.col("received_at").cast("date"), DATE) > ON_TIME_DAYS
    delivered = deliveries.groupBy(day).agg(
        F.count("*").alias("rows"), none.alias("new_lines"), F.count_if(F.col(DATE).isNull()).alias("bad_date"),
        F.count_if(late).alias("late"), F.lit(0.0).alias("demand"), F.max("received_at").alias("received_at"))
    first = signed.groupBy(day).agg(none.alias("rows"), F.sum("sign").alias("new_lines"), none.alias("bad_date"), none.alias("late"),
                                    F.sum(F.col(VALUE) * F.col("sign")).alias("demand"))
    days = delivered.unionByName(first, allowMissingColumns=True)
    sums = (F.sum(name).alias(name) for name in first.columns if name != "arrival_day")
    return days.groupBy("arrival_day").agg(*sums, F.max("received_at").alias("received_at"))


def merge_corrections(corrections: DataFrame, root: str) -> None:
    """Give the stored lines their latest correction; those of unknown lines are ignored.

    A later correction wins, of two at the same instant the one with the higher
    id. The ids of all corrections of a line are kept, so each counts once.
    """
    spark = corrections.sparkSession
    version = read_version(spark, root)
    ids = corrections.groupBy("line_id").agg(F.collect_set("correction_id").alias("new_ids"))
    latest = (latest_corrections(corrections).join(ids, "line_id")
              .select("line_id", "new_ids", F.struct("corrected_at", "correction_id", "corrected_demand").alias("new")))
    held = F.coalesce("correction_ids", F.array().cast("array<long>"))
    old = F.when(F.col("correction_id").isNotNull(), F.struct("corrected_at", "correction_id", "corrected_demand"))
    changed = (_lines(spark, root, version).join(latest, "line_id").where(F.size(F.array_except("new_ids", held)) > 0)
               .withColumn("winner", F.greatest(old, "new"))
               .select("line_id", KEY, DATE, VALUE, "received_at", "winner.correction_id", "winner.corrected_at",
                       "winner.corrected_demand", F.array_union(held, "new_ids").alias("correction_ids"),
                       F.lit(version.number + 1).cast("long").alias("merged")))
    after = _with(version, {"changes": write_part(changed, root, "changes")})
    if not read_parts(spark, root, after, "changes", SCHEMAS["changes"], [str(after.number)]).isEmpty():
        publish(spark, root, after)


def corrected_lines(lines: DataFrame) -> DataFrame:
    """Rows of the line table with their demand after the latest correction and the number of corrections."""
    demand = F.when(F.col("correction_id").isNull(), F.col(VALUE)).otherwise(F.col("corrected_demand"))
    return lines.select("line_id", KEY, F.col(DATE).alias("order_date"), demand.alias(VALUE), "correction_id",
                        F.coalesce(F.size("correction_ids"), F.lit(0)).cast("long").alias("corrections"))
