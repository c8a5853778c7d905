"""The corrected line table as it stood at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandseries.functions.parsing import parse_quantity
from demandseries.operators.lines import clean_lines
from demandseries.operators.series import KEY, VALUE
from demandseries.session import new_work_dir
from demandseries.sources.tables import read_corrections, read_order_lines
from demandseries.sources.versions import Version, publish, read_parts, read_version, write_parts

_STATE = f"order_date date, {VALUE} double, correction_id long, corrections long"
CHANGES_SCHEMA = f"line_id long, {KEY} string, {_STATE}, month date, is_new boolean, is_changed boolean, demand_change double"


def _month(moment: str) -> F.Column:
    return F.date_trunc("month", moment).cast("date")


def line_changes(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """The state of every line at the end of each month in which it arrives or is corrected.

    A line arrives with its earliest delivery. A correction counts from its own month on, one older
    than its line from the line's arrival on; corrections of lines that never arrive
    are left out. All steps run by line id, behind one exchange.
    """
    arrived = clean_lines(lines).select(
        "line_id", _month("received_at").alias("month"), F.struct(KEY, "need_date", "demand").alias("line"))
    read = F.coalesce(parse_quantity("new_demand"), F.lit(0.0))
    corrected = corrections.dropDuplicates(["correction_id"]).select(
        "line_id", _month("corrected_at").alias("month"), F.struct("corrected_at", "correction_id", read.alias("demand")).alias("correction"))
    of_line = Window.partitionBy("line_id")
    since = F.max(F.when(F.col("line").isNotNull(), F.col("month"))).over(of_line)
    states = (arrived.unionByName(corrected, allowMissingColumns=True).repartition("line_id")
              .withColumn("since", since).where(F.col("since").isNotNull())
              .groupBy("line_id", F.greatest("month", "since").alias("month"))
              .agg(F.max("line").alias("line"), F.max("correction").alias("correction"), F.count("correction").alias("count")))
    so_far = of_line.orderBy("month")
    latest = F.max("correction").over(so_far)
    current = (states.select("line_id", "month", F.max("line").over(of_line).alias("line"), latest.alias("latest"),
                             F.sum("count").over(so_far).alias("corrections"))
               .select("line_id", f"line.{KEY}", F.col("line.need_date").alias("order_date"),
                       F.when(F.col("latest").isNull(), F.col("line.demand")).otherwise(F.col("latest.demand")).alias(VALUE),
                       "latest.correction_id", "corrections", "month"))
    before = F.lag(F.struct(VALUE, "correction_id")).over(so_far)
    return (current.withColumn("before", before)
            .select("*", F.col("before").isNull().alias("is_new"),
                    (F.col("before").isNotNull() & ~F.struct(VALUE, "correction_id").eqNullSafe(F.col("before"))).alias("is_changed"),
                    (F.col(VALUE) - F.coalesce(f"before.{VALUE}", F.lit(0.0))).alias("demand_change")).drop("before"))


def publish_line_versions(spark: SparkSession, data_dir: str, root: str) -> None:
    """Publish a version of the line table for each month of the two feeds that has none yet.

    A version adds one part, the changes of its month, to those before it, so the work grows with the
    changes and not with the number of versions. A run that stops midway leaves the
    versions published so far; the next one goes on after them.
    """
    lines, corrections = read_order_lines(spark, data_dir), read_corrections(spark, data_dir)
    active = lines.select(_month("received_at").alias("month")).union(corrections.select(_month("corrected_at")))
    version = read_version(spark, root)
    done = version.notes.get("months", [])
    months = sorted(str(row.month) for row in active.distinct().collect() if row.month)  # one value per calendar month
    waiting = [month for month in months if not done or month > done[-1]]
    if not waiting:
        return
    changes = line_changes(lines, corrections).where(F.col("month") >= F.lit(waiting[0]).cast("date"))
    parts = write_parts(changes, root, "changes", "month")
    for month in waiting:
        held = version.parts.get("changes", {}) | ({month: parts[month]} if month in parts else {})
        version = Version(version.number + 1, {"changes": held}, {"months": [*version.notes.get("months", []), month]})
        publish(spark, root, version)


def line_table_at(spark: SparkSession, root: str, number: int | None = None) -> DataFrame:
    """The complete line table of one version, by default the last."""
    changes = read_parts(spark, root, read_version(spark, root, number), "changes", CHANGES_SCHEMA)
    state = F.struct(KEY, "order_date", VALUE, "correction_id", "corrections")
    return changes.groupBy("line_id").agg(F.max_by(state, "month").alias("state")).select("line_id", "state.*")


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, changes and total demand of every published version."""
    version = read_version(spark, root)
    months = spark.createDataFrame([(n, month) for n, month in enumerate(version.notes.get("months", []), 1)],
                                   "version int, month string").withColumn("month", F.col("month").cast("date"))
    sums = (read_parts(spark, root, version, "changes", CHANGES_SCHEMA).groupBy("month")
            .agg(F.count_if("is_new").alias("added"), F.count_if("is_changed").alias("changed"), F.sum("demand_change").alias("demand")))
    so_far = Window.orderBy("version")  # one row per month
    return (months.join(sums, "month", "left").na.fill(0, ["added", "changed", "demand"])
            .select("version", "month", F.sum("added").over(so_far).alias("lines"), "added", "changed",
                    F.sum("demand").over(so_far).alias(VALUE)))


def versioned_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corrected line table month by month and summarise its versions."""
    root = new_work_dir(spark, "line-versions")
    publish_line_versions(spark, data_dir, root)
    return version_summary(spark, root)
