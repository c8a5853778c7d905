"""Keeps the saved baseline scores of all series current as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandseries.operators.series import CALENDAR_END, CALENDAR_START, DATE, KEY, VALUE
from demandseries.plans import pipeline as P
from demandseries.plans.reuse import materialize
from demandseries.session import new_work_dir
from demandseries.sources.tables import read_order_lines
from demandseries.sources.versions import Version, publish, read_parts, read_version, write_parts
from demandseries.streaming.merge import changed_deliveries, merge_lines, table_of

SCORES_SCHEMA = f"{KEY} string, mape_average double, mape_persistence double, rmse_average double, rmse_persistence double"

# A series grows to one row for each day of the calendar when it is prepared. So many fit into a task's memory.
SERIES_PER_TASK = 250


def saved_scores(spark: SparkSession, root: str, number: int | None = None) -> DataFrame:
    """The score table of the store at ``root``, as of the last or an earlier version."""
    return read_parts(spark, root, read_version(spark, root, number), "scores", SCORES_SCHEMA)


def _changed_series(spark: SparkSession, root: str, then: Version, now: Version) -> DataFrame:
    """Series with other lines in ``now`` than in ``then``: their new lines and the days of these.

    Only lines that can change a prepared series count: those with a quantity, needed inside
    the calendar. Parts of the line table that both versions share are read only for lines that changed.
    """
    came, went = (rows.where(F.col(KEY).isNotNull() & (F.col(VALUE) != 0) & F.col(DATE).between(CALENDAR_START, CALENDAR_END))
                  .select(KEY, DATE) for rows in changed_deliveries(spark, root, then, now))
    return (came.withColumn("came", F.lit(True)).unionByName(went.withColumn("came", F.lit(False)))
            .groupBy(KEY, DATE).agg(F.count_if("came").alias("lines"))
            .groupBy(KEY).agg(F.sum("lines").alias("new_lines"), F.count_if(F.col("lines") > 0).alias("changed_days")))


def refresh_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the series again whose lines changed since the scores were last saved.

    ``root`` is a store that ``merge_lines`` keeps. Its version notes which version the
    scores belong to; the first call scores every series. The others keep their rows and aren't
    prepared. Returns the changed series with their scores before and after.
    """
    now = read_version(spark, root)
    scored = now.notes.get("scored_version")
    then = read_version(spark, root, scored) if scored else Version()
    changed = materialize(_changed_series(spark, root, then, now), "changed-series")
    old = read_parts(spark, root, now, "scores", SCORES_SCHEMA)
    if changed.isEmpty():
        new = old
    else:
        daily = table_of(spark, root, now, "daily").where("lines > 0").select(KEY, DATE, VALUE)
        daily = daily.join(changed.select(KEY), KEY, "left_semi").repartition(changed.count() // SERIES_PER_TASK + 1, KEY)
        new = materialize(P.baseline_scores(P.prepare_series(daily)), "new-scores")
        merged = old.join(changed.select(KEY), KEY, "left_anti").unionByName(new)
        parts = now.parts | {"scores": write_parts(merged, root, "scores", "'all'")}
        publish(spark, root, Version(now.number + 1, parts, now.notes | {"scored_version": now.number + 1}))

    def named(scores: DataFrame, when: str) -> DataFrame:
        return scores.select(KEY, *(F.col(f"mape_{model}").alias(f"{when}_{model}") for model in ("average", "persistence")))

    return (changed.join(named(old, "old"), KEY, "left").join(named(new, "new"), KEY, "left")
            .select(KEY, "new_lines", "changed_days", "old_average", "new_average", "old_persistence", "new_persistence"))


def refresh_changed_series(spark: SparkSession, data_dir: str, cutoff: str = "2017-01-01 00:00:00") -> DataFrame:
    """Score all series from the lines received before ``cutoff``, then bring the scores up to date with the rest."""
    root = new_work_dir(spark, "score-refresh")
    lines = read_order_lines(spark, data_dir)
    late = F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")
    merge_lines(lines.where(~late), root)
    refresh_scores(spark, root)
    merge_lines(lines.where(late), root)
    return refresh_scores(spark, root)
