"""The staged forecast run, stage exports and incremental daily updates."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandseries.operators import series
from demandseries.operators.lines import clean_lines, parse_lines
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import forest_queries as fq
from demandseries.plans import pipeline as P
from demandseries.session import new_work_dir
from demandseries.sources.sinks import export_csv, write_stage
from demandseries.sources.tables import exported_order_lines, read_csv_export, read_order_lines
from demandseries.streaming.merge import merge_lines, stored_table

# What a stage was built from, and the id of that build.
MARK = "source string, build string"


def _table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _input_state(lines: DataFrame, k: int) -> str:
    """A text that changes with the files of the input or with ``k``."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = lines.select(file.alias("file")).distinct()
    return f"{k} {files.agg(F.sum(F.col('file').cast('decimal(38,0)'))).first()[0]}"


def _mark(spark: SparkSession, path: str, source: str | None, build: str) -> None:
    write_stage(spark.createDataFrame([(source, build)], MARK), path)
    _remove_marker_files(spark, path)


def _finished_build(spark: SparkSession, path: str, source: str) -> str | None:
    """The build of a stage that was finished from ``source``, if there is one."""
    if not _table_exists(spark, path):
        return None
    spark.catalog.refreshByPath(path)
    row = spark.read.schema(MARK).parquet(path).where(F.col("source") == source).first()
    return row and row["build"]


def forecast_run(spark: SparkSession, data_dir: str, run_dir: str, k: int = 30,
                 stop_after: str | None = None, rerun: bool = False) -> list[tuple[str, str, str]]:
    """Run stages one to four, each saved under ``run_dir``; finished stages are reused.

    1. clean lines (first deliveries, parsed, keyed)
    2. daily series of the ``k`` keys with the most order days
    3. prepared features (calendar, clipping, imputation, lags)
    4. per-key scores of average, persistence and forest forecasts
    5. score summary (clipped, rounded means)

    Every stage reads the saved table of the stage before it, so lineage never
    spans stages and a stopped run resumes from the last saved stage. The folder
    ``finished`` notes for each stage which build of the stage before it (for the
    first: which input files and ``k``) it was made from. A stage made from anything
    else, or stopped while it was written, is built again, and so are all after it.
    ``rerun`` builds every stage again; ``stop_after`` ends the run after the named
    stage. Returns (stage, path, ran|resumed) for the stages it reached.
    """
    return _run_stages(read_order_lines(spark, data_dir), clean_lines, run_dir, k, stop_after, rerun)


def csv_forecast_run(spark: SparkSession, source: str, run_dir: str, k: int = 30,
                     stop_after: str | None = None, rerun: bool = False) -> list[tuple[str, str, str]]:
    """``forecast_run`` from the CSV files at ``source`` instead of a table.

    The files have no line ids, so no record is taken for a repeated delivery; equal records count each.
    """
    return _run_stages(read_csv_export(spark, source), lambda records: parse_lines(exported_order_lines(records)),
                       run_dir, k, stop_after, rerun)


def _run_stages(raw: DataFrame, clean: Callable[[DataFrame], DataFrame], run_dir: str, k: int,
                stop_after: str | None, rerun: bool) -> list[tuple[str, str, str]]:
    spark = raw.sparkSession

    def table(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(run_dir, name))

    steps = {
        "clean_lines": lambda: clean(raw),
        "thirty_series": lambda: series.keep_top_series(series.daily_series(table("clean_lines")), k),
        "prepared": lambda: P.prepare_series(table("thirty_series")),
        "scores": lambda: fq.scores_from(fq.forecasts_of(table("prepared"))),
        "score_summary": lambda: fq.summary_from(table("scores")),
    }
    log: list[tuple[str, str, str]] = []
    source = _input_state(raw, k)
    for name, build_table in steps.items():
        path, mark = os.path.join(run_dir, name), os.path.join(run_dir, "finished", name)
        build = None if rerun else _finished_build(spark, mark, source)
        log.append((name, path, "resumed" if build else "ran"))
        if not build:
            build = uuid.uuid4().hex
            _mark(spark, mark, None, build)  # not finished while the table is written
            write_stage(build_table(), path)
            _remove_marker_files(spark, path)
            spark.catalog.refreshByPath(path)
            _mark(spark, mark, source, build)
        source = build
        if name == stop_after:
            break
    return log


def demand_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecast job into a fresh run folder; returns the per-key scores."""
    run_dir = new_work_dir(spark, "forecast-run")
    forecast_run(spark, data_dir, run_dir)
    return run_scores(spark, run_dir)


def run_scores(spark: SparkSession, run_dir: str) -> DataFrame:
    """The per-key scores that a finished run saved."""
    return spark.read.parquet(os.path.join(run_dir, "scores")).select(
        KEY, "mape_average", "mape_persistence", "mape_forest")


def _remove_marker_files(spark: SparkSession, folder: str) -> None:
    """Delete the ``_``/``.`` marker and checksum files a write just left in ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A checksummed file system (the local one) hides its ``.crc`` files from
    # listings; list and delete through the raw file system beneath it.
    if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs):
        fs = fs.getRawFileSystem()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            fs.delete(status.getPath(), True)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], export_dir: str) -> DataFrame:
    """Write each table as a header CSV folder ``export_dir/<name>``; list what was written.

    A rerun into the same ``export_dir`` replaces the folders. Marker and
    checksum files are removed so every name in the export is a data file.
    Returns one row per table: its name, the data rows read back from the
    CSV files and the number of header columns.
    """
    listing = None
    for name, df in tables.items():
        folder = os.path.join(export_dir, name)
        export_csv(df, folder)
        _remove_marker_files(spark, folder)
        back = spark.read.option("header", True).csv(folder)
        one = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(back.columns)).cast("int").alias("columns"))
        listing = one if listing is None else listing.unionByName(one)
    return listing


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one forecast run's stage and report tables and export them as header CSV.

    The daily series, prepared features and joined test-day forecasts are each
    saved once below the run folder, and every exported table derives from
    those saved stages, so all five tables describe the same run.
    """
    from demandseries.plans import series_queries as sq

    run_dir = new_work_dir(spark, "forecast-export")

    def saved(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(run_dir, "stages", name)
        write_stage(df, path)
        return spark.read.parquet(path)

    thirty = saved("thirty_series", sq.kept_daily(spark, data_dir))
    prepared = saved("prepared", P.prepare_series(thirty))
    forecasts = saved("forecasts", fq.forecasts_of(prepared))
    scores = fq.scores_from(forecasts)
    tables = {
        "etl_thirty_series": thirty.orderBy(KEY, DATE),
        "prepare_features": prepared,
        "spot_check_scores": scores,
        "score_summary_report": fq.summary_from(scores),
        "prediction_table": fq.predictions_from(forecasts),
    }
    return export_tables(spark, tables, os.path.join(run_dir, "csv"))


def incremental_daily_upsert(spark: SparkSession, data_dir: str,
                             cutoff: str = "2016-07-01 00:00:00") -> DataFrame:
    """Build the daily table from lines received before ``cutoff``, then merge the rest.

    The result equals the daily demand of all lines, each line counted once,
    with ``lines`` the number of distinct lines per key and day. Each version of the
    table notes the last ``received_at`` merged, where a restarted feed resumes.
    """
    root = new_work_dir(spark, "daily-upsert")
    lines = read_order_lines(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    merge_lines(lines.filter(F.col("received_at") < cut), root)
    merge_lines(lines.filter(F.col("received_at") >= cut), root)
    return stored_table(spark, root, "daily").where("lines > 0").select(KEY, DATE, VALUE, "lines")
