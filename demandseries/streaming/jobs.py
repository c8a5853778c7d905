"""Structured Streaming jobs over the order-line and correction feeds.

Sources are Parquet folders read as file streams: one file per batch by default, or, to
catch up with a long feed, batches of a given size. Every batch is merged into a store of versioned tables (``merge.py``), and
readers see it as soon as its version is published. Each job keeps its progress
below the store, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandseries.sources.tables import CORRECTIONS_SCHEMA, ORDER_LINES_SCHEMA
from demandseries.streaming.merge import SUM_KEYS, merge_corrections, merge_lines

# Parsing a line takes longer than reading it, so the feed is read in pieces small enough to keep all cores busy to the end.
READ_BYTES = "32m"


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern matching ``<name>.parquet`` as a file or a folder of files."""
    return os.path.join(base_dir, name + "{.parquet,}")


def _read(spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None) -> DataFrame:
    bound = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {"maxFilesPerTrigger": 1}
    return spark.readStream.schema(schema).options(**bound).parquet(path)


def read_line_stream(spark: SparkSession, base_dir: str, batch_bytes: int | None = None) -> DataFrame:
    return _read(spark, stream_path(base_dir, "order_lines"), ORDER_LINES_SCHEMA, batch_bytes)


def read_correction_stream(spark: SparkSession, base_dir: str, batch_bytes: int | None = None) -> DataFrame:
    return _read(spark, stream_path(base_dir, "line_corrections"), CORRECTIONS_SCHEMA, batch_bytes)


def _run(stream: DataFrame, merge: Callable[[DataFrame, int], None], progress: str) -> None:
    """Merge all batches available now, each once."""
    conf, name = stream.sparkSession.conf, "spark.sql.files.maxPartitionBytes"
    before = conf.get(name)
    conf.set(name, READ_BYTES)
    try:
        (stream.writeStream.foreachBatch(merge).option("checkpointLocation", progress)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        conf.set(name, before)


def stream_lines(spark: SparkSession, base_dir: str, root: str, batch_bytes: int | None = None,
                 sums: Collection[str] = tuple(SUM_KEYS)) -> None:
    """Merge the line feed into the store: lines and, as ``sums`` names them, daily demand and arrivals.

    No state is held between batches. A batch is compared with the stored lines
    of the same ids, so a repeated delivery is recognised however late it comes.
    ``batch_bytes`` puts files together into batches of about that size.
    """
    _run(read_line_stream(spark, base_dir, batch_bytes), lambda batch, number: merge_lines(batch, root, number, sums),
         os.path.join(root, "progress", "lines"))


def stream_corrections(spark: SparkSession, base_dir: str, root: str, batch_bytes: int | None = None) -> None:
    """Merge the correction feed into the line table of the store."""
    _run(read_correction_stream(spark, base_dir, batch_bytes), lambda batch, number: merge_corrections(batch, root),
         os.path.join(root, "progress", "corrections"))
