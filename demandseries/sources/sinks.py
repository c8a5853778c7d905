"""Stage and export writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage table as Parquet, replacing an earlier copy.

    Stage tables cut lineage: a later stage reads them back instead of
    recomputing, and a stopped run restarts from the last finished stage.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder (one file per partition) for readers outside Spark.

    Dates are written as ``yyyy-MM-dd`` and timestamps in ISO form so the files
    read back the same way everywhere.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .csv(path))
