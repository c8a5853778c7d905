"""Saved tables that later steps read instead of computing their input again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandseries.session import new_work_dir


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the shared checkpoint root and read it back.

    Several branches of a plan can share the table, each reading only the
    columns it needs, and a lost executor costs a re-read of files instead of a
    re-run of the scan and shuffles above it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
