"""Reading corpus tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandseries.session import new_work_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result has no lineage: a lost executor costs a re-read of the file, not
    a re-run of the steps that made it, and several later steps can share it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered_within(df: DataFrame, group: str, order: list[str], name: str, spread: int) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``group``.

    Each group is dealt into ``spread`` cells by a hash of the ``order`` columns.
    Rows are numbered inside their cell and moved up by the sizes of the cells
    before it, so a group that holds a large part of all rows is still numbered
    by many tasks. ``group`` may have only a bounded number of values, since the
    cell sizes are broadcast.
    """
    from pyspark.sql import Window

    celled = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int"))
    sizes = celled.groupBy(group, "_cell").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_cell").alias("_start_cell"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return (celled.withColumn("_place", place)
            .join(F.broadcast(starts), (F.col(group) == F.col("_group"))
                  & (F.col("_cell") == F.col("_start_cell")))
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_cell", "_place", "_group", "_start_cell", "_start"))
