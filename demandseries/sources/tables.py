"""Fixed-schema readers for the raw order tables.

All readers pass an explicit schema, so Spark never infers types and every
query sees the same column types whatever files it meets. Parquet scans keep
column pruning and filter push-down; selecting fewer columns downstream shrinks
``ReadSchema``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_demand", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CORRECTIONS_SCHEMA = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("corrected_at", T.TimestampNTZType()),
    T.StructField("new_demand", T.StringType()),
    T.StructField("reason", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("pack_size", T.IntegerType()),
    T.StructField("launched_on", T.DateType()),
])

WAREHOUSES_SCHEMA = T.StructType([
    T.StructField("warehouse_code", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

# Column layout of the classic demand export: one row per order line, every
# field as text, no line id and no arrival time.
CSV_EXPORT_SCHEMA = T.StructType([
    T.StructField("Product_Code", T.StringType()),
    T.StructField("Warehouse", T.StringType()),
    T.StructField("Product_Category", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Order_Demand", T.StringType()),
])

# How texts stand in CSV files: a missing value as nothing, an empty text as two quotes, a quote
# inside a text doubled, and white space kept. The first option only stops the reader from taking
# empty texts for missing ones; no text holds that character.
CSV_TEXT = {"nullValue": "\u0000", "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines", ORDER_LINES_SCHEMA)


def read_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "line_corrections", CORRECTIONS_SCHEMA)


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products", PRODUCTS_SCHEMA)


def read_warehouses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warehouses", WAREHOUSES_SCHEMA)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of order lines, each with a header, exactly as they were written.

    See ``CSV_TEXT``. In files with Windows line endings those inside a text are read as ``\\n``. A text
    may hold line breaks, so a file is read by one task: export many files.
    Names that begin with ``_`` or ``.`` are hidden from Spark; rename such files first.
    """
    return spark.read.schema(CSV_EXPORT_SCHEMA).options(header=True, multiLine=True, **CSV_TEXT).csv(path)


def exported_order_lines(records: DataFrame) -> DataFrame:
    """Records of a CSV export in the layout of the order lines.

    They have no line id and no arrival time, so each counts as an order of its own.
    """
    return records.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("Product_Code").alias("product_code"),
        F.col("Warehouse").alias("warehouse"),
        F.col("Product_Category").alias("product_category"),
        F.col("Date").alias("order_date"),
        F.col("Order_Demand").alias("order_demand"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
