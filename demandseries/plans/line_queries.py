"""Queries over order lines: cleaning, corrections, feed reports, roll-ups.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandseries.operators import approx, lines as L, reports, reshape, series
from demandseries.operators.joins import join_small
from demandseries.operators.series import DATE, KEY, VALUE
from demandseries.plans import pipeline as P
from demandseries.plans.reuse import materialize
from demandseries.session import new_work_dir
from demandseries.sources.sinks import write_stage
from demandseries.sources.tables import (
    read_corrections,
    read_order_lines,
    read_products,
    read_warehouses,
)
from demandseries.streaming.merge import corrected_lines, merge_corrections, merge_lines, stored_table


def write_clean_lines(clean: DataFrame, run_dir: str) -> tuple[str, str]:
    """Write the clean line table and, beside it, its lines with an unreadable field.

    ``clean`` has the clean-line columns (with ``date_ok`` and ``demand_ok``).
    The quarantine folder is filtered from the written table, so the lines are
    cleaned once. Returns the two folders.
    """
    table = os.path.join(run_dir, "clean_lines")
    quarantine = os.path.join(run_dir, "quarantine")
    write_stage(clean, table)
    written = clean.sparkSession.read.parquet(table)
    write_stage(written.filter(~F.col("date_ok") | ~F.col("demand_ok")), quarantine)
    return table, quarantine


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every line with parsed need date, demand and series key.

    The clean line table and its quarantine folder are written below a fresh
    folder of the shared checkpoint root; the returned DataFrame reads the
    written table back.
    """
    clean = P.clean_line_table(spark, data_dir).select(
        "line_id", KEY, "product_code", "warehouse", "product_category",
        F.col("need_date").alias("order_date"), F.col("demand").alias("order_demand"),
        "received_at", "date_ok", "demand_ok")
    table, _ = write_clean_lines(clean, new_work_dir(spark, "clean-lines"))
    return spark.read.parquet(table)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every clean line, written to a quarantine folder.

    The folder is a fresh one below the shared checkpoint root; the returned
    DataFrame reads it back, so counting or listing the problems does not
    recompute them.
    """
    problems = L.line_problems(read_order_lines(spark, data_dir),
                               read_products(spark, data_dir),
                               read_warehouses(spark, data_dir))
    path = os.path.join(new_work_dir(spark, "quarantine"), "line_problems")
    write_stage(problems, path)
    return spark.read.parquet(path)


def apply_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with their latest corrected quantity and number of corrections.

    The clean lines are written as a table of a fresh store, into which the
    corrections are then merged; corrections of unknown lines drop out.
    """
    root = new_work_dir(spark, "corrected-lines")
    merge_lines(read_order_lines(spark, data_dir), root)
    merge_corrections(read_corrections(spark, data_dir), root)
    return corrected_lines(stored_table(spark, root, "lines"))


def corrected_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand, lines and corrected lines per key and day after corrections."""
    corrected = P.corrected_line_table(spark, data_dir)
    return (corrected.groupBy(KEY, F.col("need_date").alias(DATE))
                     .agg(F.sum(F.coalesce(F.col("demand"), F.lit(0.0))).alias(VALUE),
                          F.count(F.lit(1)).alias("lines"),
                          F.count(F.col("correction_id")).alias("corrected_lines")))


def orphan_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections pointing to a line that never arrives, saved to a quarantine folder."""
    orphans = L.orphan_corrections(read_corrections(spark, data_dir), read_order_lines(spark, data_dir))
    return materialize(orphans, "orphan-corrections")


def duplicate_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_deliveries(read_order_lines(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(P.clean_line_table(spark, data_dir))


def arrival_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrival_volume(read_order_lines(spark, data_dir))


def demand_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.text_profile(read_order_lines(spark, data_dir))


def category_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_mismatches(P.clean_line_table(spark, data_dir),
                                       read_products(spark, data_dir))


def product_demand_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand per product joined with its master data.

    Lines are first reduced per (product, month, warehouse) with a partial
    aggregate, then per (product, month), so a product with many lines costs
    a handful of rows before the master joins; ``warehouses`` counts the
    distinct non-NULL warehouse texts without a distinct aggregate over lines.
    """
    clean = P.clean_line_table(spark, data_dir).filter(
        F.col("product_code").isNotNull() & F.col("need_date").isNotNull())
    month = F.date_trunc("month", F.col("need_date")).cast("date").alias("month")
    per_wh = (clean.groupBy("product_code", month, "warehouse")
                   .agg(F.sum("demand").alias("demand"), F.count(F.lit(1)).alias("n")))
    monthly = (per_wh.groupBy("product_code", "month")
                     .agg(F.sum("demand").alias(VALUE), F.sum("n").alias("lines"),
                          F.count("warehouse").alias("warehouses")))
    master = read_products(spark, data_dir).select(
        "product_code", "product_name", "pack_size", "launched_on")
    packs = F.when(F.col("pack_size").isNotNull() & (F.col("pack_size") != 0),
                   F.col(VALUE) / F.col("pack_size"))
    return (join_small(monthly, master, "product_code", "left")
            .select("product_code", "month", VALUE, "lines", "warehouses",
                    "product_name", "pack_size", "launched_on", packs.alias("packs"))
            .orderBy("product_code", "month"))


def region_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per sales region; lines of no known warehouse are in region ``unknown``."""
    per_wh = (P.clean_line_table(spark, data_dir)
              .filter(F.col("need_date").isNotNull())
              .groupBy("warehouse", F.col("need_date").alias(DATE))
              .agg(F.sum(F.coalesce("demand", F.lit(0.0))).alias(VALUE),
                   F.count(F.lit(1)).alias("lines")))
    master = read_warehouses(spark, data_dir).select(
        F.col("warehouse_code").alias("warehouse"), "region")
    return (join_small(per_wh, master, "warehouse", "left")
            .groupBy(F.coalesce("region", F.lit("unknown")).alias("region"), DATE)
            .agg(F.sum(VALUE).alias(VALUE), F.sum("lines").alias("lines"))
            .orderBy("region", DATE))


def weekly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday to Sunday) demand of the kept series."""
    from demandseries.plans.series_queries import kept_filled
    return reshape.weekly_totals(kept_filled(spark, data_dir)).orderBy(KEY, "week")


def gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero days and gaps of each kept series before and after cleaning."""
    from demandseries.plans.series_queries import kept_filled
    return reports.gap_profile(kept_filled(spark, data_dir))


# -- approximate first looks ------------------------------------------------------

def _clean(spark, data_dir):
    return P.clean_line_table(spark, data_dir)


def approx_days_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_days_per_key(_clean(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_keys(_clean(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_keys(_clean(spark, data_dir))


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5% bounds of each calendar-filled kept series."""
    from demandseries.plans.series_queries import kept_filled
    return approx.approx_winsor_bounds(kept_filled(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_demand_quantiles(P.daily_table(spark, data_dir))


def warehouse_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's share of a product's monthly demand, and its previous share.

    Clean lines with a product, a warehouse and a need date are summed per
    (product, month, warehouse) with a partial aggregate, so a product holding
    many lines shrinks to one row per warehouse and month before any window.
    ``share`` is the warehouse's demand over the product's demand that month
    (NULL when that total is 0); ``previous_share`` is the warehouse's share in
    the latest earlier month it served the product, so a move of demand
    between warehouses shows as paired changes.
    """
    clean = P.clean_line_table(spark, data_dir).filter(
        F.col("product_code").isNotNull() & F.col("warehouse").isNotNull()
        & F.col("need_date").isNotNull())
    month = F.date_trunc("month", F.col("need_date")).cast("date").alias("month")
    # After the aggregate a product is at most months x warehouses rows, so one
    # exchange by product serves both windows below (each is keyed by product
    # and one more column) instead of one exchange per window.
    per_wh = (clean.groupBy("product_code", month, "warehouse")
                   .agg(F.sum("demand").alias(VALUE), F.count(F.lit(1)).alias("lines"))
                   .repartition("product_code"))
    total = F.sum(VALUE).over(Window.partitionBy("product_code", "month"))
    shared = per_wh.withColumn(
        "share", F.when(total != 0, F.col(VALUE) / total))
    prev = Window.partitionBy("product_code", "warehouse").orderBy("month")
    return (shared.withColumn("previous_share", F.lag("share").over(prev))
                  .select("product_code", "month", "warehouse", VALUE, "lines", "share",
                          "previous_share")
                  .orderBy("product_code", "month", "warehouse"))
