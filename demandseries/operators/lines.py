"""Order-line cleaning: repeated deliveries, parsing, corrections, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandseries.functions.parsing import parse_need_date, parse_quantity, series_key

CLEAN_LINE_COLUMNS = ["line_id", "model_key", "product_code", "warehouse",
                      "product_category", "need_date", "demand", "received_at",
                      "date_ok", "demand_ok"]


def numbered_deliveries(lines: DataFrame, name: str) -> DataFrame:
    """All rows with the number of the delivery of their ``line_id``, from 1 for the earliest, in column ``name``."""
    return lines.withColumn(name, F.row_number().over(Window.partitionBy("line_id").orderBy("received_at")))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: the earliest delivery.

    Exact copies share ``received_at``; resends arrive later. Ranking inside a
    ``line_id`` window keeps the first arrival. Spark plans this as a partial
    group limit before the exchange, so copies inside one input split are
    dropped map-side, then one hash exchange on ``line_id`` (no skew: a line id
    holds only its own deliveries).
    """
    return numbered_deliveries(lines, "_delivery").filter(F.col("_delivery") == 1).drop("_delivery")


def parse_lines(lines: DataFrame, parentheses: str = "null") -> DataFrame:
    """Typed order lines: key parts as written, series key, need date, demand.

    ``demand`` is 0 where the text is no number; ``date_ok`` and ``demand_ok``
    tell whether the need date and the quantity text could be read.
    """
    need = parse_need_date("order_date")
    qty = parse_quantity("order_demand", parentheses)
    return lines.select(
        "line_id",
        series_key("product_code", "warehouse", "product_category").alias("model_key"),
        "product_code",
        "warehouse",
        "product_category",
        need.alias("need_date"),
        F.coalesce(qty, F.lit(0.0)).alias("demand"),
        "received_at",
        need.isNotNull().alias("date_ok"),
        qty.isNotNull().alias("demand_ok"),
    )


def clean_lines(lines: DataFrame, parentheses: str = "null") -> DataFrame:
    """The clean line table: first deliveries only, parsed and keyed.

    Rows are kept even when a field could not be parsed (NULL), so totals stay
    comparable with the raw feed; ``line_problems`` lists those rows.
    """
    return parse_lines(first_deliveries(lines), parentheses)


def latest_corrections(corrections: DataFrame, parentheses: str = "null") -> DataFrame:
    """The newest usable correction of each line.

    Exact copies collapse; the latest ``corrected_at`` wins, ties broken by the
    higher ``correction_id``; a quantity text that is no number counts as 0. ``max_by`` over a struct keeps it one hash
    aggregate keyed by ``line_id`` with a partial aggregate before the shuffle.
    """
    usable = (corrections
              .select("line_id", "correction_id", "corrected_at",
                      F.coalesce(parse_quantity("new_demand", parentheses), F.lit(0.0))
                       .alias("corrected_demand")))
    latest = (usable.groupBy("line_id")
              .agg(F.max(F.struct("corrected_at", "correction_id", "corrected_demand"))
                   .alias("_c")))
    return latest.select(
        "line_id",
        F.col("_c.correction_id").alias("correction_id"),
        F.col("_c.corrected_at").alias("corrected_at"),
        F.col("_c.corrected_demand").alias("corrected_demand"),
    )


def apply_corrections(clean: DataFrame, corrections: DataFrame,
                      parentheses: str = "null") -> DataFrame:
    """Clean lines carrying their latest corrected quantity.

    ``original_demand`` keeps the delivered quantity, ``demand`` the quantity
    after the latest correction (unchanged for uncorrected lines). Both sides
    are keyed by ``line_id``; the line side is already hash-partitioned on it
    by ``first_deliveries``, so only the (small) correction side moves.
    """
    latest = latest_corrections(corrections, parentheses)
    joined = clean.join(latest, "line_id", "left")
    return joined.select(
        *[c for c in clean.columns if c != "demand"],
        F.col("demand").alias("original_demand"),
        F.when(F.col("correction_id").isNotNull(), F.col("corrected_demand"))
         .otherwise(F.col("demand")).alias("demand"),
        "correction_id",
        "corrected_at",
    )


def orphan_corrections(corrections: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct corrections whose ``line_id`` never arrives in the line feed."""
    ids = lines.select("line_id")
    return (corrections.dropDuplicates(["correction_id"])
            .join(ids, "line_id", "left_anti")
            .select(*corrections.columns))


def line_problems(lines: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Problems of the clean lines, one row per (line_id, problem).

    Problems: ``key`` (a key part is NULL), ``date`` (no readable need date),
    ``demand`` (no readable quantity), ``warehouse`` (a code missing from the
    warehouse master, compared exactly) and ``product`` (a code missing from
    the product master). ``raw_date`` and ``raw_demand`` are the texts as
    delivered. The masters are joined by their codes (broadcast only when
    proven small), so no code list passes through the driver.
    """
    from demandseries.operators.joins import join_small

    first = first_deliveries(lines)
    wh = warehouses.select(F.col("warehouse_code").alias("warehouse"),
                           F.lit(True).alias("_wh_known")).dropDuplicates(["warehouse"])
    pr = products.select("product_code", F.lit(True).alias("_pr_known"))
    checked = join_small(join_small(first, wh, "warehouse", "left"), pr, "product_code", "left")
    pc, wh_c, cat = F.col("product_code"), F.col("warehouse"), F.col("product_category")
    found = [
        ("key", pc.isNull() | wh_c.isNull() | cat.isNull()),
        ("date", parse_need_date("order_date").isNull()),
        ("demand", parse_quantity("order_demand").isNull()),
        ("warehouse", wh_c.isNotNull() & F.col("_wh_known").isNull()),
        ("product", pc.isNotNull() & F.col("_pr_known").isNull()),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in found]),
                        lambda p: p.isNotNull())
    return checked.select("line_id", F.explode(problems).alias("problem"),
                          F.col("order_date").alias("raw_date"),
                          F.col("order_demand").alias("raw_demand"))
