"""Data-quality and feed reports over raw and clean order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandseries.functions.parsing import DATE_LAYOUTS, PLAIN_NUMBER, WHITE_SPACE, parse_need_date, parse_quantity
from demandseries.operators.lines import first_deliveries
from demandseries.operators.series import DATE, KEY, VALUE


def delivery_instants(lines: DataFrame) -> DataFrame:
    """Deliveries per line and arrival instant, with the line's first arrival.

    Copies of a line that arrive at the same instant collapse into one row with
    their count ``n`` in a hash aggregate that combines map-side, so a line
    delivered very many times costs one row per instant after the first stage.
    The line's first arrival comes from a second aggregate keyed by
    ``line_id``; joining it back is an equi-join that adaptive execution splits
    if one line still holds many instants. No task ever sorts all deliveries of
    one line.
    """
    instants = (lines.groupBy("line_id", "received_at")
                     .agg(F.count(F.lit(1)).alias("n")))
    first = instants.groupBy("line_id").agg(F.min("received_at").alias("first_at"))
    return (instants.join(first, "line_id", "inner")
                    .withColumn("is_first", F.col("received_at") == F.col("first_at")))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Repeated deliveries per arrival month: exact copies, resends, lines.

    The earliest arrival of a line is its first delivery; every further row is a
    repeat. Of ``n`` rows of one line at one instant, ``n - 1`` are exact
    copies; each later instant adds one resend. ``month`` is the month of the
    repeat's arrival and ``lines`` counts the distinct lines with a repeat in it.
    Only months with at least one repeat are listed.
    """
    inst = delivery_instants(lines)
    resend = ~F.col("is_first")
    repeats = inst.filter((F.col("n") > 1) | resend)
    month = F.date_trunc("month", F.col("received_at")).cast("date").alias("month")
    return (repeats.groupBy(month)
                   .agg(F.sum(F.col("n") - 1).alias("copies"),
                        F.count(F.when(resend, 1)).alias("resends"),
                        F.count_distinct("line_id").alias("lines"))
                   .orderBy("month"))


def late_arrivals(clean: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Lines arriving more than ``late_after_days`` after their need date.

    Per need month and warehouse: lines, late lines and their demand, and the
    longest delay. Lines without a need date are not counted.
    """
    delay = F.datediff(F.col("received_at").cast("date"), F.col("need_date"))
    late = delay > late_after_days
    month = F.date_trunc("month", F.col("need_date")).cast("date").alias("month")
    return (clean.filter(F.col("need_date").isNotNull())
                 .groupBy(month, "warehouse")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count(F.when(late, 1)).alias("late_lines"),
                      F.coalesce(F.sum(F.when(late, F.coalesce("demand", F.lit(0.0)))),
                                 F.lit(0.0)).alias("late_demand"),
                      F.max(delay).alias("max_delay_days"))
                 .orderBy("month", F.asc_nulls_first("warehouse")))


def arrival_volume(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per arrival day: rows, new lines, repeats, unreadable and late need dates.

    ``new_lines`` are lines first seen that day (see ``first_deliveries``) and
    ``demand`` sums their parsed quantities; ``bad_date`` and ``late`` count all
    rows of the day. All rows are counted in one aggregate, first deliveries in
    a second; the two day-level tables, one row per arrival day each, are joined.
    """
    arrival = F.col("received_at").cast("date").alias("arrival_day")
    need = parse_need_date("order_date")
    ahead = F.datediff(F.col("received_at").cast("date"), need)
    per_day = lines.groupBy(arrival).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(need.isNull(), 1)).alias("bad_date"),
        F.count(F.when(ahead > late_after_days, 1)).alias("late"))
    new = (first_deliveries(lines).groupBy(arrival)
           .agg(F.count(F.lit(1)).alias("new_lines"),
                F.sum(F.coalesce(parse_quantity("order_demand"), F.lit(0.0))).alias("demand")))
    new_lines = F.coalesce(F.col("new_lines"), F.lit(0).cast("long"))
    return (per_day.join(new, "arrival_day", "left")
            .select("arrival_day", "rows", new_lines.alias("new_lines"),
                    (F.col("rows") - new_lines).alias("repeats"), "bad_date", "late",
                    F.coalesce(F.col("demand"), F.lit(0.0)).alias("demand"))
            .orderBy("arrival_day"))


# Regular expression of a quantity in accounting parentheses: "(" digits ")".
PARENTHESISED_DIGITS = r"^\(\d+\)$"


def _date_valid(text: F.Column) -> F.Column:
    """Whether ``text`` as it stands is a real date in one of the need-date layouts."""
    return F.coalesce(*[text.rlike(shape) & F.try_to_date(text, fmt).isNotNull()
                        for shape, fmt in DATE_LAYOUTS], F.lit(False))


def demand_form(text: F.Column) -> F.Column:
    """How a demand text is written: null, empty, number, padded, parenthesised, other."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(text.isNull(), F.lit("null"))
             .when(t == "", F.lit("empty"))
             .when(text.rlike(PLAIN_NUMBER), F.lit("number"))
             .when(t.rlike(PLAIN_NUMBER), F.lit("padded"))
             .when(text.rlike(PARENTHESISED_DIGITS), F.lit("parenthesised"))
             .otherwise(F.lit("other")))


def date_form(text: F.Column) -> F.Column:
    """How a need-date text is written: null, ymd_slash, iso, padded, invalid, other.

    ``padded`` dates read only after trimming; ``invalid`` ones have a date
    layout (after trimming) but name no real day.
    """
    slash_shape, slash_fmt = DATE_LAYOUTS[0]
    iso_shape, iso_fmt = DATE_LAYOUTS[1]
    t = F.btrim(text, F.lit(WHITE_SPACE))
    shaped = F.coalesce(*[t.rlike(shape) for shape, _ in DATE_LAYOUTS])
    return (F.when(text.isNull(), F.lit("null"))
             .when(text.rlike(slash_shape) & F.try_to_date(text, slash_fmt).isNotNull(),
                   F.lit("ymd_slash"))
             .when(text.rlike(iso_shape) & F.try_to_date(text, iso_fmt).isNotNull(),
                   F.lit("iso"))
             .when(_date_valid(t), F.lit("padded"))
             .when(shaped, F.lit("invalid"))
             .otherwise(F.lit("other")))


def text_profile(lines: DataFrame) -> DataFrame:
    """Rows per written form of the demand and need-date texts of the raw lines.

    One scan produces two (field, form) entries per row; the aggregate is
    partial before its exchange, so the shuffle carries at most a dozen rows
    per task whatever the input size.
    """
    entries = F.array(
        F.struct(F.lit("order_demand").alias("field"),
                 demand_form(F.col("order_demand")).alias("form")),
        F.struct(F.lit("order_date").alias("field"),
                 date_form(F.col("order_date")).alias("form")))
    return (lines.select(F.inline(entries))
                 .groupBy("field", "form")
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .orderBy("field", "form"))


def category_mismatches(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose lines carry a category other than the master's.

    Categories compare exactly (case and spaces count). Lines are first reduced
    to counts per (product, category) with a partial aggregate, so a product
    holding a large share of the lines costs one row per category before the
    join with the master. ``top_other`` is the most frequent differing
    category, ties going to the smallest in byte order.
    """
    from demandseries.operators.joins import join_small

    per_cat = (clean.filter(F.col("product_code").isNotNull())
                    .groupBy("product_code", "product_category")
                    .agg(F.count(F.lit(1)).alias("n")))
    master = products.select("product_code",
                             F.col("product_category").alias("master_category"))
    joined = join_small(per_cat, master, "product_code", "inner")
    differs = (F.col("product_category").isNotNull() & F.col("master_category").isNotNull()
               & (F.col("product_category") != F.col("master_category")))
    best = F.min(F.when(differs, F.struct((-F.col("n")).alias("neg_lines"),
                                          F.col("product_category").alias("category"))))
    return (joined.groupBy("product_code", "master_category")
                  .agg(F.sum("n").alias("lines"),
                       F.sum(F.when(differs, F.col("n")).otherwise(F.lit(0))).alias("mismatched"),
                       best.alias("_best"))
                  .filter(F.col("mismatched") > 0)
                  .select("product_code", "master_category", "lines", "mismatched",
                          F.col("_best.category").alias("top_other"))
                  .orderBy("product_code"))


def gap_profile(filled: DataFrame, lower: float = 0.05, upper: float = 0.05,
                window: int = 7) -> DataFrame:
    """Zero days and gaps of each calendar-filled series before and after cleaning.

    Per key: zero days as filled; zero (missing) days after clipping; the
    missing days before the first non-missing clipped day (leading gap); the
    longest run of missing days; days after the first non-missing day whose
    trailing mean is NULL; days still NULL after imputation. The cleaning
    stages are columns of the same rows (windows over one partitioning); the
    two aggregates (per gap, then per key) read that partitioning, so a series
    is never gathered beyond its own rows.
    """
    from demandseries.operators.cleaning import impute_moving_average, rolling_mean, winsorize

    w = Window.partitionBy(KEY).orderBy(DATE)
    base = winsorize(filled.withColumn("_orig", F.col(VALUE)), VALUE, lower, upper)
    base = rolling_mean(base.withColumn("_clipped", F.col(VALUE)), VALUE, window, "_mean")
    base = impute_moving_average(base, VALUE, window)
    missing = F.col("_clipped") == 0
    # Days observed so far: every gap shares the count of the day before it,
    # and the leading gap has count 0.
    base = base.withColumn("_run", F.sum(F.when(missing, 0).otherwise(1)).over(w))
    per_run = base.groupBy(KEY, "_run").agg(
        F.count(F.when(F.col("_orig") == 0, 1)).alias("zeros"),
        F.count(F.when(missing, 1)).alias("gap"),
        F.count(F.when((F.col("_run") > 0) & F.col("_mean").isNull(), 1)).alias("no_mean"),
        F.count(F.when(F.col(VALUE).isNull(), 1)).alias("nulls"))
    return (per_run.groupBy(KEY).agg(
                F.sum("zeros").alias("zero_days"),
                F.sum("gap").alias("zero_after_clip"),
                F.coalesce(F.max(F.when(F.col("_run") == 0, F.col("gap"))),
                           F.lit(0).cast("long")).alias("leading_gap"),
                F.max("gap").alias("longest_gap"),
                F.sum("no_mean").alias("mean_missing"),
                F.sum("nulls").alias("still_null"))
            .orderBy(KEY))
