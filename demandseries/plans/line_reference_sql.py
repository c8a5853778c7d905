"""Reference SQL (DuckDB dialect) stating what some line reports return.

Each constant is a complete statement over views named after the tables;
tests run them in DuckDB and compare with the Spark queries of the same name
in ``line_queries``.
"""

from __future__ import annotations

from demandseries.plans.reference_sql import CLEAN_LINES, KEPT_CTES, _with

# Products whose lines carry a category other than the master's, with the most
# frequent other category (ties: smallest text).
CATEGORY_MISMATCH_REPORT = _with(CLEAN_LINES, r"""
joined AS (
  SELECT c.product_code, c.product_category, p.product_category AS master_category,
         (c.product_category IS NOT NULL AND p.product_category IS NOT NULL
          AND c.product_category <> p.product_category) AS differs
  FROM clean_lines c JOIN products p ON c.product_code = p.product_code
),
others AS (
  SELECT product_code, product_category, count(*) AS n
  FROM joined WHERE differs GROUP BY 1, 2
),
top_other AS (
  SELECT product_code, product_category AS top_other FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code
                                 ORDER BY n DESC, product_category) AS rn
    FROM others) t
  WHERE rn = 1
)""") + r"""
SELECT j.product_code, any_value(j.master_category) AS master_category,
       count(*) AS lines, count(*) FILTER (WHERE differs) AS mismatched,
       any_value(t.top_other) AS top_other
FROM joined j JOIN top_other t ON j.product_code = t.product_code
GROUP BY j.product_code"""

# Rows per written form of the raw demand and need-date texts.
DEMAND_TEXT_PROFILE = r"""
WITH forms AS (
  SELECT CASE
           WHEN order_demand IS NULL THEN 'null'
           WHEN trim(order_demand) = '' THEN 'empty'
           WHEN regexp_full_match(order_demand, '[+-]?\d+(\.\d+)?') THEN 'number'
           WHEN regexp_full_match(trim(order_demand), '[+-]?\d+(\.\d+)?') THEN 'padded'
           WHEN regexp_full_match(order_demand, '\(\d+\)') THEN 'parenthesised'
           ELSE 'other' END AS demand_form,
         CASE
           WHEN order_date IS NULL THEN 'null'
           WHEN regexp_full_match(order_date, '\d{4}/\d{1,2}/\d{1,2}')
                AND try_strptime(order_date, '%Y/%m/%d') IS NOT NULL THEN 'ymd_slash'
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
           WHEN (regexp_full_match(trim(order_date), '\d{4}/\d{1,2}/\d{1,2}')
                 AND try_strptime(trim(order_date), '%Y/%m/%d') IS NOT NULL)
             OR (regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}')
                 AND try_strptime(trim(order_date), '%Y-%m-%d') IS NOT NULL) THEN 'padded'
           WHEN regexp_full_match(trim(order_date), '\d{4}/\d{1,2}/\d{1,2}')
             OR regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}') THEN 'invalid'
           ELSE 'other' END AS date_form
  FROM order_lines
)
SELECT 'order_demand' AS field, demand_form AS form, count(*) AS "rows" FROM forms GROUP BY 2
UNION ALL
SELECT 'order_date' AS field, date_form AS form, count(*) AS "rows" FROM forms GROUP BY 2"""

# Monthly demand per product with its master data.
PRODUCT_DEMAND_ENRICHED = _with(CLEAN_LINES, r"""
monthly AS (
  SELECT product_code, CAST(date_trunc('month', need_date) AS DATE) AS month,
         sum(demand) AS order_demand, count(*) AS lines,
         count(DISTINCT warehouse) AS warehouses
  FROM clean_lines
  WHERE product_code IS NOT NULL AND need_date IS NOT NULL
  GROUP BY 1, 2
)""") + r"""
SELECT m.product_code, m.month, m.order_demand, m.lines, m.warehouses,
       p.product_name, p.pack_size, p.launched_on,
       CASE WHEN p.pack_size IS NULL OR p.pack_size = 0 THEN NULL
            ELSE m.order_demand / p.pack_size END AS packs
FROM monthly m LEFT JOIN products p ON m.product_code = p.product_code"""


# Zero days and gaps of each kept series through the cleaning stages; gaps are
# found as islands (difference of two row numbers) of missing clipped days.
GAP_PROFILE = KEPT_CTES + r""",
stages AS (
  SELECT w.model_key, w."date", f.order_demand AS filled, w.order_demand AS clipped,
         r.rolling_mean, i.order_demand AS imputed
  FROM kept_winsorized w
  JOIN kept_filled f ON f.model_key = w.model_key AND f."date" = w."date"
  JOIN kept_rolling r ON r.model_key = w.model_key AND r."date" = w."date"
  JOIN kept_imputed i ON i.model_key = w.model_key AND i."date" = w."date"
),
firsts AS (
  SELECT model_key, min(CASE WHEN clipped <> 0 THEN "date" END) AS first_day
  FROM stages GROUP BY 1
),
islands AS (
  SELECT model_key, clipped = 0 AS missing,
         row_number() OVER (PARTITION BY model_key ORDER BY "date")
         - row_number() OVER (PARTITION BY model_key, clipped = 0 ORDER BY "date") AS island
  FROM stages
),
longest AS (
  SELECT model_key, max(days) AS longest_gap FROM (
    SELECT model_key, island, count(*) AS days FROM islands WHERE missing GROUP BY 1, 2) t
  GROUP BY 1
)
SELECT s.model_key,
       count(*) FILTER (WHERE filled = 0) AS zero_days,
       count(*) FILTER (WHERE clipped = 0) AS zero_after_clip,
       count(*) FILTER (WHERE clipped = 0 AND (x.first_day IS NULL OR s."date" < x.first_day))
         AS leading_gap,
       coalesce(any_value(l.longest_gap), 0) AS longest_gap,
       count(*) FILTER (WHERE s."date" > x.first_day AND rolling_mean IS NULL) AS mean_missing,
       count(*) FILTER (WHERE imputed IS NULL) AS still_null
FROM stages s JOIN firsts x ON x.model_key = s.model_key
LEFT JOIN longest l ON l.model_key = s.model_key
GROUP BY s.model_key"""

# Problems of the first delivery of each line, one row per line and problem.
QUARANTINE_BAD_LINES = r"""
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS delivery
    FROM order_lines) t
  WHERE delivery = 1
),
checked AS (
  SELECT f.line_id, f.order_date AS raw_date, f.order_demand AS raw_demand,
         f.product_code IS NULL OR f.warehouse IS NULL OR f.product_category IS NULL AS bad_key,
         NOT coalesce((regexp_full_match(trim(f.order_date), '\d{4}/\d{1,2}/\d{1,2}')
                       AND try_strptime(trim(f.order_date), '%Y/%m/%d') IS NOT NULL)
                   OR (regexp_full_match(trim(f.order_date), '\d{4}-\d{2}-\d{2}')
                       AND try_strptime(trim(f.order_date), '%Y-%m-%d') IS NOT NULL), FALSE)
           AS bad_date,
         NOT coalesce(regexp_full_match(trim(f.order_demand), '[+-]?\d+(\.\d+)?'), FALSE)
           AS bad_demand,
         f.warehouse IS NOT NULL
           AND f.warehouse NOT IN (SELECT warehouse_code FROM warehouses) AS bad_warehouse,
         f.product_code IS NOT NULL
           AND f.product_code NOT IN (SELECT product_code FROM products) AS bad_product
  FROM firsts f
)
SELECT line_id, 'key' AS problem, raw_date, raw_demand FROM checked WHERE bad_key
UNION ALL SELECT line_id, 'date', raw_date, raw_demand FROM checked WHERE bad_date
UNION ALL SELECT line_id, 'demand', raw_date, raw_demand FROM checked WHERE bad_demand
UNION ALL SELECT line_id, 'warehouse', raw_date, raw_demand FROM checked WHERE bad_warehouse
UNION ALL SELECT line_id, 'product', raw_date, raw_demand FROM checked WHERE bad_product"""


# Each warehouse's share of a product's monthly demand and its previous share.
WAREHOUSE_DEMAND_SHARE = _with(CLEAN_LINES, r"""
per_wh AS (
  SELECT product_code, CAST(date_trunc('month', need_date) AS DATE) AS month, warehouse,
         sum(demand) AS order_demand, count(*) AS lines
  FROM clean_lines
  WHERE product_code IS NOT NULL AND warehouse IS NOT NULL AND need_date IS NOT NULL
  GROUP BY 1, 2, 3
),
totals AS (
  SELECT product_code, month, sum(order_demand) AS total FROM per_wh GROUP BY 1, 2
),
shares AS (
  SELECT w.*, CASE WHEN t.total <> 0 THEN w.order_demand / t.total END AS share
  FROM per_wh w JOIN totals t ON t.product_code = w.product_code AND t.month = w.month
)""") + r"""
SELECT product_code, month, warehouse, order_demand, lines, share,
       lag(share) OVER (PARTITION BY product_code, warehouse ORDER BY month) AS previous_share
FROM shares"""

def load_all() -> dict[str, str]:
    """Reference statements by query name."""
    return {
        "category_mismatch_report": CATEGORY_MISMATCH_REPORT,
        "demand_text_profile": DEMAND_TEXT_PROFILE,
        "product_demand_enriched": PRODUCT_DEMAND_ENRICHED,
        "gap_profile": GAP_PROFILE,
        "quarantine_bad_lines": QUARANTINE_BAD_LINES,
        "warehouse_demand_share": WAREHOUSE_DEMAND_SHARE,
    }
