"""Reference SQL (DuckDB dialect) stating what the series queries return.

Each constant is a complete statement over views named after the tables
(``order_lines`` ...). Tests run them in DuckDB and compare with the Spark
queries of the same name. They share the common table expressions below,
written independently of the Spark code: the clipping bounds use the explicit
sorted-index rule instead of ``percentile_disc``.
"""

from __future__ import annotations

# First delivery of each line, parsed and keyed: key parts as written, need
# date as yyyy/M/d or yyyy-MM-dd, demand a plain decimal or else 0.
CLEAN_LINES = r"""
clean_lines AS (
  SELECT line_id,
         product_code || '-' || warehouse || '-' || product_category AS model_key,
         product_code, warehouse, product_category,
         CAST(CASE WHEN regexp_full_match(trim(order_date), '\d{4}/\d{1,2}/\d{1,2}')
                   THEN try_strptime(trim(order_date), '%Y/%m/%d')
                   WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(trim(order_date), '%Y-%m-%d') END AS DATE) AS need_date,
         CASE WHEN regexp_full_match(trim(order_demand), '[+-]?\d+(\.\d+)?')
              THEN CAST(trim(order_demand) AS DOUBLE) ELSE 0.0 END AS demand,
         received_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS delivery
    FROM order_lines) t
  WHERE delivery = 1
)"""

# Daily totals per key and need day; ranking; the thirty kept series.
DAILY = r"""
daily AS (
  SELECT model_key, need_date AS "date", sum(coalesce(demand, 0.0)) AS order_demand
  FROM clean_lines GROUP BY 1, 2
),
days_per_key AS (
  SELECT model_key, count(*) AS n FROM daily GROUP BY 1
),
top30 AS (
  SELECT model_key, n FROM days_per_key ORDER BY n DESC, model_key ASC NULLS FIRST LIMIT 30
),
kept AS (
  SELECT d.* FROM daily d JOIN top30 t ON t.model_key = d.model_key
)"""

# Calendar fill, clipping by the sorted-index rule, imputation, lags.
PREPARE_TEMPLATE = r"""
{name}_filled AS (
  SELECT k.model_key, c.d AS "date", coalesce(s.order_demand, 0.0) AS order_demand
  FROM (SELECT DISTINCT model_key FROM {source} WHERE model_key IS NOT NULL) k
  CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2012-01-05', DATE '2016-12-28',
                                                 INTERVAL 1 DAY)) AS DATE) AS d) c
  LEFT JOIN {source} s ON s.model_key = k.model_key AND s."date" = c.d
),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY order_demand) - 1 AS idx,
            count(*) OVER (PARTITION BY model_key) AS n
  FROM {name}_filled
),
{name}_bounds AS (
  SELECT model_key, max(n) AS n,
         max(CASE WHEN idx = floor(0.05 * n) THEN order_demand END) AS lower_bound,
         max(CASE WHEN idx = n - floor(0.05 * n) - 1 THEN order_demand END) AS upper_bound
  FROM {name}_ranked GROUP BY 1
),
{name}_winsorized AS (
  SELECT f.model_key, f.date,
         least(greatest(f.order_demand, b.lower_bound), b.upper_bound) AS order_demand
  FROM {name}_filled f JOIN {name}_bounds b USING (model_key)
),
{name}_rolling AS (
  SELECT *, avg(nullif(order_demand, 0.0)) OVER (PARTITION BY model_key ORDER BY "date"
              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
  FROM {name}_winsorized
),
{name}_imputed AS (
  SELECT model_key, "date",
         last_value(coalesce(nullif(order_demand, 0.0), rolling_mean) IGNORE NULLS)
           OVER (PARTITION BY model_key ORDER BY "date"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS order_demand
  FROM {name}_rolling
),
{name}_lagged AS (
  SELECT model_key, "date", order_demand,
         lag(order_demand, 1) OVER w AS lag_1, lag(order_demand, 2) OVER w AS lag_2,
         lag(order_demand, 3) OVER w AS lag_3, lag(order_demand, 4) OVER w AS lag_4,
         lag(order_demand, 5) OVER w AS lag_5, lag(order_demand, 6) OVER w AS lag_6,
         lag(order_demand, 7) OVER w AS lag_7, lag(order_demand, 8) OVER w AS lag_8
  FROM {name}_imputed
  WINDOW w AS (PARTITION BY model_key ORDER BY "date")
),
{name}_prepared AS (
  SELECT * FROM {name}_lagged
  WHERE order_demand IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL
    AND lag_3 IS NOT NULL AND lag_4 IS NOT NULL AND lag_5 IS NOT NULL
    AND lag_6 IS NOT NULL AND lag_7 IS NOT NULL AND lag_8 IS NOT NULL
),
{name}_split AS (
  SELECT *, rn > cnt - 10 AS is_test
  FROM (SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY "date") AS rn,
                  count(*) OVER (PARTITION BY model_key) AS cnt
        FROM (SELECT *, lead(order_demand, 1) OVER (PARTITION BY model_key ORDER BY "date") AS y
              FROM {name}_prepared) s
        WHERE y IS NOT NULL) t
  WHERE cnt >= 11
),
{name}_forecasts AS (
  SELECT model_key, "date", y, order_demand AS y_persistence,
         avg(CASE WHEN NOT is_test THEN order_demand END)
           OVER (PARTITION BY model_key) AS y_average, is_test
  FROM {name}_split
),
{name}_scores AS (
  SELECT model_key,
         avg(CASE WHEN y = 0 THEN 'inf'::DOUBLE ELSE abs(y - y_average) / abs(y) END) AS mape_average,
         avg(CASE WHEN y = 0 THEN 'inf'::DOUBLE ELSE abs(y - y_persistence) / abs(y) END) AS mape_persistence,
         sqrt(avg((y - y_average) ^ 2)) AS rmse_average,
         sqrt(avg((y - y_persistence) ^ 2)) AS rmse_persistence
  FROM {name}_forecasts WHERE is_test GROUP BY 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


KEPT_CTES = _with(CLEAN_LINES, DAILY, PREPARE_TEMPLATE.format(name="kept", source="kept"))
ALL_CTES = _with(CLEAN_LINES, DAILY, PREPARE_TEMPLATE.format(name="allk", source="daily"))

DAILY_DEMAND = (_with(CLEAN_LINES) + '\nSELECT model_key, need_date AS "date",'
                ' sum(coalesce(demand, 0.0)) AS order_demand, count(*) AS lines'
                ' FROM clean_lines GROUP BY 1, 2')
DAYS_PER_KEY = _with(CLEAN_LINES, DAILY) + "\nSELECT * FROM days_per_key"
TOP30_KEYS = (_with(CLEAN_LINES, DAILY)
              + "\nSELECT CAST(row_number() OVER (ORDER BY n DESC, model_key ASC NULLS FIRST)"
                " AS INTEGER) AS place, model_key, n FROM top30")
ETL_THIRTY_SERIES = _with(CLEAN_LINES, DAILY) + '\nSELECT * FROM kept ORDER BY model_key, "date"'
DISTINCT_KEYS = (_with(CLEAN_LINES, DAILY)
                 + "\nSELECT CAST(row_number() OVER (ORDER BY model_key) AS INTEGER) AS ordinal,"
                   " model_key FROM (SELECT DISTINCT model_key FROM kept"
                   " WHERE model_key IS NOT NULL)")
SERIES_DATE_RANGE = (DAILY_DEMAND.replace("\nSELECT", "\n, dd AS (SELECT", 1) + ")"
                     + '\nSELECT model_key, min("date") AS first_date, max("date") AS last_date,'
                       ' count(DISTINCT "date") AS days,'
                       ' coalesce(sum(CASE WHEN "date" IS NULL THEN lines END), 0) AS null_date_lines,'
                       ' sum(order_demand) AS total_demand'
                       ' FROM dd WHERE model_key IS NOT NULL GROUP BY 1')
CALENDAR_FILLED = KEPT_CTES + "\nSELECT * FROM kept_filled"
WINSOR_BOUNDS = (KEPT_CTES + "\nSELECT b.model_key, b.n, b.lower_bound AS lo, b.upper_bound AS hi,"
                 " count(CASE WHEN f.order_demand < b.lower_bound THEN 1 END) AS clipped_low,"
                 " count(CASE WHEN f.order_demand > b.upper_bound THEN 1 END) AS clipped_high"
                 " FROM kept_bounds b JOIN kept_filled f ON f.model_key = b.model_key"
                 " GROUP BY 1, 2, 3, 4")
WINSORIZED = KEPT_CTES + "\nSELECT * FROM kept_winsorized"
ROLLING_MEAN_7 = (KEPT_CTES + '\nSELECT model_key, "date", nullif(order_demand, 0.0) AS observed,'
                  ' rolling_mean AS mean_7 FROM kept_rolling')
IMPUTED = KEPT_CTES + "\nSELECT * FROM kept_imputed"
LAG_FEATURES = KEPT_CTES + "\nSELECT * FROM kept_prepared"  # all days whose lags are complete
PREPARE_FEATURES = KEPT_CTES + "\nSELECT * FROM kept_prepared"
SUPERVISED_TARGET = (KEPT_CTES + '\nSELECT *, lead(order_demand, 1) OVER '
                     '(PARTITION BY model_key ORDER BY "date") AS y FROM kept_prepared '
                     'QUALIFY y IS NOT NULL')
# Absolute percentage error of a forecast row, +infinity where y is 0.
APE = "CASE WHEN y = 0 THEN 'Infinity'::DOUBLE ELSE abs(y - {p}) / abs(y) END AS ape"
FORECAST_PERSISTENCE = (KEPT_CTES + '\nSELECT model_key, "date", y, y_persistence AS prediction, '
                        + APE.format(p="y_persistence") + ' FROM kept_forecasts WHERE is_test')
FORECAST_AVERAGE = (KEPT_CTES + '\nSELECT model_key, "date", y, y_average AS prediction, '
                    + APE.format(p="y_average") + ' FROM kept_forecasts WHERE is_test')
SCORE_BASELINES = KEPT_CTES + "\nSELECT model_key, mape_average, mape_persistence FROM kept_scores"
SCORE_RMSE_BASELINES = (KEPT_CTES
                        + "\nSELECT model_key, rmse_average, rmse_persistence FROM kept_scores")
ALL_KEYS_PREPARED = ALL_CTES + "\nSELECT * FROM allk_prepared"
ALL_KEYS_BASELINE_SCORES = ALL_CTES + "\nSELECT * FROM allk_scores"

# Order regularity (ADI) and size variation (CV squared) per key, classified
# with the 1.32 / 0.49 cut-offs.
INTERMITTENT_DEMAND_PROFILE = _with(CLEAN_LINES, DAILY) + r"""
SELECT *, CASE WHEN mean_interval IS NULL THEN NULL
               WHEN mean_interval < 1.32 AND cv2 < 0.49 THEN 'smooth'
               WHEN mean_interval < 1.32 THEN 'erratic'
               WHEN cv2 < 0.49 THEN 'intermittent'
               ELSE 'lumpy' END AS demand_class
FROM (
  SELECT model_key, min("date") AS first_date, max("date") AS last_date,
         count(*) AS order_days,
         1 - count(*) / (date_diff('day', min("date"), max("date")) + 1) AS zero_share,
         CASE WHEN count(*) > 1
              THEN date_diff('day', min("date"), max("date")) / (count(*) - 1) END
           AS mean_interval,
         var_pop(order_demand) / (avg(order_demand) * avg(order_demand)) AS cv2
  FROM daily
  WHERE model_key IS NOT NULL AND "date" IS NOT NULL AND order_demand > 0
  GROUP BY 1) t"""

# Same-weekday-last-week forecast (the demand seven days before the target day)
# scored beside persistence and the training average.
SEASONAL_NAIVE_BASELINES = KEPT_CTES + r"""
SELECT model_key,
       avg(CASE WHEN y = 0 THEN 'inf'::DOUBLE ELSE abs(y - y_seasonal) / abs(y) END) AS mape_seasonal,
       avg(CASE WHEN y = 0 THEN 'inf'::DOUBLE ELSE abs(y - y_persistence) / abs(y) END) AS mape_persistence,
       avg(CASE WHEN y = 0 THEN 'inf'::DOUBLE ELSE abs(y - y_average) / abs(y) END) AS mape_average,
       sqrt(avg((y - y_seasonal) ^ 2)) AS rmse_seasonal,
       sqrt(avg((y - y_persistence) ^ 2)) AS rmse_persistence,
       sqrt(avg((y - y_average) ^ 2)) AS rmse_average
FROM (
  SELECT model_key, y, is_test, order_demand AS y_persistence, lag_6 AS y_seasonal,
         avg(CASE WHEN NOT is_test THEN order_demand END) OVER (PARTITION BY model_key)
           AS y_average
  FROM kept_split) t
WHERE is_test
GROUP BY 1"""

def load_all() -> dict[str, str]:
    """Reference statements by query name."""
    return {
        "daily_demand": DAILY_DEMAND,
        "days_per_key": DAYS_PER_KEY,
        "top30_keys": TOP30_KEYS,
        "etl_thirty_series": ETL_THIRTY_SERIES,
        "distinct_keys": DISTINCT_KEYS,
        "series_date_range": SERIES_DATE_RANGE,
        "calendar_filled": CALENDAR_FILLED,
        "winsor_bounds": WINSOR_BOUNDS,
        "winsorized": WINSORIZED,
        "rolling_mean_7": ROLLING_MEAN_7,
        "imputed": IMPUTED,
        "lag_features": LAG_FEATURES,
        "prepare_features": PREPARE_FEATURES,
        "intermittent_demand_profile": INTERMITTENT_DEMAND_PROFILE,
        "seasonal_naive_baselines": SEASONAL_NAIVE_BASELINES,
        "supervised_target": SUPERVISED_TARGET,
        "forecast_persistence": FORECAST_PERSISTENCE,
        "forecast_average": FORECAST_AVERAGE,
        "score_baselines": SCORE_BASELINES,
        "score_rmse_baselines": SCORE_RMSE_BASELINES,
        "all_keys_prepared": ALL_KEYS_PREPARED,
        "all_keys_baseline_scores": ALL_KEYS_BASELINE_SCORES,
    }
