"""Expected-result SQL (DuckDB dialect) of silver, gold and the feature layers.

Each constant states in plain SQL what the matching job in ``layers`` returns;
tests run it over the same input tables and compare.  The tables are views
named as in the input folder.
"""

ACCEPTED_HEADERS_SQL = (
    "('Date,Store,Item,Weekly_Sales,Holiday_Flag,Temperature,Fuel_Price,CPI,Unemployment',"
    " 'Date,Store,Item,Weekly_Sales,Holiday_Flag,Temperature,Fuel_Price,CPI')"
)

# Landed rows of each file's newest version with an acceptable header,
# canonical names, strictly parsed date (null when not dd-MM-yyyy).
CURRENT_ROWS_CTE = f"""
newest AS (
  SELECT source_file, max(source_mtime) AS source_mtime
  FROM (SELECT source_file, source_mtime FROM sales_landing UNION ALL SELECT file_path, modified_at FROM landing_files)
  GROUP BY source_file
), ok_versions AS (
  SELECT DISTINCT n.source_file, n.source_mtime
  FROM newest n JOIN landing_files m ON m.file_path = n.source_file AND m.modified_at = n.source_mtime
  WHERE m.header IN {ACCEPTED_HEADERS_SQL}
), current_rows AS (
  SELECT l.*,
         CASE WHEN regexp_full_match(l.Date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
              THEN CAST(try_strptime(l.Date, '%d-%m-%Y') AS DATE) END AS parsed_date
  FROM sales_landing l JOIN ok_versions v USING (source_file, source_mtime)
), valid_rows AS (
  SELECT * FROM current_rows
  WHERE parsed_date IS NOT NULL AND Store IS NOT NULL AND Item IS NOT NULL
    AND Weekly_Sales IS NOT NULL AND NOT isnan(Weekly_Sales)
)"""

SILVER_CTE = "WITH" + CURRENT_ROWS_CTE + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Store, Item, parsed_date
                               ORDER BY source_mtime DESC, source_file DESC, line_no DESC) AS rn
  FROM valid_rows
), silver AS (
  SELECT parsed_date AS date, Store AS store_id, Item AS item_id, Weekly_Sales AS sales, Holiday_Flag AS promo,
         Temperature AS temperature, Fuel_Price AS fuel_price, CPI AS cpi, Unemployment AS unemployment,
         source_file, source_mtime, line_no
  FROM ranked WHERE rn = 1
)"""

SILVER_SQL = SILVER_CTE + """
SELECT date, store_id, item_id, sales, promo, temperature, fuel_price, cpi, unemployment FROM silver"""


def _gold_cte(lag_frame: str, f4: str, f8: str, partition: str = "store_id, item_id",
              source: str = "silver", extra_fill: str = "") -> str:
    return f""", feat AS (
  SELECT *, {lag_frame} AS sales_lag_1w,
         avg(sales) OVER (PARTITION BY {partition} ORDER BY date {f4}) AS sales_ma_4w,
         avg(sales) OVER (PARTITION BY {partition} ORDER BY date {f8}) AS sales_ma_8w
  FROM {source}
), gold AS (
  SELECT * REPLACE (coalesce(sales_lag_1w, 0) AS sales_lag_1w, coalesce(promo, 0) AS promo,
                    coalesce(temperature, 0) AS temperature, coalesce(fuel_price, 0) AS fuel_price,
                    coalesce(cpi, 0) AS cpi, coalesce(unemployment, 0) AS unemployment{extra_fill})
  FROM feat
)"""


GOLD_CTE = SILVER_CTE + _gold_cte(
    "lag(sales) OVER (PARTITION BY store_id, item_id ORDER BY date)",
    "ROWS BETWEEN 3 PRECEDING AND CURRENT ROW", "ROWS BETWEEN 7 PRECEDING AND CURRENT ROW")

GOLD_SELECT = """
SELECT date, store_id, item_id, sales, promo, temperature, fuel_price, cpi, unemployment,
       sales_lag_1w, sales_ma_4w, sales_ma_8w FROM gold"""

GOLD_SQL = GOLD_CTE + GOLD_SELECT

LATEST_WEEK_FEATURES_SQL = GOLD_SQL + " WHERE date = (SELECT max(date) FROM gold)"

PER_STORE_LATEST_FEATURES_SQL = GOLD_SQL + """
WHERE (store_id, item_id, date) IN (SELECT (store_id, item_id, max(date)) FROM gold GROUP BY store_id, item_id)"""

CAUSAL_GOLD_FEATURES_SQL = SILVER_CTE + _gold_cte(
    "lag(sales) OVER (PARTITION BY store_id, item_id ORDER BY date)",
    "ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING", "ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING",
    extra_fill=", coalesce(sales_ma_4w, 0) AS sales_ma_4w, coalesce(sales_ma_8w, 0) AS sales_ma_8w",
) + GOLD_SELECT

CALENDAR_WINDOW_FEATURES_SQL = SILVER_CTE + _gold_cte(
    "(SELECT max(s2.sales) FROM silver s2 WHERE s2.store_id = silver.store_id AND s2.item_id = silver.item_id"
    " AND s2.date = silver.date - INTERVAL 7 DAY)",
    "RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW",
    "RANGE BETWEEN INTERVAL 49 DAY PRECEDING AND CURRENT ROW",
) + GOLD_SELECT

STORE_WEEKS_CTE = SILVER_CTE + """, store_weeks AS (
  SELECT store_id, date, sum(sales) AS sales, count(*) AS n_items, max(promo) AS promo,
         avg(temperature) AS temperature, avg(fuel_price) AS fuel_price, avg(cpi) AS cpi,
         avg(unemployment) AS unemployment
  FROM silver GROUP BY store_id, date
)"""

STORE_WEEKLY_TOTALS_SQL = STORE_WEEKS_CTE + " SELECT * FROM store_weeks"

STORE_GOLD_FEATURES_SQL = STORE_WEEKS_CTE + _gold_cte(
    "lag(sales) OVER (PARTITION BY store_id ORDER BY date)",
    "ROWS BETWEEN 3 PRECEDING AND CURRENT ROW", "ROWS BETWEEN 7 PRECEDING AND CURRENT ROW",
    partition="store_id", source="store_weeks",
) + """
SELECT store_id, date, sales, n_items, promo, temperature, fuel_price, cpi, unemployment,
       sales_lag_1w, sales_ma_4w, sales_ma_8w FROM gold"""

WEEKLY_LAG_FEATURES_SQL = SILVER_CTE + """
SELECT date, store_id, item_id, sales,
       coalesce(lag(sales, 1) OVER w, 0) AS sales_lag_1w, coalesce(lag(sales, 4) OVER w, 0) AS sales_lag_4w,
       coalesce(lag(sales, 8) OVER w, 0) AS sales_lag_8w
FROM silver WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date)"""
