"""Expected-result SQL (DuckDB dialect) of the forecast reports in ``forecast_reports``."""

from shelfcast.plans.layers_sql import ACCEPTED_HEADERS_SQL, SILVER_CTE, STORE_WEEKS_CTE
from shelfcast.plans.reports_sql import histogram_sql

CURRENT_FORECAST_CTE = """current_fc AS (
  SELECT f.* FROM forecast_history f
  JOIN (SELECT forecast_date, max(written_at) AS written_at FROM forecast_history GROUP BY 1) w USING (forecast_date, written_at)
), latest_fc AS (
  SELECT forecast_date, store_id, forecast_sales, file_path FROM current_fc
  WHERE forecast_date = (SELECT max(forecast_date) FROM forecast_history)
)"""

READ_LATEST_FORECAST_SQL = "WITH " + CURRENT_FORECAST_CTE + " SELECT * FROM latest_fc"

STORE_FORECAST_TOTALS_SQL = "WITH " + CURRENT_FORECAST_CTE + """
SELECT forecast_date, store_id, sum(forecast_sales) AS forecast_sales, count(*) AS n_rows FROM current_fc GROUP BY 1, 2"""

FORECAST_SUMMARY_SQL = "WITH " + CURRENT_FORECAST_CTE + """
SELECT max(forecast_date) AS forecast_date, count(*) AS n_rows, avg(forecast_sales) AS mean_forecast,
       max(forecast_sales) AS max_forecast, sum(forecast_sales) AS total_forecast FROM latest_fc"""

FORECAST_HISTOGRAM_SQL = histogram_sql(
    "WITH " + CURRENT_FORECAST_CTE, "latest_fc", "forecast_sales",
    "CASE WHEN n <= 1 THEN 1 ELSE CAST(ceil(log2(n)) AS BIGINT) + 1 END")

FORECAST_BY_STORE_SQL = "WITH " + CURRENT_FORECAST_CTE + """
SELECT forecast_date, store_id, sum(forecast_sales) AS forecast_sales FROM latest_fc GROUP BY 1, 2 ORDER BY store_id"""

FORECAST_VS_ACTUAL_SQL = STORE_WEEKS_CTE + ", " + CURRENT_FORECAST_CTE + """, t AS (
  SELECT forecast_date, store_id, sum(forecast_sales) AS forecast_sales FROM current_fc GROUP BY 1, 2)
SELECT t.forecast_date, t.store_id, t.forecast_sales, w.sales AS actual_sales, t.forecast_sales - w.sales AS error,
       CASE WHEN w.sales <> 0 THEN abs(t.forecast_sales - w.sales) * 100.0 / abs(w.sales) END AS abs_pct_error
FROM t LEFT JOIN store_weeks w ON w.store_id = t.store_id AND w.date = t.forecast_date"""

FORECAST_ACCURACY_BY_DATE_SQL = "WITH v AS (" + FORECAST_VS_ACTUAL_SQL + """)
SELECT forecast_date, count(*) AS n_stores, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM v WHERE actual_sales IS NOT NULL GROUP BY forecast_date"""

FORECAST_REVISIONS_SQL = """
WITH w AS (SELECT forecast_date, written_at, store_id, sum(forecast_sales) AS s FROM forecast_history GROUP BY 1, 2, 3),
d AS (SELECT forecast_date FROM forecast_history GROUP BY 1 HAVING count(DISTINCT written_at) >= 2)
SELECT forecast_date, store_id, count(*) AS n_writes, arg_min(s, written_at) AS first_forecast,
       arg_max(s, written_at) AS last_forecast, arg_max(s, written_at) - arg_min(s, written_at) AS change
FROM w WHERE forecast_date IN (SELECT forecast_date FROM d) GROUP BY 1, 2"""

FORECAST_MISSING_STORES_SQL = SILVER_CTE + ", " + CURRENT_FORECAST_CTE + """,
d AS (SELECT max(forecast_date) AS d FROM latest_fc),
f AS (SELECT DISTINCT store_id FROM latest_fc),
a AS (SELECT DISTINCT store_id FROM silver WHERE date = (SELECT d FROM d))
SELECT (SELECT d FROM d) AS forecast_date, coalesce(f.store_id, a.store_id) AS store_id,
       f.store_id IS NOT NULL AS in_forecast, a.store_id IS NOT NULL AS in_actuals
FROM f FULL JOIN a ON f.store_id = a.store_id WHERE f.store_id IS NULL OR a.store_id IS NULL"""

LAYER_STATUS_SQL = """
WITH committed AS (SELECT DISTINCT file_path, file_mtime FROM load_history WHERE status = 'committed'),
bronze AS (SELECT l.* FROM sales_landing l
           WHERE EXISTS (SELECT 1 FROM committed c WHERE c.file_path = l.source_file AND c.file_mtime = l.source_mtime)),
""" + SILVER_CTE[len("WITH"):].replace("FROM sales_landing", "FROM bronze").replace(
    "SELECT file_path, modified_at FROM landing_files", "SELECT file_path, file_mtime FROM committed") + """,
""" + CURRENT_FORECAST_CTE + """,
v AS (SELECT CAST(max(version) AS INTEGER) AS model_version FROM model_versions WHERE name = 'demand_gbt'),
layers AS (
  SELECT 'bronze' AS layer, count(*) AS n_rows, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date FROM bronze
  UNION ALL SELECT 'silver', count(*), min(date), max(date) FROM silver
  UNION ALL SELECT 'gold', count(*), min(date), max(date) FROM silver
  UNION ALL SELECT 'forecast', count(*), min(forecast_date), max(forecast_date) FROM current_fc)
SELECT layer, n_rows, min_date, max_date, model_version FROM layers, v"""

LAYER_VERSIONS_STATUS_SQL = "WITH status AS (" + LAYER_STATUS_SQL + """),
versions AS (SELECT DISTINCT file_path, file_mtime FROM load_history WHERE status = 'committed')
SELECT status.*, CASE WHEN layer = 'bronze' THEN (SELECT count(*) FROM versions) END AS committed_versions,
       CASE WHEN layer = 'bronze' THEN (
         SELECT count(*) FROM versions v WHERE NOT EXISTS (
           SELECT 1 FROM sales_landing l WHERE l.source_file = v.file_path AND l.source_mtime = v.file_mtime)) END AS empty_versions
FROM status"""

FORECAST_ACCURACY_BY_STORE_SQL = "WITH v AS (" + FORECAST_VS_ACTUAL_SQL + """)
SELECT store_id, count(*) AS n_dates, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias,
       avg(abs_pct_error) AS mape
FROM v WHERE actual_sales IS NOT NULL GROUP BY store_id"""

SERIES_FORECAST_ACCURACY_SQL = SILVER_CTE + """
SELECT f.store_id, f.item_id, count(*) AS n_weeks, sqrt(avg((prediction - sales) ** 2)) AS rmse,
       avg(abs(prediction - sales)) AS mae, avg(prediction - sales) AS bias,
       avg(100 * abs(prediction - sales) / nullif(abs(sales), 0)) AS mape
FROM item_forecasts f JOIN silver s ON s.store_id = f.store_id AND s.item_id = f.item_id AND s.date = f.forecast_date
WHERE NOT isnan(prediction)
  AND written_at = (SELECT max(written_at) FROM item_forecasts g WHERE g.forecast_date = f.forecast_date)
GROUP BY f.store_id, f.item_id"""

STORE_FORECAST_RANGES_SQL = "WITH v AS (" + FORECAST_VS_ACTUAL_SQL + """),
latest AS (SELECT max(forecast_date) AS d FROM v),
e AS (SELECT store_id, actual_sales - forecast_sales AS e FROM v, latest
      WHERE forecast_date < d AND actual_sales IS NOT NULL AND NOT isnan(actual_sales - forecast_sales)),
share AS (SELECT a.store_id, a.e, count(*) FILTER (b.e <= a.e) AS below, count(*) AS n
          FROM (SELECT DISTINCT * FROM e) a JOIN e b USING (store_id) GROUP BY 1, 2)
SELECT forecast_date AS date, store_id, forecast_sales,
       forecast_sales + (SELECT min(s.e) FROM share s WHERE s.store_id = v.store_id AND 10 * below >= n) AS lower_sales,
       forecast_sales + (SELECT min(s.e) FROM share s WHERE s.store_id = v.store_id AND 10 * below >= 9 * n) AS upper_sales,
       (SELECT count(*) FROM e WHERE e.store_id = v.store_id) AS n_errors
FROM v WHERE forecast_date = (SELECT d FROM latest)"""

REPLAY_FORECAST_INPUTS_SQL = SILVER_CTE + f""",
scored AS (SELECT forecast_date, max(written_at) AS scored_at FROM item_forecasts GROUP BY 1),
seen AS (SELECT source_file, source_mtime FROM sales_landing UNION SELECT file_path, modified_at FROM landing_files),
newest_then AS (SELECT forecast_date, scored_at, source_file, max(source_mtime) AS source_mtime
                FROM scored JOIN seen ON source_mtime <= scored_at GROUP BY ALL),
rows_then AS (
  SELECT n.forecast_date, n.scored_at, l.*, CAST(try_strptime(l.Date, '%d-%m-%Y') AS DATE) AS day
  FROM newest_then n JOIN sales_landing l USING (source_file, source_mtime)
  WHERE EXISTS (SELECT 1 FROM landing_files m WHERE m.file_path = n.source_file AND m.modified_at = n.source_mtime
                AND m.header IN {ACCEPTED_HEADERS_SQL})
    AND regexp_full_match(l.Date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
    AND Store IS NOT NULL AND Item IS NOT NULL AND Weekly_Sales IS NOT NULL AND NOT isnan(Weekly_Sales)
), silver_then AS (
  SELECT * FROM rows_then WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY forecast_date, Store, Item, day
                             ORDER BY source_mtime DESC, source_file DESC, line_no DESC) = 1
), gold_then AS (
  SELECT *, coalesce(lag(Weekly_Sales) OVER w, 0) AS sales_lag_1w,
         avg(Weekly_Sales) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS sales_ma_4w,
         avg(Weekly_Sales) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS sales_ma_8w
  FROM silver_then WINDOW w AS (PARTITION BY forecast_date, Store, Item ORDER BY day)
)
SELECT g.forecast_date, Store AS store_id, Item AS item_id, g.scored_at, p.prediction, coalesce(Holiday_Flag, 0) AS promo,
       sales_lag_1w, sales_ma_4w, sales_ma_8w, coalesce(g.Fuel_Price, 0) AS fuel_price, coalesce(g.CPI, 0) AS cpi,
       coalesce(g.Unemployment, 0) AS unemployment, coalesce(g.Temperature, 0) AS temperature,
       Weekly_Sales AS sales_then, s.sales AS sales_now
FROM gold_then g
LEFT JOIN (SELECT DISTINCT forecast_date, store_id, item_id, written_at, prediction FROM item_forecasts) p
  ON p.forecast_date = g.forecast_date AND p.store_id = Store AND p.item_id = Item AND p.written_at = g.scored_at
LEFT JOIN silver s ON s.store_id = Store AND s.item_id = Item AND s.date = g.forecast_date
WHERE g.day = g.forecast_date"""
