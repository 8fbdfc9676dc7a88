"""Expected-result SQL (DuckDB dialect) of the sales reports in ``reports``."""

from shelfcast.plans.layers_sql import SILVER_CTE, STORE_WEEKS_CTE

DATASET_SUMMARY_SQL = SILVER_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
       count(DISTINCT (store_id, item_id)) AS n_series, avg(sales) AS mean_sales FROM silver"""

APPROX_DATASET_SUMMARY_SQL = DATASET_SUMMARY_SQL

DATE_COVERAGE_SQL = SILVER_CTE + """
SELECT min(date) AS first_date, max(date) AS last_date,
       CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS days_between FROM silver"""

SALES_TREND_SQL = SILVER_CTE + """
SELECT date, sum(sales) AS total_sales, count(*) AS n_rows FROM silver GROUP BY date ORDER BY date"""

HOLIDAY_STATS_SQL = SILVER_CTE + """
SELECT promo, CASE promo WHEN 0 THEN 'Regular Days' WHEN 1 THEN 'Holiday Periods' END AS label,
       avg(sales) AS mean_sales, count(*) AS n, stddev_samp(sales) AS sd_sales
FROM silver WHERE promo IS NOT NULL GROUP BY promo"""

HOLIDAY_UPLIFT_SQL = SILVER_CTE + """, m AS (
  SELECT avg(sales) FILTER (WHERE promo = 1) AS h, avg(sales) FILTER (WHERE promo = 0) AS r FROM silver)
SELECT h AS holiday_mean, r AS regular_mean, h - r AS difference,
       CASE WHEN r <> 0 THEN (h - r) * 100.0 / r END AS uplift_pct FROM m"""

HOLIDAY_MONTH_COUNTS_SQL = SILVER_CTE + """
SELECT CAST(month(date) AS INTEGER) AS month, strftime(date, '%b') AS month_name, promo, count(*) AS n_rows
FROM silver WHERE promo IS NOT NULL GROUP BY 1, 2, 3"""

_INDICATORS = ("temperature", "fuel_price", "cpi")


def _corr(table: str, group: str = "") -> str:
    parts = []
    for i in _INDICATORS:
        g = f"{group}, " if group else ""
        parts.append(f"""SELECT {g}'{i}' AS indicator,
       count(*) FILTER (WHERE sales IS NOT NULL AND {i} IS NOT NULL) AS n_pairs,
       CASE WHEN regr_sxx(sales, {i}) > 0 AND regr_syy(sales, {i}) > 0
            THEN regr_sxy(sales, {i}) / sqrt(regr_sxx(sales, {i}) * regr_syy(sales, {i})) END AS r
FROM {table}{' GROUP BY ' + group if group else ''}""")
    return "\nUNION ALL\n".join(parts)


INDICATOR_CORRELATION_SQL = SILVER_CTE + "\n" + _corr("silver")

INDICATOR_STATS_SQL = SILVER_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{i}' AS indicator, count({i}) AS n_values, CAST(min({i}) AS DOUBLE) AS min_value,
       CAST(max({i}) AS DOUBLE) AS max_value, avg({i}) AS mean_value FROM silver""" for i in _INDICATORS)


def histogram_sql(cte: str, table: str, col: str, bins: str) -> str:
    """Equal-width bins over [min, max], last bin closed, empty bins omitted."""
    return cte + f""", b AS (SELECT min({col}) AS lo, max({col}) AS hi, count(*) AS n FROM {table} WHERE {col} IS NOT NULL),
k AS (SELECT lo, hi, {bins} AS nb FROM b),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(nb, 1 + CAST(floor(nb * ({col} - lo) / (hi - lo)) AS BIGINT)) END AS bin,
             lo, hi, nb FROM {table}, k WHERE {col} IS NOT NULL)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / nb AS lower, lo + bin * (hi - lo) / nb AS upper,
       count(*) AS n
FROM x GROUP BY bin, lo, hi, nb ORDER BY bin"""


SALES_HISTOGRAM_SQL = histogram_sql(SILVER_CTE, "silver", "sales", "30")

INDICATOR_SALES_GRID_SQL = SILVER_CTE + """, long AS (
  SELECT 'temperature' AS indicator, temperature AS x, sales FROM silver WHERE temperature IS NOT NULL
  UNION ALL SELECT 'fuel_price', fuel_price, sales FROM silver WHERE fuel_price IS NOT NULL
  UNION ALL SELECT 'cpi', cpi, sales FROM silver WHERE cpi IS NOT NULL
), b AS (SELECT indicator, min(x) AS xl, max(x) AS xh, min(sales) AS yl, max(sales) AS yh FROM long GROUP BY indicator)
SELECT indicator,
  CAST(CASE WHEN xh = xl THEN 1 ELSE least(20, 1 + CAST(floor(20 * (x - xl) / (xh - xl)) AS BIGINT)) END AS INTEGER) AS x_bin,
  CAST(CASE WHEN yh = yl THEN 1 ELSE least(20, 1 + CAST(floor(20 * (sales - yl) / (yh - yl)) AS BIGINT)) END AS INTEGER) AS y_bin,
  count(*) AS n, avg(sales) AS mean_sales
FROM long JOIN b USING (indicator) GROUP BY 1, 2, 3"""

TOP_STORES_SQL = SILVER_CTE + """, t AS (SELECT store_id, sum(sales) AS total_sales FROM silver GROUP BY store_id)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, store_id) AS INTEGER) AS rank, store_id, total_sales
FROM t ORDER BY total_sales DESC, store_id LIMIT 10"""

MONTHLY_STORE_SALES_SQL = SILVER_CTE + """
SELECT store_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(sales) AS total_sales, count(DISTINCT date) AS n_weeks, count(*) AS n_rows
FROM silver GROUP BY 1, 2, 3"""

STORE_HOLIDAY_UPLIFT_SQL = STORE_WEEKS_CTE + """, m AS (
  SELECT store_id, count(*) FILTER (WHERE promo = 1) AS holiday_weeks, count(*) FILTER (WHERE promo = 0) AS regular_weeks,
         avg(sales) FILTER (WHERE promo = 1) AS h, avg(sales) FILTER (WHERE promo = 0) AS r
  FROM store_weeks GROUP BY store_id)
SELECT store_id, holiday_weeks, regular_weeks, h AS holiday_mean, r AS regular_mean, h - r AS difference,
       CASE WHEN r <> 0 THEN (h - r) * 100.0 / r END AS uplift_pct FROM m"""

STORE_INDICATOR_CORRELATION_SQL = STORE_WEEKS_CTE + "\n" + _corr("store_weeks", "store_id")

HOLIDAY_WEEK_SALES_SQL = SILVER_CTE + """, t AS (SELECT date, sum(sales) AS total_sales FROM silver GROUP BY date),
m AS (SELECT t.date, t.total_sales, h.holiday_flag, h.holiday_name, CAST(year(t.date) AS INTEGER) AS year
      FROM t JOIN holiday_weeks h ON h.week_date = t.date),
y AS (SELECT year, avg(total_sales) FILTER (WHERE holiday_flag = 0) AS regular_mean FROM m GROUP BY year)
SELECT m.date, m.holiday_name, m.year, m.total_sales, y.regular_mean,
       CASE WHEN y.regular_mean <> 0 THEN m.total_sales / y.regular_mean END AS ratio
FROM m JOIN y USING (year) WHERE m.holiday_flag = 1"""

HOLIDAY_FLAG_CHECK_SQL = SILVER_CTE + """
SELECT s.date, h.holiday_flag AS calendar_flag, count(*) AS n_rows,
       count(*) FILTER (WHERE s.promo IS NULL) AS n_null,
       count(*) FILTER (WHERE s.promo IS NOT NULL AND h.holiday_flag IS NOT NULL AND s.promo <> h.holiday_flag) AS n_disagree
FROM silver s LEFT JOIN holiday_weeks h ON h.week_date = s.date GROUP BY s.date, h.holiday_flag"""

MISSING_WEEKS_REPORT_SQL = SILVER_CTE + """, s AS (
  SELECT store_id, item_id, min(date) AS first_date, max(date) AS last_date, count(*) AS weeks_present
  FROM silver GROUP BY store_id, item_id)
SELECT store_id, item_id, first_date, last_date, weeks_present,
       CAST(floor(date_diff('day', first_date, last_date) / 7) + 1 AS BIGINT) AS weeks_expected,
       CAST(floor(date_diff('day', first_date, last_date) / 7) + 1 AS BIGINT) - weeks_present AS weeks_missing
FROM s WHERE CAST(floor(date_diff('day', first_date, last_date) / 7) + 1 AS BIGINT) - weeks_present >= 1"""
