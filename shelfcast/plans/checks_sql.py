"""Expected-result SQL (DuckDB dialect) of the landing checks in ``checks``."""

from shelfcast.plans.layers_sql import ACCEPTED_HEADERS_SQL, CURRENT_ROWS_CTE, SILVER_CTE

PARSE_SALES_DATES_SQL = """
WITH c AS (SELECT Date AS raw_date, count(*) AS n_rows FROM sales_landing GROUP BY Date),
t AS (SELECT raw_date, n_rows, regexp_replace(raw_date, '^\\s+|\\s+$', '', 'g') AS x FROM c),
p AS (SELECT raw_date, n_rows,
        CASE WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(x, '%d-%m-%Y') AS DATE) END AS a,
        CASE WHEN regexp_full_match(x, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(x, '%d-%m-%Y') AS DATE) END AS b,
        CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS c
      FROM t)
SELECT raw_date, coalesce(a, b, c) AS parsed_date,
       CASE WHEN a IS NOT NULL THEN 'dd-MM-yyyy' WHEN b IS NOT NULL THEN 'd-M-yyyy' WHEN c IS NOT NULL THEN 'yyyy-MM-dd' END AS format,
       n_rows FROM p"""

_MANIFEST = f"""m AS (SELECT DISTINCT file_path, modified_at, source_system, declared_rows, header,
                    coalesce(header IN {ACCEPTED_HEADERS_SQL}, false) AS header_ok FROM landing_files)"""

VALIDATE_LANDING_FILES_SQL = f"""
WITH {_MANIFEST},
c AS (SELECT source_file, source_mtime, count(DISTINCT line_no) AS landed_lines, count(*) AS n
      FROM sales_landing GROUP BY 1, 2)
SELECT m.file_path, m.modified_at, m.source_system, m.declared_rows,
       coalesce(c.landed_lines, 0) AS landed_lines, coalesce(c.n, 0) - coalesce(c.landed_lines, 0) AS repeated_lines,
       m.header_ok,
       CASE WHEN NOT m.header_ok THEN 'bad_header' WHEN coalesce(c.landed_lines, 0) = 0 THEN 'empty'
            WHEN m.declared_rows IS NOT NULL AND m.declared_rows <> coalesce(c.landed_lines, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM m LEFT JOIN c ON c.source_file = m.file_path AND c.source_mtime = m.modified_at"""

QUARANTINE_REJECTED_ROWS_SQL = "WITH" + CURRENT_ROWS_CTE + """, r AS (
  SELECT DISTINCT source_file, source_mtime, line_no, Date AS raw_date, Store, Item, Weekly_Sales,
    CASE WHEN parsed_date IS NULL THEN 'bad_date' WHEN Store IS NULL THEN 'no_store' WHEN Item IS NULL THEN 'no_item'
         WHEN Weekly_Sales IS NULL THEN 'no_sales' WHEN isnan(Weekly_Sales) THEN 'nan_sales' END AS reason
  FROM current_rows)
SELECT * FROM r WHERE reason IS NOT NULL"""

DUPLICATE_WEEK_KEYS_SQL = SILVER_CTE + """, d AS (
  SELECT DISTINCT ON (source_file, source_mtime, line_no) * FROM valid_rows),
g AS (SELECT Store AS store_id, Item AS item_id, parsed_date AS date, count(*) AS n_rows,
             count(DISTINCT source_file) AS n_files, count(DISTINCT Weekly_Sales) AS n_values
      FROM d GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT g.store_id, g.item_id, g.date, g.n_rows, g.n_files, g.n_values, s.sales AS kept_sales
FROM g JOIN silver s USING (store_id, item_id, date)"""

PENDING_FILE_LOADS_SQL = f"""
WITH {_MANIFEST},
h AS (SELECT file_path, file_mtime AS modified_at, count(*) AS attempts, bool_or(status = 'committed') AS committed,
             arg_max(status, load_id) AS last_status, arg_max(attempt_started, load_id) AS last_attempt_started
      FROM load_history GROUP BY 1, 2)
SELECT m.file_path, m.modified_at, coalesce(h.attempts, 0) AS attempts, h.last_status, h.last_attempt_started, m.header_ok
FROM m LEFT JOIN h USING (file_path, modified_at) WHERE NOT coalesce(h.committed, false)"""

_RAW = ("Date", "Store", "Item", "Weekly_Sales", "Holiday_Flag", "Temperature", "Fuel_Price", "CPI", "Unemployment")
_FLOATING = ("Weekly_Sales", "Temperature", "Fuel_Price", "CPI", "Unemployment")

INDICATOR_NULL_RATES_SQL = """
WITH j AS (SELECT l.*, m.source_system FROM sales_landing l
           JOIN (SELECT DISTINCT file_path, modified_at, source_system FROM landing_files) m
             ON m.file_path = l.source_file AND m.modified_at = l.source_mtime)
""" + "\nUNION ALL\n".join(
    f"""SELECT source_system, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       {f"count(*) FILTER (WHERE isnan({c}))" if c in _FLOATING else "CAST(0 AS BIGINT)"} AS n_nan
FROM j GROUP BY source_system""" for c in _RAW)

LATE_ARRIVALS_REPORT_SQL = SILVER_CTE + """, d AS (
  SELECT date, date_diff('day', date, CAST(timezone('UTC', source_mtime) AS DATE)) AS delay FROM silver)
SELECT date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 9) AS n_late,
       CAST(max(delay) AS INTEGER) AS max_delay_days, avg(delay) AS mean_delay_days
FROM d GROUP BY date"""

FILE_VERSION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT source_file, source_mtime FROM sales_landing),
p AS (SELECT source_file, lag(source_mtime) OVER (PARTITION BY source_file ORDER BY source_mtime) AS old_mtime,
             source_mtime AS new_mtime FROM v),
pairs AS (SELECT * FROM p WHERE old_mtime IS NOT NULL),
k AS (SELECT source_file, source_mtime, Store, Item, Date,
             string_agg(DISTINCT coalesce(CAST(Weekly_Sales AS VARCHAR), 'null'), '|' ORDER BY coalesce(CAST(Weekly_Sales AS VARCHAR), 'null')) AS sig
      FROM sales_landing WHERE Store IS NOT NULL AND Item IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
o AS (SELECT pairs.source_file, pairs.old_mtime, pairs.new_mtime, Store, Item, Date, sig FROM pairs JOIN k
      ON k.source_file = pairs.source_file AND k.source_mtime = pairs.old_mtime),
n AS (SELECT pairs.source_file, pairs.old_mtime, pairs.new_mtime, Store, Item, Date, sig FROM pairs JOIN k
      ON k.source_file = pairs.source_file AND k.source_mtime = pairs.new_mtime),
b AS (SELECT coalesce(o.source_file, n.source_file) AS source_file, coalesce(o.old_mtime, n.old_mtime) AS old_mtime,
             coalesce(o.new_mtime, n.new_mtime) AS new_mtime, o.sig AS old_sig, n.sig AS new_sig
      FROM o FULL JOIN n ON o.source_file = n.source_file AND o.new_mtime = n.new_mtime
        AND o.Store = n.Store AND o.Item = n.Item AND o.Date = n.Date)
SELECT pairs.source_file, pairs.old_mtime, pairs.new_mtime,
       count(*) FILTER (WHERE b.old_sig IS NULL AND b.new_sig IS NOT NULL) AS added,
       count(*) FILTER (WHERE b.new_sig IS NULL AND b.old_sig IS NOT NULL) AS removed,
       count(*) FILTER (WHERE b.old_sig <> b.new_sig) AS changed
FROM pairs LEFT JOIN b ON b.source_file = pairs.source_file AND b.new_mtime = pairs.new_mtime
GROUP BY 1, 2, 3"""

IMPLAUSIBLE_SALES_SQL = SILVER_CTE + """,
m AS (SELECT store_id, item_id, median(sales) AS median_sales FROM silver GROUP BY 1, 2),
d AS (SELECT s.store_id, s.item_id, date, sales, median_sales, abs(sales - median_sales) AS distance
      FROM silver s JOIN m USING (store_id, item_id)),
r AS (SELECT store_id, item_id, median(distance) AS spread FROM d GROUP BY 1, 2)
SELECT store_id, item_id, date, sales, median_sales, spread, CASE WHEN spread > 0 THEN distance / spread END AS score
FROM d JOIN r USING (store_id, item_id) WHERE distance > 10 * spread"""
