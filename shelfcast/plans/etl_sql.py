"""Expected-result SQL (DuckDB dialect) of the ETL job's outputs in ``etl``."""

from shelfcast.plans.layers_sql import ACCEPTED_HEADERS_SQL, GOLD_SQL

# Rows one ingest run appends: every landed row of each manifest version
# without a committed attempt whose header is acceptable.
INGEST_BRONZE_SQL = f"""
WITH done AS (SELECT DISTINCT file_path, file_mtime FROM load_history WHERE status = 'committed'),
todo AS (SELECT DISTINCT file_path, modified_at FROM landing_files m
         WHERE header IN {ACCEPTED_HEADERS_SQL}
           AND NOT EXISTS (SELECT 1 FROM done d WHERE d.file_path = m.file_path AND d.file_mtime = m.modified_at))
SELECT l.* FROM sales_landing l JOIN todo t ON t.file_path = l.source_file AND t.modified_at = l.source_mtime"""

# Gold after a full ETL run equals gold rebuilt from every landed row.
ETL_RAW_TO_GOLD_SQL = GOLD_SQL

# Gold when files with reordered columns and other date formats count too.
_BY_NAME = ", ".join(
    f"(CASE WHEN m.header IN {ACCEPTED_HEADERS_SQL} THEN l.{c} ELSE [NULL, NULL, NULL, Weekly_Sales, NULL, Temperature, Fuel_Price,"
    f" CPI, Unemployment][list_position(string_split(m.header, ','), '{c}')] END) AS {c}"
    for c in ("Weekly_Sales", "Temperature", "Fuel_Price", "CPI", "Unemployment"))
_READABLE = f"""(m.header IN {ACCEPTED_HEADERS_SQL} OR (
    list_sort(string_split(m.header, ',')) IN (SELECT list_sort(string_split(h, ',')) FROM unnest({ACCEPTED_HEADERS_SQL.replace('(', '[').replace(')', ']')}) u(h))
    AND m.header LIKE 'Date,Store,Item,%' AND string_split(m.header, ',')[5] = 'Holiday_Flag'))"""
RECOVER_QUARANTINED_SALES_SQL = (
    f"WITH by_name AS (SELECT l.* REPLACE ({_BY_NAME}) FROM sales_landing l"
    " JOIN (SELECT DISTINCT file_path, modified_at, header FROM landing_files) m"
    " ON m.file_path = l.source_file AND m.modified_at = l.source_mtime), "
    + GOLD_SQL[len("WITH"):]
    .replace(f"m.header IN {ACCEPTED_HEADERS_SQL}", _READABLE)
    .replace("FROM sales_landing l JOIN ok_versions", "FROM by_name l JOIN ok_versions")
    .replace("END AS parsed_date", """WHEN regexp_full_match(trim(l.Date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(trim(l.Date), '%d-%m-%Y') AS DATE)
              WHEN regexp_full_match(trim(l.Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(l.Date), '%Y-%m-%d') AS DATE) END AS parsed_date"""))
