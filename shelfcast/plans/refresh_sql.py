"""Expected-result SQL (DuckDB dialect) of the gold refresh in ``refresh``."""

from shelfcast.plans.layers_sql import GOLD_SQL
from shelfcast.settings import GOLD_COLUMNS

_MEASURES = [c for c in GOLD_COLUMNS if c not in ("date", "store_id", "item_id")]
_DIFFERENT = " OR ".join(
    f"(o.{c} IS NULL) != (n.{c} IS NULL) OR abs(o.{c} - n.{c}) > greatest(1e-6, 1e-9 * greatest(abs(o.{c}), abs(n.{c})))"
    for c in _MEASURES)

# Rows at which gold of all files differs from gold before the delivery.
INCREMENTAL_GOLD_REFRESH_SQL = f"""
WITH old_gold AS ({GOLD_SQL}),
all_files AS (
  SELECT file_path, modified_at, header FROM landing_files
  UNION ALL SELECT file_path, modified_at, header FROM next_files n
  WHERE NOT EXISTS (SELECT 1 FROM landing_files f WHERE f.file_path = n.file_path AND f.modified_at = n.modified_at)
), all_landing AS (
  SELECT * FROM sales_landing
  UNION ALL SELECT * FROM next_landing n
  WHERE NOT EXISTS (SELECT 1 FROM landing_files f WHERE f.file_path = n.source_file AND f.modified_at = n.source_mtime)
), new_gold AS ({GOLD_SQL.replace("sales_landing", "all_landing").replace("landing_files", "all_files")}),
changed AS (
  SELECT CASE WHEN o.date IS NULL THEN 'insert' WHEN n.date IS NULL THEN 'delete' ELSE 'update' END AS change,
         coalesce(n.date, o.date) AS date, coalesce(n.store_id, o.store_id) AS store_id, coalesce(n.item_id, o.item_id) AS item_id,
         {", ".join(f"CASE WHEN n.date IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _MEASURES)}
  FROM old_gold o FULL JOIN new_gold n USING (store_id, item_id, date)
  WHERE o.date IS NULL OR n.date IS NULL OR {_DIFFERENT})
SELECT change, {", ".join(GOLD_COLUMNS)} FROM changed"""
