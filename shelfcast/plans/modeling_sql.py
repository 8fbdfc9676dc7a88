"""Expected-result SQL (DuckDB dialect) of the model's training frame and of the drift of its inputs."""

from shelfcast.plans.layers_sql import GOLD_CTE, GOLD_SQL

TRAINING_SET_SQL = GOLD_CTE + """
SELECT store_id, item_id, date,
       [CAST(promo AS DOUBLE), sales_lag_1w, sales_ma_4w, sales_ma_8w, fuel_price, cpi, unemployment, temperature] AS features,
       sales AS label,
       substr(md5('42|' || CAST(store_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d')), 1, 4) < 'cccd' AS is_train
FROM gold"""

# Greatest distance between the cumulative shares of the latest week's rows and
# of all earlier ones, for each model input.
FEATURE_DRIFT_REPORT_SQL = "WITH gold AS (" + GOLD_SQL + """),
flat AS (
  SELECT date = (SELECT max(date) FROM gold) AS now, feature, CASE WHEN isnan(value) THEN 0 ELSE value END AS value
  FROM (SELECT date, CAST(promo AS DOUBLE) AS promo, sales_lag_1w, sales_ma_4w, sales_ma_8w, fuel_price, cpi, unemployment, temperature
        FROM gold) UNPIVOT (value FOR feature IN (promo, sales_lag_1w, sales_ma_4w, sales_ma_8w, fuel_price, cpi, unemployment, temperature))
), counted AS (
  SELECT feature, value, count(*) FILTER (now) AS n_now, count(*) FILTER (NOT now) AS n_before FROM flat GROUP BY ALL
), shares AS (
  SELECT feature, sum(n_now) OVER upto / sum(n_now) OVER whole AS now, sum(n_before) OVER upto / nullif(sum(n_before) OVER whole, 0) AS before
  FROM counted WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
), gaps AS (SELECT feature, max(abs(now - before)) AS drift FROM shares GROUP BY feature)
SELECT feature, count(*) FILTER (NOT now) AS n_reference, count(*) FILTER (now) AS n_current, avg(value) FILTER (NOT now) AS mean_reference,
       avg(value) FILTER (now) AS mean_current, any_value(drift) AS drift
FROM flat JOIN gaps USING (feature) GROUP BY feature"""
