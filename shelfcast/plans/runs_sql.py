"""Expected-result SQL (DuckDB dialect) of the run and registry reports in ``runs``."""

_FINISHED = "experiment_id = '0' AND status = 'FINISHED'"

LATEST_RUN_SQL = f"""
SELECT run_id, run_name, start_time, rmse, mae FROM model_runs WHERE {_FINISHED}
ORDER BY start_time DESC, run_id LIMIT 1"""

LIST_RUNS_SQL = """
SELECT run_id, substr(run_id, 1, 8) AS short_id, experiment_id, run_name, status, start_time,
       CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000) AS BIGINT) AS duration_s, rmse, mae
FROM model_runs ORDER BY start_time DESC, run_id"""

MODEL_METRICS_SQL = f"""
WITH r AS ({LATEST_RUN_SQL})
SELECT 'rmse' AS metric, CAST(rmse AS DOUBLE) AS value FROM r UNION ALL SELECT 'mae', CAST(mae AS DOUBLE) FROM r"""

RUN_METRIC_TREND_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS month, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished, count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       min(rmse) FILTER (WHERE status = 'FINISHED') AS min_rmse, avg(rmse) FILTER (WHERE status = 'FINISHED') AS mean_rmse,
       max(rmse) FILTER (WHERE status = 'FINISHED') AS max_rmse
FROM model_runs GROUP BY 1"""

MODEL_VERSION_LINEAGE_SQL = """
SELECT v.name, v.version, v.stage, v.run_id, r.run_id IS NOT NULL AS run_found, r.status AS run_status,
       r.rmse, r.mae, v.created_at
FROM model_versions v LEFT JOIN model_runs r ON r.run_id = v.run_id"""

_OK = "status = 'FINISHED' AND rmse IS NOT NULL AND mae IS NOT NULL"

RUNS_BY_FEATURE_SET_SQL = f"""
SELECT feature_cols, count(*) AS n_runs, count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       avg(rmse) FILTER (WHERE {_OK}) AS mean_rmse, min(rmse) FILTER (WHERE {_OK}) AS min_rmse,
       avg(mae) FILTER (WHERE {_OK}) AS mean_mae
FROM model_runs GROUP BY feature_cols"""

RUNS_BY_PARAMS_SQL = f"""
SELECT params.max_depth AS max_depth, params.max_iter AS max_iter, params.step_size AS step_size, params.seed AS seed,
       count(*) AS n_runs, count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       avg(rmse) FILTER (WHERE {_OK}) AS mean_rmse, avg(mae) FILTER (WHERE {_OK}) AS mean_mae
FROM model_runs GROUP BY 1, 2, 3, 4"""

RESOLVE_SERVING_MODEL_SQL = f"""
WITH s AS (SELECT name, version, run_id, source, 'stage' AS resolved_by FROM model_versions
           WHERE name = 'demand_gbt' AND stage = 'Production' ORDER BY version DESC LIMIT 1),
r AS (SELECT run_id FROM model_runs WHERE {_FINISHED} ORDER BY start_time DESC, run_id LIMIT 1),
f AS (SELECT 'demand_gbt' AS name,
             (SELECT max(version) FROM model_versions v WHERE v.name = 'demand_gbt' AND v.run_id = r.run_id) AS version,
             r.run_id, 'runs:/' || r.run_id || '/model' AS source, 'run' AS resolved_by FROM r)
SELECT * FROM s UNION ALL SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM s)"""
