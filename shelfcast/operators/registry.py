"""Training-run records and the model registry: listing, choosing the model
to serve, and comparing runs.  Both tables are small by nature (one row per
run or model version), but everything stays a DataFrame plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_month_start
from shelfcast.settings import DEFAULT_EXPERIMENT, FAILED, FINISHED, MODEL_NAME, MODEL_STAGE

def _run_order():
    """Newest start first; equal start times go to the smaller run id."""
    return [F.col("start_time").desc(), F.col("run_id").asc()]


def finished_runs(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    return runs.where((F.col("experiment_id") == experiment) & (F.col("status") == FINISHED))


def latest_run(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The most recently started finished run; equal start times go to the
    smaller run id."""
    return finished_runs(runs, experiment).orderBy(*_run_order()).limit(1).select(
        "run_id", "run_name", "start_time", "rmse", "mae")


def list_runs(runs: DataFrame) -> DataFrame:
    duration = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1_000_000).cast("long")
    return runs.select(
        "run_id", F.substring("run_id", 1, 8).alias("short_id"), "experiment_id", "run_name", "status",
        "start_time", duration.alias("duration_s"), "rmse", "mae",
    ).orderBy(*_run_order())


def model_metrics(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """(metric, value) rows of the run ``latest_run`` picks."""
    pairs = F.array(F.struct(F.lit("rmse").alias("metric"), F.col("rmse").cast("double").alias("value")),
                    F.struct(F.lit("mae").alias("metric"), F.col("mae").cast("double").alias("value")))
    return latest_run(runs, experiment).select(F.explode(pairs).alias("_m")).select("_m.*")


def _finished_metric(col: str) -> F.Column:
    return F.when((F.col("status") == FINISHED) & F.col(col).isNotNull(), F.col(col))


def run_metric_trend(runs: DataFrame) -> DataFrame:
    rmse = _finished_metric("rmse")
    return runs.groupBy(utc_month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("status") == FINISHED, F.lit(1))).alias("n_finished"),
        F.count(F.when(F.col("status") == FAILED, F.lit(1))).alias("n_failed"),
        F.min(rmse).alias("min_rmse"), F.avg(rmse).alias("mean_rmse"), F.max(rmse).alias("max_rmse"),
    )


def model_version_lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    r = runs.select("run_id", F.col("status").alias("run_status"), "rmse", "mae", F.lit(True).alias("_found"))
    return versions.join(r, "run_id", "left").select(
        "name", "version", "stage", "run_id", F.coalesce(F.col("_found"), F.lit(False)).alias("run_found"),
        "run_status", "rmse", "mae", "created_at")


def _both_metrics_ok():
    return (F.col("status") == FINISHED) & F.col("rmse").isNotNull() & F.col("mae").isNotNull()


def runs_by_feature_set(runs: DataFrame) -> DataFrame:
    ok = _both_metrics_ok()
    return runs.groupBy("feature_cols").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("status") == FINISHED, F.lit(1))).alias("n_finished"),
        F.avg(F.when(ok, F.col("rmse"))).alias("mean_rmse"),
        F.min(F.when(ok, F.col("rmse"))).alias("min_rmse"),
        F.avg(F.when(ok, F.col("mae"))).alias("mean_mae"),
    )


def runs_by_params(runs: DataFrame) -> DataFrame:
    ok = _both_metrics_ok()
    return runs.groupBy(
        F.col("params.max_depth").alias("max_depth"), F.col("params.max_iter").alias("max_iter"),
        F.col("params.step_size").alias("step_size"), F.col("params.seed").alias("seed"),
    ).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("status") == FINISHED, F.lit(1))).alias("n_finished"),
        F.avg(F.when(ok, F.col("rmse"))).alias("mean_rmse"),
        F.avg(F.when(ok, F.col("mae"))).alias("mean_mae"),
    )


def greatest_version(versions: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """One row: the greatest version registered under exactly ``name``
    (null when there is none)."""
    return versions.where(F.col("name") == name).agg(F.max("version").cast("int").alias("version"))


RESOLVED_SCHEMA = "name string, version int, run_id string, source string, resolved_by string"


def resolve_serving_model(versions: DataFrame, runs: DataFrame, name: str = MODEL_NAME,
                          stage: str = MODEL_STAGE, path: str | None = None,
                          experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The model to serve: an explicit path; else the greatest version of
    ``name`` in ``stage`` (exact, case- and space-sensitive); else the newest
    finished run of the experiment.  Raises when nothing qualifies."""
    spark = versions.sparkSession
    if path is not None:
        return spark.createDataFrame([(None, None, None, path, "path")], RESOLVED_SCHEMA)
    staged = (versions.where((F.col("name") == name) & (F.col("stage") == stage))
              .orderBy(F.col("version").desc()).limit(1)
              .select("name", F.col("version").cast("int"), "run_id", "source", F.lit("stage").alias("resolved_by")))
    row = staged.first()
    if row is not None:
        return spark.createDataFrame([tuple(row)], RESOLVED_SCHEMA)
    run = latest_run(runs, experiment).first()
    if run is None:
        raise LookupError(f"No model to serve: no version of {name!r} in stage {stage!r} and no finished run")
    ver = (versions.where((F.col("name") == name) & (F.col("run_id") == run["run_id"]))
           .agg(F.max("version")).first()[0])
    return spark.createDataFrame(
        [(name, ver, run["run_id"], f"runs:/{run['run_id']}/model", "run")], RESOLVED_SCHEMA)


def with_stages(versions: DataFrame) -> DataFrame:
    """Each model version with the stage that it was given last.  A change of
    stage is a further row of the version; the newest row counts."""
    rest = [c for c in versions.columns if c not in ("name", "version")]
    return versions.groupBy("name", "version").agg(F.max_by(F.struct(*rest), "created_at").alias("_last")).select(
        "name", "version", "_last.*").select(*versions.columns)
