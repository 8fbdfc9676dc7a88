"""Training, scoring and the daily run: gold -> model -> forecasts.

Training fits one model for all series, scores held-out rows with the model
as saved, appends a run record and registers a new model version, which has no
stage until it is given one.
Scoring predicts a snapshot of gold, sums predictions per store and date and
replaces only that date's forecast partition.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import last_values, mean_of
from shelfcast.operators import features as feat
from shelfcast.operators import model as mdl
from shelfcast.operators import registry
from shelfcast.operators.drift import feature_drift
from shelfcast.operators.importance import IMPORTANCE_SCHEMA, shuffled_errors
from shelfcast.plans.etl import run_etl
from shelfcast.plans.layers import causal_gold_of, gold_of, silver_of, store_weeks_of
from shelfcast.settings import (
    DEFAULT_EXPERIMENT,
    FAILED,
    FINISHED,
    INDICATORS,
    MODEL_NAME,
    MODEL_STAGE,
    SERIES_KEYS,
)
from shelfcast.sources import lake as lk
from shelfcast.sources import tables

RUNS_SCHEMA = ("run_id string, experiment_id string, run_name string, status string, start_time timestamp, "
               "end_time timestamp, rmse double, mae double, "
               "params struct<max_depth:int,max_iter:int,step_size:double,seed:bigint>, feature_cols array<string>")
VERSIONS_SCHEMA = "name string, version int, stage string, run_id string, source string, created_at timestamp"
FORECAST_SCHEMA = "date date, store_id bigint, forecast_sales double"
log = logging.getLogger(__name__)


def _now():
    return dt.datetime.now(dt.timezone.utc)


def _all_runs(spark, lake, prior_runs):
    own = lk.read_or_empty(spark, lake.runs, RUNS_SCHEMA)
    return own if prior_runs is None else own.unionByName(prior_runs.select(*own.columns))


def all_versions(spark: SparkSession, lake: lk.Lake, prior_versions: DataFrame | None = None) -> DataFrame:
    """Registered model versions with their stages: those of the lake, and
    those registered before it existed."""
    own = registry.with_stages(lk.read_or_empty(spark, lake.registry, VERSIONS_SCHEMA))
    if prior_versions is None:
        return own
    return own.unionByName(prior_versions.select(*own.columns).join(own, ["name", "version"], "left_anti").select(*own.columns))


def set_stage(spark: SparkSession, lake: lk.Lake, name: str, version: int, stage: str | None,
              prior_versions: DataFrame | None = None) -> None:
    """Give a registered version a stage, or take it away with ``None``."""
    row = all_versions(spark, lake, prior_versions).where((F.col("name") == name) & (F.col("version") == version)).first()
    if row is None:
        raise LookupError(f"No version {version} of {name!r} is registered")
    lk.append(spark.createDataFrame([(name, version, stage, row["run_id"], row["source"], _now())], VERSIONS_SCHEMA),
              lake.registry)


def _new_run_id(runs: DataFrame) -> str:
    while True:
        run_id = uuid.uuid4().hex
        if runs.where(F.col("run_id") == run_id).limit(1).count() == 0:
            return run_id


def _log_run(spark, lake, run_id, run_name, status, started, params, features, rmse=None, mae=None,
             experiment=DEFAULT_EXPERIMENT):
    row = (run_id, experiment, run_name, status, started, _now(), rmse, mae,
           (params["max_depth"], params["max_iter"], float(params["step_size"]), params["seed"]), list(features))
    lk.append(spark.createDataFrame([row], RUNS_SCHEMA), lake.runs)


def time_cutoff(df: DataFrame, test_share: float = 0.2):
    """Least of the ceil(test_share * n) greatest distinct dates."""
    dates = df.select("date").distinct()
    n = dates.count()
    k = max(1, math.ceil(test_share * n))
    return dates.orderBy(F.col("date").desc()).limit(k).agg(F.min("date")).first()[0]


def fit_and_log(spark: SparkSession, lake: lk.Lake, train: DataFrame, test: DataFrame, params: dict, features: list[str],
                run_name: str, prior_runs: DataFrame | None = None) -> dict:
    """Fit and save a model, score ``test`` with it as saved, and log the run.
    A failing fit is logged as a FAILED run and re-raised."""
    run_id, started = _new_run_id(_all_runs(spark, lake, prior_runs)), _now()
    path = f"{lake.models}/{run_id}"
    try:
        mdl.fit_gbt(train, features, params).write().overwrite().save(path)
    except Exception:
        _log_run(spark, lake, run_id, run_name, FAILED, started, params, features)
        raise
    saved = PipelineModel.load(path)
    m = mdl.error_metrics(mdl.predict(saved, test)).first()
    _log_run(spark, lake, run_id, run_name, FINISHED, started, params, features, m["rmse"], m["mae"])
    return {"run_id": run_id, "path": path, "model": saved, "rmse": m["rmse"], "mae": m["mae"]}


def train_and_register(spark: SparkSession, gold: DataFrame, lake: lk.Lake, *, name: str = MODEL_NAME,
                       prior_runs: DataFrame | None = None, prior_versions: DataFrame | None = None,
                       params: dict | None = None, split: str = "hash", keys=SERIES_KEYS,
                       run_name: str = "gbt-regression", baseline: bool = False) -> dict:
    """Fit, evaluate (with the model as saved), log and register one model.

    ``split`` is ``'hash'`` (stable md5 80/20 on the series key and date) or
    ``'time'`` (the last 20% of distinct dates are held out).  A failing fit
    is logged as a FAILED run and re-raised.
    """
    params = params or mdl.gbt_params()
    features = mdl.present_features(gold)
    cutoff = None
    if split == "time":
        cutoff = time_cutoff(gold)
        flagged = gold.withColumn("is_train", F.col("date") < F.lit(cutoff))
    else:
        flagged = mdl.with_split(gold, keys)
    train, test = flagged.where(F.col("is_train")), flagged.where(~F.col("is_train"))

    if cutoff is not None:
        run_name = f"{run_name}-before-{cutoff}"
    fitted = fit_and_log(spark, lake, train, test, params, features, run_name, prior_runs)
    counts = flagged.agg(F.count(F.when(F.col("is_train"), 1)).alias("tr"),
                         F.count(F.when(~F.col("is_train"), 1)).alias("te")).first()
    out = {**fitted, "model_name": name, "train_rows": counts["tr"], "test_rows": counts["te"], "cutoff_date": cutoff}
    if baseline:
        mean_label = train.agg(F.avg("sales")).first()[0]
        b = mdl.constant_metrics(test, mean_label).first()
        out.update(baseline_rmse=b["rmse"], baseline_mae=b["mae"])
    versions = all_versions(spark, lake, prior_versions)
    latest = registry.greatest_version(versions, name).first()[0]
    out["version"] = (latest or 0) + 1
    lk.append(spark.createDataFrame([(name, out["version"], None, out["run_id"], out["path"], _now())], VERSIONS_SCHEMA),
              lake.registry)
    return out


def loadable_serving_model(versions: DataFrame, runs: DataFrame, name: str = MODEL_NAME,
                           stage: str = MODEL_STAGE, path: str | None = None, lake: lk.Lake | None = None):
    """The model ``resolve_serving_model`` picks, or none if there is none or
    its files aren't here.  An explicit ``path`` must load, and so must files that
    are here: a damaged model raises instead of being replaced silently."""
    if path is not None:
        return PipelineModel.load(path)
    spark = versions.sparkSession
    try:
        chosen = registry.resolve_serving_model(versions, runs, name, stage).first()
    except LookupError as error:
        log.warning("%s", error)
        return None
    source = f"{lake.models}/{chosen['run_id']}" if lake and chosen["resolved_by"] == "run" else chosen["source"]
    if source.startswith("runs:") or not lk.exists(spark, source):
        log.warning("the files of version %s of %s aren't at %s", chosen["version"], name, source)
        return None
    return PipelineModel.load(source)


def score_snapshot(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """Sum of item predictions per (date, store)."""
    return mdl.predict(model, snapshot).groupBy("date", "store_id").agg(
        F.sum("prediction").alias("forecast_sales"))


def write_forecast(spark: SparkSession, forecast: DataFrame, lake: lk.Lake) -> DataFrame:
    """Replace the forecast partitions of the dates in ``forecast`` (other
    dates stay) and return the rows written.  The row count is observed
    while writing, not by a second pass."""
    from pyspark.sql import Observation

    obs = Observation("forecast_rows")
    written_dates = forecast.select("date").distinct()
    lk.overwrite_partitions(forecast.observe(obs, F.count(F.lit(1)).alias("rows")), lake.forecasts, ["date"])
    n = obs.get.get("rows", 0)
    log.info("wrote %d forecast rows under %s", n, lake.forecasts)
    if n == 0:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    back = spark.read.parquet(lake.forecasts).withColumn("date", F.col("date").cast("date"))
    return back.join(written_dates, "date", "left_semi").select("date", "store_id", "forecast_sales")


def _written(spark: SparkSession, gold: DataFrame, lake: lk.Lake) -> DataFrame:
    """``gold`` as a table: fitting, evaluation and scoring read it many times."""
    lk.overwrite(gold, lake.gold)
    return lk.read_layer(spark, lake.gold)


def _train_from_folder(spark, folder, lake, gold, params=None):
    return train_and_register(spark, gold, lake, prior_runs=tables.model_runs(spark, folder),
                              prior_versions=tables.model_versions(spark, folder), params=params)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.training_set(gold_of(spark, folder))


def train_gbt_model(spark: SparkSession, folder: str) -> DataFrame:
    """The training job over gold rebuilt from the landed tables in ``folder``."""
    lake = lk.new_lake(spark)
    r = _train_from_folder(spark, folder, lake, _written(spark, gold_of(spark, folder), lake))
    return spark.createDataFrame(
        [(r["run_id"], r["model_name"], r["version"], r["train_rows"], r["test_rows"], r["rmse"], r["mae"])],
        "run_id string, model_name string, version int, train_rows bigint, test_rows bigint, rmse double, mae double")


def _serving_model(spark, folder, lake, gold, params=None):
    model = loadable_serving_model(tables.model_versions(spark, folder), tables.model_runs(spark, folder))
    return model if model is not None else _train_from_folder(spark, folder, lake, gold, params)["model"]


def score_latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Score every series on the table-wide latest gold week and write the
    store totals into that date's forecast partition."""
    lake = lk.new_lake(spark)
    gold = _written(spark, gold_of(spark, folder), lake)
    if gold.isEmpty():
        return spark.createDataFrame([], FORECAST_SCHEMA)
    model = _serving_model(spark, folder, lake, gold)
    return write_forecast(spark, score_snapshot(model, feat.latest_snapshot(gold)), lake)


def score_per_series_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Score every series on its own latest week; one row per store and date."""
    lake = lk.new_lake(spark)
    gold = _written(spark, gold_of(spark, folder), lake)
    if gold.isEmpty():
        return spark.createDataFrame([], FORECAST_SCHEMA)
    model = _serving_model(spark, folder, lake, gold)
    return score_snapshot(model, feat.latest_snapshot(gold, per_key=SERIES_KEYS))


def daily_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """ETL, then training on the gold just written, then scoring with the
    model just trained.  An exception in a stage stops the later ones, so a
    failed run never touches the forecast partitions."""
    lake = lk.new_lake(spark)
    gold = run_etl(spark, tables.landing(spark, folder), tables.manifest(spark, folder), lake,
                   prior_log=tables.load_history(spark, folder))
    trained = _train_from_folder(spark, folder, lake, gold)
    return write_forecast(spark, score_snapshot(trained["model"], feat.latest_snapshot(gold)), lake)


def causal_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Honest evaluation: causal features, time split, mean baseline."""
    lake = lk.new_lake(spark)
    gold = _written(spark, causal_gold_of(spark, folder), lake)
    r = train_and_register(spark, gold, lake, name=f"{MODEL_NAME}_causal", split="time", baseline=True,
                           run_name="gbt-causal-time-split", prior_runs=tables.model_runs(spark, folder))
    log.info("causal run %s: test weeks from %s, rmse %.3f vs mean baseline %.3f",
             r["run_id"], r["cutoff_date"], r["rmse"], r["baseline_rmse"])
    return spark.createDataFrame(
        [(r["cutoff_date"], r["train_rows"], r["test_rows"], r["rmse"], r["mae"], r["baseline_rmse"], r["baseline_mae"])],
        "cutoff_date date, train_rows bigint, test_rows bigint, rmse double, mae double, "
        "baseline_rmse double, baseline_mae double")


def store_level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Store-grain model: train on store gold features, forecast every store
    on the latest week, and write that forecast partition."""
    lake = lk.new_lake(spark)
    gold = _written(spark, feat.build_gold(store_weeks_of(spark, folder), keys=("store_id",)), lake)
    r = train_and_register(spark, gold, lake, name=f"{MODEL_NAME}_store", keys=("store_id",),
                           run_name="gbt-store-level", prior_runs=tables.model_runs(spark, folder))
    snapshot = feat.latest_snapshot(gold)
    scored = mdl.predict(r["model"], snapshot).select("date", "store_id", F.col("prediction").alias("forecast_sales"))
    return write_forecast(spark, scored, lake)


def _ensure_checkpoint_dir(spark: SparkSession) -> bool:
    """Use the cluster's checkpoint folder; only when none is configured,
    fall back to a folder under the shared lake root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{lk.shared_root(spark).rstrip('/')}/_checkpoints")
    return True


def forecast_ahead(spark: SparkSession, silver: DataFrame, origins: DataFrame, calendar: DataFrame, model: PipelineModel,
                   weeks: int) -> DataFrame:
    """Predictions for 1 to ``weeks`` weeks after each date in ``origins``
    (column ``date``), for every series with a row on that date, from nothing later.

    Each prediction is fed back as the newest sales value.  A series carries only
    its last 8 values (a bounded array), so a step is a narrow map plus one model
    pass; the state is checkpointed between steps to keep the plan short.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    state = (silver.withColumn("hist", F.collect_list("sales").over(w.rowsBetween(-7, 0)))
             .join(origins.select("date").distinct(), "date", "left_semi")
             .select(*SERIES_KEYS, F.col("date").alias("last_date"), F.col("sales").alias("last_sales"), "hist",
                     *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in INDICATORS]))
    cal = calendar.select(F.col("week_date").alias("date"), F.col("holiday_flag").alias("_flag"))
    outputs = []
    for k in range(1, weeks + 1):
        step = state.withColumn("date", F.date_add("last_date", 7 * k)).withColumns({
            "sales_lag_1w": F.element_at("hist", -1),
            "sales_ma_4w": mean_of(last_values(F.col("hist"), 4)),
            "sales_ma_8w": mean_of(F.col("hist")),
        }).join(F.broadcast(cal), "date", "left").withColumn("promo", F.coalesce("_flag", F.lit(0))).drop("_flag")
        scored = mdl.predict(model, step)
        if k < weeks:
            scored = _ensure_checkpoint_dir(spark) and scored.checkpoint()
        outputs.append(scored.select(*SERIES_KEYS, "last_date", "last_sales", F.lit(k).alias("weeks_ahead"), "date", "prediction"))
        state = scored.select(*SERIES_KEYS, "last_date", "last_sales", *INDICATORS,
                              last_values(F.concat("hist", F.array("prediction")), 8).alias("hist"))
    return reduce(DataFrame.unionByName, outputs)


def weeks_of(horizon_days: int) -> int:
    return max(1, math.ceil(horizon_days / 7))


def recursive_forecast(spark: SparkSession, silver: DataFrame, calendar: DataFrame, model: PipelineModel,
                       horizon_days: int = 7) -> DataFrame:
    """Sums per store and target date of ``forecast_ahead`` from the latest
    silver date."""
    latest = silver.agg(F.max("date").alias("date"))
    ahead = forecast_ahead(spark, silver, latest, calendar, model, weeks_of(horizon_days))
    return ahead.groupBy("store_id", "date").agg(F.sum("prediction").alias("forecast_sales"))


def recursive_horizon_forecast(spark: SparkSession, folder: str, horizon_days: int = 7) -> DataFrame:
    lake = lk.new_lake(spark)
    gold = _written(spark, causal_gold_of(spark, folder), lake)
    r = train_and_register(spark, gold, lake, name=f"{MODEL_NAME}_causal", split="time",
                           run_name="gbt-causal-time-split", prior_runs=tables.model_runs(spark, folder))
    return recursive_forecast(spark, silver_of(spark, folder), tables.holiday_weeks(spark, folder), r["model"],
                              horizon_days)


def score_staged(spark: SparkSession, gold: DataFrame, lake: lk.Lake, prior_versions: DataFrame | None = None,
                 prior_runs: DataFrame | None = None, name: str = MODEL_NAME, stage: str = MODEL_STAGE) -> DataFrame:
    """Score the latest week of ``gold`` with the saved model that has the
    ``stage``, and write that date's forecast; nothing is fitted."""
    versions = all_versions(spark, lake, prior_versions)
    chosen = registry.resolve_serving_model(versions, _all_runs(spark, lake, prior_runs), name, stage).first()
    model = PipelineModel.load(chosen["source"])
    return write_forecast(spark, score_snapshot(model, feat.latest_snapshot(gold)), lake).withColumn(
        "model_version", F.lit(chosen["version"]).cast("int"))


def train_promote_score(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Train a model, give its version the serving stage, and score the latest
    week with the model found by name and stage.  If training fails, neither a
    stage nor a forecast changes."""
    lake = lk.new_lake(spark)
    gold = _written(spark, gold_of(spark, folder), lake)
    if gold.isEmpty():
        return spark.createDataFrame([], FORECAST_SCHEMA + ", model_version int")
    versions = tables.model_versions(spark, folder)
    trained = _train_from_folder(spark, folder, lake, gold, params)
    set_stage(spark, lake, MODEL_NAME, trained["version"], MODEL_STAGE, versions)
    return score_staged(spark, gold, lake, versions, tables.model_runs(spark, folder))


def backfill_forecasts(spark: SparkSession, gold: DataFrame, model: PipelineModel, lake: lk.Lake, forecast: DataFrame) -> DataFrame:
    """Forecast all dates of ``gold`` without a row in ``forecast`` (column
    ``date``) in one pass.  Partitions of other dates stay as they are."""
    missing = gold.join(forecast.select("date").distinct(), "date", "left_anti")
    return write_forecast(spark, score_snapshot(model, missing), lake)


def backfill_missing_forecasts(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Catch up after missed scoring runs: forecasts for every week of sales that
    has none, written and returned."""
    lake = lk.new_lake(spark)
    gold = _written(spark, gold_of(spark, folder), lake)
    if gold.isEmpty():
        return spark.createDataFrame([], FORECAST_SCHEMA)
    model = _serving_model(spark, folder, lake, gold, params)
    known = tables.forecast_history(spark, folder).select(F.col("forecast_date").alias("date"))
    return backfill_forecasts(spark, gold, model, lake, known)


def forecast_folder_reader(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """The latest forecast as its folder has it, after the week before was
    scored again later: the greatest date counts, not the last write."""
    lake = lk.new_lake(spark)
    gold = _written(spark, gold_of(spark, folder), lake)
    if not gold.isEmpty():
        model = _serving_model(spark, folder, lake, gold, params)
        latest = gold.agg(F.max("date")).first()[0]
        for weeks in (gold, gold.where(F.col("date") < F.lit(latest))):
            write_forecast(spark, score_snapshot(model, feat.latest_snapshot(weeks)), lake)
    return lk.read_latest_forecast_folder(spark, lake.forecasts)


TUNED_SCHEMA = ("max_depth int, fit_rows bigint, validation_rows bigint, rmse double, mae double, chosen boolean, "
                "test_rmse double, test_mae double")


def tune_depth(spark: SparkSession, gold: DataFrame, lake: lk.Lake, depths=(2, 4, 6), params: dict | None = None,
               prior_runs: DataFrame | None = None) -> DataFrame:
    """Errors of each tree depth on the last fifth of the training weeks, and
    those of the best one, fitted again on all of them, on the test weeks.

    The test weeks, the last fifth of all, take no part in the choice."""
    if gold.isEmpty():
        return spark.createDataFrame([], TUNED_SCHEMA)
    params, features, date = params or mdl.gbt_params(), mdl.present_features(gold), F.col("date")
    first_test = time_cutoff(gold)
    train, test = gold.where(date < F.lit(first_test)), gold.where(date >= F.lit(first_test))
    first_check = time_cutoff(train)
    fitting, check = train.where(date < F.lit(first_check)), train.where(date >= F.lit(first_check))
    n_fitting, n_check = fitting.count(), check.count()

    def fit(rows: DataFrame, held_out: DataFrame, depth: int, name: str) -> dict:
        return fit_and_log(spark, lake, rows, held_out, {**params, "max_depth": depth}, features, f"gbt-{name}-depth-{depth}", prior_runs)

    tried = {depth: fit(fitting, check, depth, "validation") for depth in depths}
    best = min(depths, key=lambda depth: (tried[depth]["mae"], depth))
    final = fit(train, test, best, "chosen")
    return spark.createDataFrame([(
        depth, n_fitting, n_check, r["rmse"], r["mae"], depth == best,
        *((final["rmse"], final["mae"]) if depth == best else (None, None))) for depth, r in tried.items()], TUNED_SCHEMA)


def tune_gbt_model(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """``tune_depth`` on features from earlier weeks only."""
    lake = lk.new_lake(spark)
    return tune_depth(spark, _written(spark, causal_gold_of(spark, folder), lake), lake, params=params,
                      prior_runs=tables.model_runs(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input has moved in the week to be scored."""
    return feature_drift(_written(spark, gold_of(spark, folder), lk.new_lake(spark)))


def horizon_errors(ahead: DataFrame, silver: DataFrame, weeks: int) -> DataFrame:
    """Errors of the forecasts of ``forecast_ahead`` whose week has sales, by
    weeks ahead, beside those of repeating the last known sales."""
    actual = silver.select(*SERIES_KEYS, "date", "sales")
    error, naive = F.col("prediction") - F.col("sales"), F.col("last_sales") - F.col("sales")
    found = ahead.join(actual, [*SERIES_KEYS, "date"]).groupBy("weeks_ahead").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"), F.avg(F.abs(naive)).alias("naive_mae"))
    steps = silver.sparkSession.range(1, weeks + 1).select(F.col("id").cast("int").alias("weeks_ahead"))
    return steps.join(found, "weeks_ahead", "left").select(
        "weeks_ahead", F.coalesce("n", F.lit(0)).alias("n_forecasts"), "rmse", "mae", "naive_rmse", "naive_mae")


def horizon_backtest(spark: SparkSession, folder: str, horizon_days: int = 28, params: dict | None = None) -> DataFrame:
    """How accuracy falls with the weeks ahead: forecasts from every test date
    of a model that knows only the dates before them."""
    lake, silver, weeks = lk.new_lake(spark), silver_of(spark, folder), weeks_of(horizon_days)
    gold = _written(spark, causal_gold_of(spark, folder), lake)
    if gold.select("date").distinct().limit(2).count() < 2:
        nothing = silver.where(F.lit(False)).select(*SERIES_KEYS, "date", F.col("sales").alias("last_sales"),
                                                    F.col("sales").alias("prediction"), F.lit(1).alias("weeks_ahead"))
        return horizon_errors(nothing, silver, weeks)
    r = train_and_register(spark, gold, lake, name=f"{MODEL_NAME}_causal", split="time", params=params,
                           run_name="gbt-horizon-backtest", prior_runs=tables.model_runs(spark, folder))
    origins = gold.where(F.col("date") >= F.lit(r["cutoff_date"]))
    return horizon_errors(forecast_ahead(spark, silver, origins, tables.holiday_weeks(spark, folder), r["model"], weeks),
                          silver, weeks)


def feature_importance(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """How much the trained model's error grows when one input is shuffled."""
    lake = lk.new_lake(spark)
    gold = _written(spark, gold_of(spark, folder), lake)
    if gold.isEmpty():
        return spark.createDataFrame([(c, 0, None, None, None) for c in mdl.present_features(gold)], IMPORTANCE_SCHEMA)
    trained = _train_from_folder(spark, folder, lake, gold, params)
    return shuffled_errors(trained["model"], mdl.with_split(gold).where(~F.col("is_train")))
