"""Command-line entry points for scheduled runs.

    spark-submit shelfcast/__main__.py etl   --input <tables folder> --lake <shared folder>
    spark-submit shelfcast/__main__.py train --input <tables folder> --lake <shared folder>
    spark-submit shelfcast/__main__.py promote --version <number> --input <tables folder> --lake <shared folder>
    spark-submit shelfcast/__main__.py score --input <tables folder> --lake <shared folder>
    spark-submit shelfcast/__main__.py daily --input <tables folder> --lake <shared folder>

Unlike the ``(spark, folder)`` functions, these always use the same lake, so
a daily rerun appends only new file versions, keeps the run and model
records, and replaces only the forecast partition it scores.  ``daily`` runs
ETL, training and scoring in order and stops at the first failure.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans import etl, modeling
from shelfcast.sources import lake as lk
from shelfcast.sources.sizing import size_session
from shelfcast.sources import tables

log = logging.getLogger("shelfcast")


def _etl(spark, args, lake):
    gold = etl.run_etl(spark, tables.landing(spark, args.input), tables.manifest(spark, args.input), lake,
                       prior_log=tables.load_history(spark, args.input))
    log.info("gold rows: %d", gold.count())
    return gold


def _train(spark, args, lake):
    gold = lk.read_layer(spark, lake.gold)
    r = modeling.train_and_register(spark, gold, lake, prior_runs=tables.model_runs(spark, args.input),
                                    prior_versions=tables.model_versions(spark, args.input))
    log.info("run %s version %d rmse %.3f mae %.3f", r["run_id"], r["version"], r["rmse"], r["mae"])
    return r


def _score(spark, args, lake, model=None):
    gold = lk.read_layer(spark, lake.gold)
    if model is None:
        if args.model_path:
            model = PipelineModel.load(args.model_path)
        else:
            versions = modeling.all_versions(spark, lake, tables.model_versions(spark, args.input))
            model = modeling.loadable_serving_model(versions, tables.model_runs(spark, args.input), args.model_name, args.stage)
            if model is None and (newest := versions.where((F.col("name") == args.model_name) & F.col("source").startswith(lake.models))
                                  .orderBy(F.desc("version")).first()):
                model = PipelineModel.load(newest["source"])
        if model is None:
            raise LookupError("no loadable model: train first or pass --model-path")
    written = modeling.write_forecast(spark, modeling.score_snapshot(model, features.latest_snapshot(gold)), lake)
    log.info("forecast rows written: %d", written.count())


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="shelfcast")
    ap.add_argument("command", choices=["etl", "train", "promote", "score", "daily"])
    ap.add_argument("--input", required=True, help="folder with the landed tables")
    ap.add_argument("--lake", required=True, help="shared folder holding bronze, silver, gold, models, forecasts")
    ap.add_argument("--model-name", default="demand_gbt")
    ap.add_argument("--stage", default="Production")
    ap.add_argument("--model-path", default=None)
    ap.add_argument("--version", type=int, help="model version that promote gives the stage")
    args = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"shelfcast-{args.command}").getOrCreate()
    sized = size_session(spark, [tables.table_path(args.input, "sales_landing")])
    log.info("shuffle partitions: %s", sized["spark.sql.shuffle.partitions"])
    lake = lk.Lake(args.lake)
    if args.command == "etl":
        _etl(spark, args, lake)
    elif args.command == "train":
        _train(spark, args, lake)
    elif args.command == "promote":
        modeling.set_stage(spark, lake, args.model_name, args.version, args.stage, tables.model_versions(spark, args.input))
    elif args.command == "score":
        _score(spark, args, lake)
    else:
        _etl(spark, args, lake)
        trained = _train(spark, args, lake)
        _score(spark, args, lake, trained["model"])


if __name__ == "__main__":
    main()
