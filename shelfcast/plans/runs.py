"""Reports over training-run records and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import registry
from shelfcast.sources import tables


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return registry.latest_run(tables.model_runs(spark, folder))


def list_runs(spark: SparkSession, folder: str) -> DataFrame:
    return registry.list_runs(tables.model_runs(spark, folder))


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return registry.model_metrics(tables.model_runs(spark, folder))


def run_metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    return registry.run_metric_trend(tables.model_runs(spark, folder))


def model_version_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return registry.model_version_lineage(tables.model_versions(spark, folder), tables.model_runs(spark, folder))


def runs_by_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    return registry.runs_by_feature_set(tables.model_runs(spark, folder))


def runs_by_params(spark: SparkSession, folder: str) -> DataFrame:
    return registry.runs_by_params(tables.model_runs(spark, folder))


def resolve_serving_model(spark: SparkSession, folder: str) -> DataFrame:
    return registry.resolve_serving_model(tables.model_versions(spark, folder), tables.model_runs(spark, folder))
