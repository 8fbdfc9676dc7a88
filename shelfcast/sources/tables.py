"""Input tables kept as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.settings import LANDING_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; columns are pruned and filters pushed
    down by the optimizer, so callers select only what they use."""
    return spark.read.parquet(table_path(folder, name))


def landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales rows: one row per CSV line, with file path and mtime."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(folder, "sales_landing"))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed file versions with header, declared row count and source system."""
    return read_table(spark, folder, "landing_files")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_history")


def forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_history")


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")


def holiday_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday_weeks")
