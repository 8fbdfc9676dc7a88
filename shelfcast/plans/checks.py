"""Checks on the landed files and rows, and the reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, quality
from shelfcast.plans.layers import silver_of
from shelfcast.sources import lake as lk
from shelfcast.sources import tables


def parse_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_sales_dates(tables.landing(spark, folder))


def validate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed file version and write the result beside the
    manifest (the lake's file-check table)."""
    lake = lk.new_lake(spark)
    result = quality.validate_landing_files(tables.landing(spark, folder), tables.manifest(spark, folder))
    lk.overwrite(result, lake.file_checks)
    return lk.read_layer(spark, lake.file_checks)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows silver cleaning rejects to the quarantine table."""
    lake = lk.new_lake(spark)
    rejected = quality.quarantine_rejected_rows(tables.landing(spark, folder), tables.manifest(spark, folder))
    lk.overwrite(rejected, lake.quarantined_rows)
    return lk.read_layer(spark, lake.quarantined_rows)


def duplicate_week_keys(spark: SparkSession, folder: str) -> DataFrame:
    valid = cleaning.valid_current_rows(tables.landing(spark, folder), tables.manifest(spark, folder))
    return quality.duplicate_week_keys(valid)


def file_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_version_changes(tables.landing(spark, folder))


def pending_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pending_file_loads(tables.manifest(spark, folder), tables.load_history(spark, folder))


def indicator_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.indicator_null_rates(tables.landing(spark, folder), tables.manifest(spark, folder))


def implausible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales far outside their own series, to look at before they train a model."""
    return quality.implausible_sales(silver_of(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_report(silver_of(spark, folder, lineage=True))
