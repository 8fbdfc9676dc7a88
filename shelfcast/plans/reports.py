"""Sales reports over silver and the store-week panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import analytics
from shelfcast.plans.layers import silver_of, store_weeks_of
from shelfcast.sources import tables


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dataset_summary(silver_of(spark, folder))


def approx_dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_dataset_summary(silver_of(spark, folder))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.date_coverage(silver_of(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_trend(silver_of(spark, folder))


def holiday_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.holiday_stats(silver_of(spark, folder))


def holiday_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.holiday_uplift(silver_of(spark, folder))


def holiday_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.holiday_month_counts(silver_of(spark, folder))


def indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.indicator_correlation(silver_of(spark, folder))


def indicator_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.indicator_stats(silver_of(spark, folder))


def sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_histogram(silver_of(spark, folder))


def indicator_sales_grid(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.indicator_sales_grid(silver_of(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_stores(silver_of(spark, folder))


def monthly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_store_sales(silver_of(spark, folder))


def store_holiday_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_holiday_uplift(store_weeks_of(spark, folder))


def store_indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_indicator_correlation(store_weeks_of(spark, folder))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_sales_quantiles(silver_of(spark, folder))


def holiday_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.holiday_week_sales(silver_of(spark, folder), tables.holiday_weeks(spark, folder))


def holiday_flag_check(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.holiday_flag_check(silver_of(spark, folder), tables.holiday_weeks(spark, folder))


def missing_weeks_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.missing_weeks_report(silver_of(spark, folder))
