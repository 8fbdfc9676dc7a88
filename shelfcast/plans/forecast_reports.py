"""Reports over the written forecasts, alone and against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, forecasts, ingest, registry
from shelfcast.operators.features import build_gold
from shelfcast.operators.replay import replayed_inputs
from shelfcast.plans.layers import silver_of, store_weeks_of
from shelfcast.settings import MODEL_NAME
from shelfcast.sources import tables


def _history(spark, folder):
    return tables.forecast_history(spark, folder)


def read_latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.latest_forecast(_history(spark, folder))


def store_forecast_totals(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.store_forecast_totals(_history(spark, folder))


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_summary(forecasts.latest_forecast(_history(spark, folder)))


def forecast_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_histogram(forecasts.latest_forecast(_history(spark, folder)))


def forecast_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_by_store(forecasts.latest_forecast(_history(spark, folder)))


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_vs_actual(forecasts.store_forecast_totals(_history(spark, folder)),
                                        store_weeks_of(spark, folder))


def forecast_accuracy_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_accuracy_by_date(forecast_vs_actual(spark, folder))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_revisions(_history(spark, folder))


def forecast_missing_stores(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_missing_stores(forecasts.latest_forecast(_history(spark, folder)),
                                             silver_of(spark, folder))


def layer_versions_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and date span of each layer, computed from the tables: bronze is
    the landed rows of committed loads, silver and gold are rebuilt from it,
    forecasts are the current rows of every date.

    The bronze row also counts the committed file versions, and those of them
    that have no rows."""
    landing = tables.landing(spark, folder)
    committed = ingest.committed_versions(tables.load_history(spark, folder))
    bronze = landing.join(committed, cleaning.VERSION_KEYS, "left_semi")
    silver = cleaning.build_silver(bronze, tables.manifest(spark, folder), versions=committed)
    current = forecasts.current_forecast_rows(_history(spark, folder))
    version = registry.greatest_version(tables.model_versions(spark, folder), MODEL_NAME)
    n_rows, nothing = F.count(F.lit(1)).alias("n_rows"), F.lit(None).cast("long")

    def span(df: DataFrame, name: str, date: str) -> DataFrame:
        return df.agg(F.lit(name).alias("layer"), n_rows, F.min(date).alias("min_date"), F.max(date).alias("max_date"),
                      nothing.alias("committed_versions"), nothing.alias("empty_versions"))

    per_version = committed.join(bronze.groupBy(*cleaning.VERSION_KEYS).agg(n_rows), cleaning.VERSION_KEYS, "left")
    day = F.lit(None).cast("date")
    bronze_row = per_version.agg(
        F.lit("bronze").alias("layer"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), day.alias("min_date"),
        day.alias("max_date"), F.count("*").alias("committed_versions"), F.count_if(F.col("n_rows").isNull()).alias("empty_versions"))
    layers = (bronze_row.unionByName(span(silver, "silver", "date")).unionByName(span(build_gold(silver), "gold", "date"))
              .unionByName(span(current, "forecast", "forecast_date")))
    return layers.select("layer", "n_rows", "min_date", "max_date", version.select("version").scalar().alias("model_version"),
                         "committed_versions", "empty_versions")


def layer_status(spark: SparkSession, folder: str) -> DataFrame:
    """``layer_versions_status`` without the counts of file versions."""
    return layer_versions_status(spark, folder).drop("committed_versions", "empty_versions")


def forecast_accuracy_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Which stores the written forecasts miss most, over every forecast date."""
    return forecasts.forecast_accuracy_by_store(forecast_vs_actual(spark, folder))


def series_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.series_forecast_accuracy(tables.read_table(spark, folder, "item_forecasts"),
                                              silver_of(spark, folder))


def store_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """A likely range around each store's latest forecast, from its earlier errors."""
    return forecasts.store_forecast_ranges(forecast_vs_actual(spark, folder))


def replay_forecast_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The model inputs of every written forecast as they stood at the time,
    beside the prediction and what the sales are known to be now."""
    return replayed_inputs(tables.landing(spark, folder), tables.manifest(spark, folder),
                           tables.read_table(spark, folder, "item_forecasts"), silver_of(spark, folder))
