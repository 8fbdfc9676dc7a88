"""Silver, gold and the feature snapshots, rebuilt from the landed tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, features
from shelfcast.sources import lake as lk
from shelfcast.sources import tables
from shelfcast.settings import SERIES_KEYS, SILVER_COLUMNS


def _state_of(spark: SparkSession, folder: str) -> str:
    """Name of what ``folder`` holds now: a hash of the path, size and time of
    each file of the tables that silver comes from.  No column is read for it."""
    found = []
    for name in ("sales_landing", "landing_files"):
        files = tables.read_table(spark, folder, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        found.append(str(tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())))
    return hashlib.sha256("".join(found).encode()).hexdigest()[:32]


def silver_of(spark: SparkSession, folder: str, lineage: bool = False) -> DataFrame:
    """Silver of the landed rows and manifest that ``folder`` holds now.

    It is written once for each state of these tables, under a name that follows
    from their files: reports read the columns they need from it, and any file
    that comes, goes or changes leads to another name, so none reads old rows."""
    path = f"{lk.shared_root(spark).rstrip('/')}/silver-{_state_of(spark, folder)}"
    if not lk.is_written(spark, path):
        lk.overwrite(cleaning.build_silver(tables.landing(spark, folder), tables.manifest(spark, folder), lineage=True), path)
    silver = lk.read_layer(spark, path)
    return silver if lineage else silver.select(*SILVER_COLUMNS)


def gold_of(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_gold(silver_of(spark, folder))


def causal_gold_of(spark: SparkSession, folder: str) -> DataFrame:
    """Gold with means over earlier rows only."""
    return features.causal_gold(silver_of(spark, folder))


def store_weeks_of(spark: SparkSession, folder: str) -> DataFrame:
    return features.store_weekly_totals(silver_of(spark, folder))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the silver table in full (from every landed row) and return
    it as written."""
    lake = lk.new_lake(spark)
    lk.overwrite(cleaning.build_silver(tables.landing(spark, folder), tables.manifest(spark, folder)), lake.silver)
    return lk.read_layer(spark, lake.silver)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the gold table in full from the silver table and return it
    as written."""
    lake = lk.new_lake(spark)
    lk.overwrite(features.build_gold(silver_of(spark, folder)), lake.gold)
    return lk.read_layer(spark, lake.gold)


def latest_week_features(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows on the table-wide latest date: the scoring snapshot."""
    silver = silver_of(spark, folder)
    return features.latest_snapshot(features.build_gold(silver), dates=silver)


def per_store_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' gold row on its own latest date."""
    return features.latest_snapshot(gold_of(spark, folder), per_key=SERIES_KEYS)


def causal_gold_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.causal_gold(silver_of(spark, folder))


def calendar_window_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_gold(silver_of(spark, folder))


def store_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return store_weeks_of(spark, folder)


def store_gold_features(spark: SparkSession, folder: str) -> DataFrame:
    """Gold at store grain: one series per store over weekly store totals."""
    return features.build_gold(store_weeks_of(spark, folder), keys=("store_id",))


def weekly_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sales 1, 4 and 8 rows earlier in each series (the documented 4- and
    8-week lags beside the 1-week lag), nulls zero-filled like gold."""
    lagged = features.lag_features(silver_of(spark, folder), offsets=(1, 4, 8))
    return features.zero_fill(lagged, cols=("sales_lag_1w", "sales_lag_4w", "sales_lag_8w")).select(
        "date", "store_id", "item_id", "sales", "sales_lag_1w", "sales_lag_4w", "sales_lag_8w")
