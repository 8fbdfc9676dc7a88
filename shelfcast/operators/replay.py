"""Features as they stood when a forecast was written.

A file version holds from its arrival until the next one of its file.  Each
series keeps its landed rows with these times in one array, at most one row per
week and version.  For a forecast, the array is cut down to what held when it was
written; no landed row is copied for each forecast date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import last_values, mean_of
from shelfcast.operators.cleaning import VERSION_KEYS, complete, header_ok, manifest_versions, to_canonical
from shelfcast.settings import FEATURE_ORDER, INDICATORS, SERIES_KEYS

_VALUES = ("sales", "promo", *INDICATORS)


def version_times(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Acceptable file versions with ``replaced_at``, when the next version of
    the file arrived; null for the newest."""
    known = manifest_versions(manifest)
    seen = landing.select(*VERSION_KEYS).unionByName(known.select(*VERSION_KEYS)).distinct()
    following = F.lead("source_mtime").over(Window.partitionBy("source_file").orderBy("source_mtime"))
    return (seen.withColumn("replaced_at", following).join(known, VERSION_KEYS).where(header_ok(F.col("header")))
            .select(*VERSION_KEYS, "replaced_at"))


def series_histories(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per series all usable landed rows, by date and then by precedence."""
    rows = to_canonical(landing.join(version_times(landing, manifest), VERSION_KEYS)).where(complete())
    # Of a version's rows for one week the last line counts; copies go here too.
    per_version = rows.groupBy(*SERIES_KEYS, "date", *VERSION_KEYS, "replaced_at").agg(
        F.max_by(F.struct(*_VALUES), "line_no").alias("values"))
    return per_version.groupBy(*SERIES_KEYS).agg(F.sort_array(F.collect_list(
        F.struct("date", *VERSION_KEYS[::-1], "replaced_at", "values"))).alias("history"))


def _known(row: Column) -> Column:
    return ((row["date"] <= F.col("forecast_date")) & (row["source_mtime"] <= F.col("scored_at"))
            & (row["replaced_at"].isNull() | (row["replaced_at"] > F.col("scored_at"))))


def features_at(histories: DataFrame, scored: DataFrame) -> DataFrame:
    """Gold rows on each ``forecast_date`` as they were at ``scored_at``."""
    dates = F.explode(F.array_distinct(F.transform("history", lambda row: row["date"])))
    # One row for each forecast date.  As a generated column, ``known`` is worked out once
    # for each row; conditions on a plain one would repeat it for every element.
    then = (histories.withColumn("forecast_date", dates).join(F.broadcast(scored), "forecast_date")
            .withColumn("known", F.explode(F.array(F.filter("history", _known)))))
    weekly = F.filter("known", lambda row, i: F.coalesce(F.get("known", i + 1)["date"] != row["date"], F.lit(True)))
    # A series may have had no row at all by then.
    last = F.try_element_at("weeks", F.lit(-1))
    rows = then.withColumn("weeks", last_values(weekly, 8)).where(last["date"] == F.col("forecast_date"))
    sales = F.transform("weeks", lambda row: row["values"]["sales"])
    rows = rows.withColumns({"sales": sales, "now": last["values"]})
    zero = F.lit(0.0)
    return rows.select(
        "forecast_date", *SERIES_KEYS, "scored_at", F.coalesce("now.promo", F.lit(0)).alias("promo"),
        F.coalesce(F.get("sales", F.size("sales") - 2), zero).alias("sales_lag_1w"),
        mean_of(last_values(F.col("sales"), 4)).alias("sales_ma_4w"), mean_of(F.col("sales")).alias("sales_ma_8w"),
        *(F.coalesce(f"now.{c}", zero).alias(c) for c in INDICATORS), F.col("now.sales").alias("sales_then"))


def replayed_inputs(landing: DataFrame, manifest: DataFrame, predictions: DataFrame, silver: DataFrame) -> DataFrame:
    """Features behind each forecast date's last written predictions, with the
    prediction (null if there is none) and the sales as known now."""
    scored = predictions.groupBy("forecast_date").agg(F.max("written_at").alias("scored_at"))
    then = features_at(series_histories(landing, manifest), scored)
    written = predictions.select("forecast_date", *SERIES_KEYS, F.col("written_at").alias("scored_at"), "prediction")
    now = silver.select(F.col("date").alias("forecast_date"), *SERIES_KEYS, F.col("sales").alias("sales_now"))
    keys = ["forecast_date", *SERIES_KEYS]
    return (then.join(written.dropDuplicates([*keys, "scored_at"]), [*keys, "scored_at"], "left").join(now, keys, "left")
            .select(*keys, "scored_at", "prediction", *FEATURE_ORDER, "sales_then", "sales_now"))
