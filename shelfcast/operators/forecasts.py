"""Written forecasts: current rows per date, the latest forecast and the
reports over it, and comparison with actual sales.

A forecast date's folder is replaced on each write, so its current rows are
those of its last write.  Per-date maxima are one row per date, joined back
to the rows after a size check; no window holds a whole date in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.analytics import histogram


def current_forecast_rows(history: DataFrame) -> DataFrame:
    last_write = history.groupBy("forecast_date").agg(F.max("written_at").alias("written_at"))
    return history.join(last_write, ["forecast_date", "written_at"], "left_semi")


def latest_forecast(history: DataFrame) -> DataFrame:
    """Current rows of the greatest forecast date (every part file)."""
    cur = current_forecast_rows(history)
    latest = history.select(F.max("forecast_date")).scalar()
    return cur.where(F.col("forecast_date") == latest).select(
        "forecast_date", "store_id", "forecast_sales", "file_path")


def store_forecast_totals(history: DataFrame) -> DataFrame:
    return current_forecast_rows(history).groupBy("forecast_date", "store_id").agg(
        F.sum("forecast_sales").alias("forecast_sales"), F.count(F.lit(1)).alias("n_rows"))


def forecast_summary(latest: DataFrame) -> DataFrame:
    return latest.agg(
        F.max("forecast_date").alias("forecast_date"), F.count(F.lit(1)).alias("n_rows"),
        F.avg("forecast_sales").alias("mean_forecast"), F.max("forecast_sales").alias("max_forecast"),
        F.sum("forecast_sales").alias("total_forecast"))


def forecast_histogram(latest: DataFrame) -> DataFrame:
    """Latest forecasts in Sturges-rule equal-width bins."""
    return histogram(latest, "forecast_sales", bins=None)


def forecast_by_store(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("forecast_date", "store_id").agg(F.sum("forecast_sales").alias("forecast_sales"))
            .orderBy("store_id"))


def forecast_vs_actual(totals: DataFrame, store_weeks: DataFrame) -> DataFrame:
    actual = store_weeks.select("store_id", F.col("date").alias("forecast_date"), F.col("sales").alias("actual_sales"))
    j = totals.select("forecast_date", "store_id", "forecast_sales").join(actual, ["forecast_date", "store_id"], "left")
    err = F.col("forecast_sales") - F.col("actual_sales")
    return j.select("forecast_date", "store_id", "forecast_sales", "actual_sales", err.alias("error"),
                    F.try_divide(F.abs(err) * 100.0, F.abs(F.col("actual_sales"))).alias("abs_pct_error"))


def forecast_accuracy_by_date(vs_actual: DataFrame) -> DataFrame:
    e = F.col("error")
    return vs_actual.where(F.col("actual_sales").isNotNull()).groupBy("forecast_date").agg(
        F.count(F.lit(1)).alias("n_stores"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"))


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Per rewritten forecast date and store: writes holding the store, its
    first and last summed forecast, and the change."""
    per_write = history.groupBy("forecast_date", "written_at", "store_id").agg(F.sum("forecast_sales").alias("s"))
    writes = history.groupBy("forecast_date").agg(F.count_distinct("written_at").alias("w"))
    rewritten = writes.where(F.col("w") >= 2).select("forecast_date")
    per_store = per_write.join(rewritten, "forecast_date", "left_semi").groupBy("forecast_date", "store_id").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.min_by("s", "written_at").alias("first_forecast"),
        F.max_by("s", "written_at").alias("last_forecast"))
    return per_store.withColumn("change", F.col("last_forecast") - F.col("first_forecast"))


def forecast_missing_stores(latest: DataFrame, silver: DataFrame) -> DataFrame:
    """Stores in the latest forecast without sales that week, and stores
    with sales that week but no forecast."""
    d = latest.select(F.max("forecast_date")).scalar()
    f = latest.select("store_id").distinct().withColumn("in_forecast", F.lit(True))
    a = silver.where(F.col("date") == d).select("store_id").distinct().withColumn("in_actuals", F.lit(True))
    j = f.join(a, "store_id", "full_outer").select(
        "store_id", F.coalesce("in_forecast", F.lit(False)).alias("in_forecast"),
        F.coalesce("in_actuals", F.lit(False)).alias("in_actuals"))
    return j.where(F.col("in_forecast") != F.col("in_actuals")).select(
        d.alias("forecast_date"),
        "store_id", "in_forecast", "in_actuals")


def forecast_accuracy_by_store(vs_actual: DataFrame) -> DataFrame:
    """Per store over all forecast dates with actuals: dates, RMSE, MAE, bias
    and mean absolute percentage error (over non-zero actuals)."""
    e = F.col("error")
    return vs_actual.where(F.col("actual_sales").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_dates"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"), F.avg("abs_pct_error").alias("mape"))


def series_forecast_accuracy(predictions: DataFrame, silver: DataFrame) -> DataFrame:
    """Per store and item: weeks with both a prediction and actual sales, and
    the errors over them.  Of a forecast date only the last write counts."""
    last = predictions.groupBy("forecast_date").agg(F.max("written_at").alias("written_at"))
    error = F.col("prediction") - F.col("sales")
    pairs = (predictions.join(last, ["forecast_date", "written_at"], "left_semi")
             .where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
             .select("store_id", "item_id", F.col("forecast_date").alias("date"), "prediction")
             .join(silver.select("store_id", "item_id", "date", "sales"), ["store_id", "item_id", "date"]))
    return pairs.groupBy("store_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(F.try_divide(F.abs(error) * 100.0, F.abs("sales"))).alias("mape"))


def store_forecast_ranges(vs_actual: DataFrame, percents: tuple[int, int] = (10, 90)) -> DataFrame:
    """The forecasts of the latest date with the range that the store's earlier
    errors suggest: the least error with at least so many percent of them at or
    below it, added to the forecast.  Both ends are null without earlier errors."""
    latest = vs_actual.select(F.max("forecast_date")).scalar()
    missed = F.col("actual_sales") - F.col("forecast_sales")
    store = Window.partitionBy("store_id")
    errors = (vs_actual.where(F.col("forecast_date") < latest).select("store_id", missed.alias("missed"))
              .where(F.col("missed").isNotNull() & ~F.isnan("missed"))
              .withColumns({"place": F.row_number().over(store.orderBy("missed")), "n": F.count("*").over(store)}))
    low, high = (F.min(F.when(100 * F.col("place") >= p * F.col("n"), F.col("missed"))) for p in percents)
    past = errors.groupBy("store_id").agg(low.alias("low"), high.alias("high"), F.count("*").alias("n_errors"))
    return (vs_actual.where(F.col("forecast_date") == latest).join(past, "store_id", "left")
            .select(F.col("forecast_date").alias("date"), "store_id", "forecast_sales",
                    (F.col("forecast_sales") + F.col("low")).alias("lower_sales"),
                    (F.col("forecast_sales") + F.col("high")).alias("upper_sales"),
                    F.coalesce("n_errors", F.lit(0)).alias("n_errors")))
