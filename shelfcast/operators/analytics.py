"""Sales reports over silver and the store-week panel.

Every report is a single aggregate plan: partial aggregation runs map-side,
so only per-group buffers cross the network and a hot store or date cannot
overload one task.  Nothing is collected except one-row bounds, which travel
as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.labels import holiday_label
from shelfcast.functions.stats import (
    bin_lower,
    bin_upper,
    equal_width_bin,
    pearson,
    sturges_bins,
)
from shelfcast.settings import ANALYSED_INDICATORS


def _rows_from_struct_array(agg_row: DataFrame, structs) -> DataFrame:
    """Turn one wide aggregate row into one row per struct."""
    return agg_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def dataset_summary(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_distinct("store_id", "item_id").alias("n_series"),
        F.avg("sales").alias("mean_sales"),
    )


def approx_dataset_summary(silver: DataFrame) -> DataFrame:
    """Rows and mean exactly, distinct stores and series by theta sketches, in
    one pass.  A sketch of 2**14 entries is exact up to that many values and
    within about 1% beyond."""
    def distinct(*keys: str):
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*keys), 14)).cast("long")

    return silver.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(distinct("store_id"), F.lit(0)).alias("n_stores"),
        F.coalesce(distinct("store_id", "item_id"), F.lit(0)).alias("n_series"),
        F.avg("sales").alias("mean_sales"),
    )


def date_coverage(silver: DataFrame) -> DataFrame:
    return silver.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")).select(
        "first_date", "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("days_between"),
    )


def sales_trend(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("date")
            .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("n_rows"))
            .orderBy("date"))


def holiday_stats(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("promo").isNotNull()).groupBy("promo")
            .agg(F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("n"),
                 F.stddev_samp("sales").alias("sd_sales"))
            .select("promo", holiday_label(F.col("promo")).alias("label"), "mean_sales", "n", "sd_sales"))


def _uplift_columns(h, r):
    diff = h - r
    return [h.alias("holiday_mean"), r.alias("regular_mean"), diff.alias("difference"),
            F.try_divide(diff * 100.0, r).alias("uplift_pct")]


def holiday_uplift(silver: DataFrame) -> DataFrame:
    """Holiday versus regular mean sales, both means in one pass."""
    agg = silver.agg(
        F.avg(F.when(F.col("promo") == 1, F.col("sales"))).alias("h"),
        F.avg(F.when(F.col("promo") == 0, F.col("sales"))).alias("r"),
    )
    return agg.select(*_uplift_columns(F.col("h"), F.col("r")))


def holiday_month_counts(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("promo").isNotNull())
            .groupBy(F.month("date").alias("month"), "promo").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("month", F.date_format(F.make_date(F.lit(2000), "month", F.lit(1)), "MMM").alias("month_name"),
                    "promo", "n_rows"))


def indicator_correlation(silver: DataFrame, indicators=ANALYSED_INDICATORS) -> DataFrame:
    """Pearson r of sales with each indicator, all indicators in one pass."""
    aggs = []
    for i in indicators:
        pair = F.col("sales").isNotNull() & F.col(i).isNotNull()
        aggs += [F.count(F.when(pair, F.lit(1))).alias(f"{i}__n"), pearson(F.col("sales"), F.col(i)).alias(f"{i}__r")]
    row = silver.agg(*aggs)
    structs = [F.struct(F.lit(i).alias("indicator"), F.col(f"{i}__n").alias("n_pairs"),
                        F.col(f"{i}__r").alias("r")) for i in indicators]
    return _rows_from_struct_array(row, structs)


def indicator_stats(silver: DataFrame, indicators=ANALYSED_INDICATORS) -> DataFrame:
    aggs = []
    for i in indicators:
        aggs += [F.count(i).alias(f"{i}__n"), F.min(i).alias(f"{i}__min"),
                 F.max(i).alias(f"{i}__max"), F.avg(i).alias(f"{i}__avg")]
    row = silver.agg(*aggs)
    structs = [F.struct(F.lit(i).alias("indicator"), F.col(f"{i}__n").alias("n_values"),
                        F.col(f"{i}__min").cast("double").alias("min_value"),
                        F.col(f"{i}__max").cast("double").alias("max_value"),
                        F.col(f"{i}__avg").alias("mean_value")) for i in indicators]
    return _rows_from_struct_array(row, structs)


def histogram(values: DataFrame, col: str, bins: int | None = 30) -> DataFrame:
    """Counts of ``col`` in equal-width bins over [min, max]; empty bins are
    omitted.  ``bins=None`` picks Sturges' rule from the value count.

    The bounds (and count) are one-row scalar subqueries over the same input;
    Spark plans them once and uses their values as literals.
    """
    x = F.col(col)
    vals = values.select(x.alias("_x")).where(F.col("_x").isNotNull())
    lo = vals.select(F.min("_x")).scalar()
    hi = vals.select(F.max("_x")).scalar()
    nb = F.lit(bins) if bins is not None else sturges_bins(vals.select(F.count(F.lit(1))).scalar())
    binned = vals.select(equal_width_bin(F.col("_x"), lo, hi, nb).alias("bin"))
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        "bin",
        bin_lower(F.col("bin"), lo, hi, nb).cast("double").alias("lower"),
        bin_upper(F.col("bin"), lo, hi, nb).cast("double").alias("upper"),
        "n",
    ).orderBy("bin")


def sales_histogram(silver: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(silver, "sales", bins)


def indicator_sales_grid(silver: DataFrame, indicators=ANALYSED_INDICATORS, bins: int = 20) -> DataFrame:
    """A bins x bins count grid of (indicator, sales) per indicator with mean
    sales per cell: a scatter plot whose size does not grow with the data.

    Rows are unpivoted to (indicator, x, sales); bounds per indicator are a
    tiny aggregate (one row per indicator) broadcast back to the rows.
    """
    long = silver.select(
        F.col("sales"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).alias("x")) for i in indicators])).alias("_p"),
    ).select("_p.indicator", "_p.x", "sales").where(F.col("x").isNotNull() & F.col("sales").isNotNull())
    bounds = long.groupBy("indicator").agg(
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
        F.min("sales").alias("y_lo"), F.max("sales").alias("y_hi"),
    )
    cells = long.join(F.broadcast(bounds), "indicator").select(
        "indicator", "sales",
        equal_width_bin(F.col("x"), F.col("x_lo"), F.col("x_hi"), bins).alias("x_bin"),
        equal_width_bin(F.col("sales"), F.col("y_lo"), F.col("y_hi"), bins).alias("y_bin"),
    )
    return cells.groupBy("indicator", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("sales").alias("mean_sales"))


def top_stores(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the greatest total sales; ties go to the smaller id.

    Totals are one row per store; the ordered limit keeps only k rows per
    task before the final merge (TakeOrderedAndProject).
    """
    totals = silver.groupBy("store_id").agg(F.sum("sales").alias("total_sales"))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("store_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_sales").desc(), F.col("store_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_id", "total_sales")


def monthly_store_sales(silver: DataFrame) -> DataFrame:
    """Per store and calendar month: sales, distinct weeks and rows.

    Rolled up through the store-week level, so distinct weeks need no
    distinct aggregate."""
    weekly = silver.groupBy("store_id", "date").agg(
        F.sum("sales").alias("s"), F.count(F.lit(1)).alias("c"))
    return weekly.groupBy("store_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("s").alias("total_sales"), F.count(F.lit(1)).alias("n_weeks"), F.sum("c").alias("n_rows"))


def store_holiday_uplift(store_weeks: DataFrame) -> DataFrame:
    p = F.col("promo")
    agg = store_weeks.groupBy("store_id").agg(
        F.count(F.when(p == 1, F.lit(1))).alias("holiday_weeks"),
        F.count(F.when(p == 0, F.lit(1))).alias("regular_weeks"),
        F.avg(F.when(p == 1, F.col("sales"))).alias("h"),
        F.avg(F.when(p == 0, F.col("sales"))).alias("r"),
    )
    return agg.select("store_id", "holiday_weeks", "regular_weeks", *_uplift_columns(F.col("h"), F.col("r")))


def store_indicator_correlation(store_weeks: DataFrame, indicators=ANALYSED_INDICATORS) -> DataFrame:
    aggs = []
    for i in indicators:
        pair = F.col("sales").isNotNull() & F.col(i).isNotNull()
        aggs += [F.count(F.when(pair, F.lit(1))).alias(f"{i}__n"), pearson(F.col("sales"), F.col(i)).alias(f"{i}__r")]
    per_store = store_weeks.groupBy("store_id").agg(*aggs)
    structs = [F.struct(F.lit(i).alias("indicator"), F.col(f"{i}__n").alias("n_pairs"),
                        F.col(f"{i}__r").alias("r")) for i in indicators]
    return per_store.select("store_id", F.explode(F.array(*structs)).alias("_r")).select("store_id", "_r.*")


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_sales_quantiles(silver: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate sales percentiles overall and per holiday flag.

    Each row joins its group 'all' and, when the flag is 0 or 1, 'regular' or
    'holiday'; one grouped pass of mergeable quantile sketches (rank error
    at most n / accuracy) answers all groups.
    """
    p = F.col("promo")
    groups = F.array(F.lit("all"), F.when(p == 0, F.lit("regular")).when(p == 1, F.lit("holiday")))
    tagged = silver.select("sales", F.explode(groups).alias("grp")).where(F.col("grp").isNotNull())
    agg = tagged.groupBy("grp").agg(
        F.percentile_approx("sales", list(probs), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select("grp", F.explode(pairs).alias("_z"), "n").select(
        "grp", F.col("_z.p").alias("p"), F.col("_z.value").alias("value"), "n")


def holiday_week_sales(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total sales of each named holiday week against the mean regular week
    of the same year, both taken from the calendar's flags.

    The per-date totals (one row per week) are joined to the calendar (one
    row per week); the yearly regular mean is a window over years.
    """
    totals = silver.groupBy("date").agg(F.sum("sales").alias("total_sales"))
    cal = calendar.select(F.col("week_date").alias("date"), "holiday_flag", "holiday_name")
    matched = totals.join(cal, "date", "inner").withColumn("year", F.year("date"))
    w = Window.partitionBy("year")
    with_mean = matched.withColumn(
        "regular_mean", F.avg(F.when(F.col("holiday_flag") == 0, F.col("total_sales"))).over(w))
    return with_mean.where(F.col("holiday_flag") == 1).select(
        "date", "holiday_name", F.col("year").cast("int").alias("year"), "total_sales", "regular_mean",
        F.try_divide(F.col("total_sales"), F.col("regular_mean")).alias("ratio"),
    )


def holiday_flag_check(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per date: rows, rows without a flag, rows whose flag disagrees with
    the calendar.  Silver is first reduced to (date, flag) counts, so the
    join sees one row per date and flag."""
    per_flag = silver.groupBy("date", "promo").agg(F.count(F.lit(1)).alias("c"))
    cal = calendar.select(F.col("week_date").alias("date"), F.col("holiday_flag").alias("calendar_flag"))
    joined = per_flag.join(cal, "date", "left")
    disagree = F.col("promo").isNotNull() & F.col("calendar_flag").isNotNull() & (F.col("promo") != F.col("calendar_flag"))
    return joined.groupBy("date", "calendar_flag").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("promo").isNull(), F.col("c"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(disagree, F.col("c"))), F.lit(0)).alias("n_disagree"),
    ).select("date", F.col("calendar_flag").cast("int"), F.col("n_rows").cast("long"),
             F.col("n_null").cast("long"), F.col("n_disagree").cast("long"))


def missing_weeks_report(silver: DataFrame) -> DataFrame:
    span = silver.groupBy("store_id", "item_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("weeks_present"))
    expected = (F.floor(F.datediff("last_date", "first_date") / 7) + 1).cast("long")
    return (span.withColumn("weeks_expected", expected)
            .withColumn("weeks_missing", F.col("weeks_expected") - F.col("weeks_present"))
            .where(F.col("weeks_missing") >= 1)
            .select("store_id", "item_id", "first_date", "last_date", "weeks_present",
                    "weeks_expected", "weeks_missing"))
