"""Plan shape and properties: one shuffle for silver and gold windows,
filters reaching the scan, no Python in the plans, partition independence
and the causal-feature law."""

import os
import re

from pyspark.sql import functions as F

from shelfcast.operators import cleaning, features
from shelfcast.sources import tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landing(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return tables.landing(spark, folder), tables.manifest(spark, folder)


def test_copies_collapse_before_the_shuffle(spark):
    landing, manifest = _landing(spark)
    gold = features.build_gold(cleaning.build_silver(landing, manifest))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(gold)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    week_key = [s for s in shuffles if re.match(r"store_id#\d+L, item_id#\d+L, date#\d+, \d+$", s)]
    series = [s for s in shuffles if re.match(r"store_id#\d+L, item_id#\d+L, \d+$", s)]
    assert len(week_key) == 1 and len(series) == 1, shuffles
    # A partial top-1 per key runs below (before) the row shuffle.
    below = plan.split("Exchange hashpartitioning(" + week_key[0])[1]
    assert "row_number(), 1, Partial" in below
    # The lag and both means share one window operator.
    assert len(re.findall(r"Window \[lag\(sales", plan)) == 1


def test_filters_and_columns_reach_the_scan(spark):
    landing, manifest = _landing(spark)
    silver = cleaning.build_silver(landing, manifest)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Store), IsNotNull(Item), IsNotNull(Weekly_Sales)" in plan
    summary = silver.agg(F.sum("sales"))
    scan = _plan(summary)
    # Indicator columns are pruned from the scan when a report does not use them.
    assert "Temperature" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_registered_report_plans(spark):
    from shelfcast.plans import checks, forecast_reports, layers, reports, runs

    folder = os.path.join(data_root(), "sf0.001")
    for mod in (checks, forecast_reports, layers, reports, runs):
        for name in dir(mod):
            fn = getattr(mod, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != mod.__name__ \
                    or name.endswith("_of"):
                continue
            plan = _plan(fn(spark, folder))
            assert not re.search(r"EvalPython|PythonUDF|InPandas|MapInArrow|FlatMapGroups", plan), name


def test_silver_independent_of_partitioning(spark):
    landing, manifest = _landing(spark)
    a = cleaning.build_silver(landing, manifest, lineage=True)
    b = cleaning.build_silver(landing.repartition(37, "line_no"), manifest, lineage=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = cleaning.build_silver(landing.repartition(5), manifest, lineage=True).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = sorted(map(tuple, a.collect()), key=str)
    assert rows == sorted(map(tuple, b.collect()), key=str) == sorted(map(tuple, c), key=str)


def test_causal_features_ignore_current_and_later_sales(spark):
    landing, manifest = _landing(spark)
    silver = cleaning.build_silver(landing, manifest).cache()
    key = silver.orderBy("store_id", "item_id", "date").select("store_id", "item_id").first()
    series = silver.where((F.col("store_id") == key.store_id) & (F.col("item_id") == key.item_id))
    dates = sorted(r.date for r in series.select("date").collect())
    t = dates[len(dates) // 2]
    changed = silver.withColumn("sales", F.when(
        (F.col("store_id") == key.store_id) & (F.col("item_id") == key.item_id) & (F.col("date") >= t),
        F.col("sales") * 3 + 1).otherwise(F.col("sales")))
    cols = ["date", "sales_lag_1w", "sales_ma_4w", "sales_ma_8w"]

    def upto(df):
        g = features.causal_gold(df).where((F.col("store_id") == key.store_id) & (F.col("item_id") == key.item_id)
                                           & (F.col("date") <= t))
        return sorted(tuple(r) for r in g.select(*cols).collect())

    assert upto(silver) == upto(changed)
    # The leaky default does move at t: the mean includes the current week.
    leaky = [features.build_gold(df).where((F.col("store_id") == key.store_id) & (F.col("item_id") == key.item_id)
                                           & (F.col("date") == t)).first().sales_ma_4w for df in (silver, changed)]
    assert leaky[0] != leaky[1]
