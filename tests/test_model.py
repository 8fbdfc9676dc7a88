import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import registry
from shelfcast.plans import modeling
from shelfcast.sources import lake as lk


@pytest.fixture(scope="module")
def planted(spark):
    """Invented panel: 45 stores x 143 Fridays from 2010-02-05 with a store
    level, a yearly season, a holiday boost and hash noise."""
    weeks = spark.range(143).select((F.col("id") * 7).alias("d"))
    stores = spark.range(1, 46).select(F.col("id").alias("store_id"))
    p = stores.crossJoin(weeks).select(
        "store_id", F.lit(1).cast("long").alias("item_id"),
        F.date_add(F.lit(dt.date(2010, 2, 5)), F.col("d").cast("int")).alias("date"))
    season = 1 + 0.3 * F.sin(2 * 3.141592653589793 * F.dayofyear("date") / 365.0)
    holiday = F.when(F.weekofyear("date").isin(6, 36, 47, 52), 1).otherwise(0)
    noise = (F.abs(F.xxhash64("store_id", "date")) % 1000) / 1000.0 - 0.5
    level = 1000 + 100 * F.col("store_id")
    return p.select("date", "store_id", "item_id",
                    (level * season * (1 + 0.2 * holiday) * (1 + 0.1 * noise)).alias("sales"),
                    holiday.alias("promo"), F.lit(50.0).alias("temperature"), F.lit(3.0).alias("fuel_price"),
                    F.lit(200.0).alias("cpi"), F.lit(7.0).alias("unemployment")).cache()


def test_forecast_partition_replaced_others_kept(spark):
    lake = lk.new_lake(spark)
    s = "date date, store_id bigint, forecast_sales double"
    a1 = spark.createDataFrame([(dt.date(2024, 1, 5), 1, 10.0), (dt.date(2024, 1, 5), 2, 20.0)], s)
    b = spark.createDataFrame([(dt.date(2024, 1, 12), 1, 30.0)], s)
    a2 = spark.createDataFrame([(dt.date(2024, 1, 5), 1, 11.0)], s)
    modeling.write_forecast(spark, a1, lake)
    modeling.write_forecast(spark, b, lake)
    written = modeling.write_forecast(spark, a2, lake).collect()
    assert [(r.store_id, r.forecast_sales) for r in written] == [(1, 11.0)]
    all_rows = sorted((str(r.date), r.store_id, r.forecast_sales) for r in spark.read.parquet(lake.forecasts).collect())
    assert all_rows == [("2024-01-05", 1, 11.0), ("2024-01-12", 1, 30.0)]


def _registry(spark, rows):
    return spark.createDataFrame(rows, modeling.VERSIONS_SCHEMA)


def _runs(spark, rows):
    return spark.createDataFrame(
        [(rid, "0", "n", st, t, None, 1.0, 2.0, None, ["promo"]) for rid, st, t in rows], modeling.RUNS_SCHEMA)


def test_resolve_serving_model(spark):
    t = dt.datetime(2024, 1, 1)
    runs = _runs(spark, [("b" * 32, "FINISHED", t), ("a" * 32, "FINISHED", t), ("c" * 32, "FAILED", t + dt.timedelta(1))])
    versions = _registry(spark, [("demand_gbt", 1, "Production", "x", "p1", t), ("demand_gbt", 2, "Production", "y", "p2", t),
                                 ("demand_gbt ", 7, "Production", "z", "p7", t), ("demand_gbt", 3, None, "a" * 32, "p3", t)])
    by_path = registry.resolve_serving_model(versions, runs, path="/m").first()
    assert (by_path.source, by_path.resolved_by) == ("/m", "path")
    staged = registry.resolve_serving_model(versions, runs).first()
    assert (staged.version, staged.source, staged.resolved_by) == (2, "p2", "stage")
    fallback = registry.resolve_serving_model(versions, runs, stage="Staging").first()
    assert (fallback.run_id, fallback.version, fallback.source) == ("a" * 32, 3, f"runs:/{'a' * 32}/model")
    with pytest.raises(LookupError):
        registry.resolve_serving_model(versions.where(F.lit(False)), runs.where("status = 'FAILED'"))


def test_approx_summary_uses_sketch_within_five_percent(spark):
    from shelfcast.operators import analytics

    n_stores, items = 3000, 3
    silver = spark.range(n_stores * items).select(
        (F.col("id") % n_stores).alias("store_id"), F.floor(F.col("id") / n_stores).alias("item_id"),
        F.lit(dt.date(2024, 1, 5)).alias("date"), F.col("id").cast("double").alias("sales"))
    got = analytics.approx_dataset_summary(silver).first()
    assert got.n_rows == n_stores * items and got.mean_sales == pytest.approx((n_stores * items - 1) / 2)
    assert abs(got.n_stores - n_stores) <= 0.05 * n_stores
    assert abs(got.n_series - n_stores * items) <= 0.05 * n_stores * items


def test_stages_are_rows_of_which_the_newest_counts(spark):
    lake = lk.new_lake(spark)
    day = dt.datetime(2020, 1, 1)
    prior = spark.createDataFrame([("m", 1, "Production", "r1", "x", day), ("m", 2, None, "r2", "y", day)], modeling.VERSIONS_SCHEMA)
    stages = lambda: {r.version: r.stage for r in modeling.all_versions(spark, lake, prior).collect()}
    modeling.set_stage(spark, lake, "m", 2, "Production", prior)
    assert stages() == {1: "Production", 2: "Production"}
    modeling.set_stage(spark, lake, "m", 2, "Archived", prior)
    modeling.set_stage(spark, lake, "m", 1, None, prior)
    assert stages() == {1: None, 2: "Archived"}
    with pytest.raises(LookupError):
        modeling.set_stage(spark, lake, "m", 3, "Production", prior)


def test_drift_is_the_greatest_gap_of_cumulative_shares(spark):
    """Ties, nulls and NaN, over few and many ranges."""
    import random

    from shelfcast.operators.drift import feature_drift

    random.seed(1)
    value = lambda: random.choice([None, float("nan"), 0.0, 1.0, -2.5, random.random()])
    rows = [(dt.date(2020, 1, 3) if i % 4 else dt.date(2020, 1, 10), value(), value()) for i in range(400)]
    gold = spark.createDataFrame(rows, "date date, promo double, cpi double")
    real = lambda x: 0.0 if x is None or x != x else x
    for ranges in (2, 50):
        for r in feature_drift(gold, ranges=ranges).collect():
            k = 1 if r.feature == "promo" else 2
            now, old = ([real(x[k]) for x in rows if (x[0].day == 10) == latest] for latest in (True, False))
            share = lambda values, x: sum(v <= x for v in values) / len(values)
            assert r.drift == pytest.approx(max(abs(share(now, x) - share(old, x)) for x in now + old))
            assert (r.n_reference, r.n_current) == (300, 100) and r.mean_current == pytest.approx(sum(now) / 100)
    alone = feature_drift(gold.where("date = '2020-01-10'")).collect()
    assert len(alone) == 2 and all(r.drift is None and r.mean_reference is None for r in alone)
    assert feature_drift(gold.limit(0)).count() == 0
