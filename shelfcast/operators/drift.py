"""How far the distributions of model inputs have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.model import present_features

#: Ranges that each feature's values are cut into.
RANGES = 64


def feature_drift(gold: DataFrame, features: list[str] | None = None, ranges: int = RANGES) -> DataFrame:
    """Per feature, the greatest difference between the shares of current and of
    earlier rows at or below a value.  Current rows are those on the latest date.

    Rows are first counted by value.  The values of a feature are dealt to ranges
    of about equal size; running totals within a range start from the sum of the
    ranges below, so no task holds all values of a feature.  Null and NaN count
    as 0."""
    features = features or present_features(gold)
    real = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in features}
    rows = gold.select("date", *(value.alias(c) for c, value in real.items()))
    cuts = rows.approxQuantile(features, [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    latest = rows.agg(F.max("date").alias("latest"))
    current = (F.col("date") == latest.select("latest").scalar()).cast("long")
    values = rows.withColumn("now", current).unpivot("now", features, "feature", "value").groupBy("feature", "value").agg(
        F.sum("now").alias("now"), F.sum(1 - F.col("now")).alias("before"))
    bounds = F.create_map(*(x for c, cut in zip(features, cuts) for x in (
        F.lit(c), F.array(*(F.lit(v) for v in sorted(set(cut)))).cast("array<double>"))))
    placed = values.withColumn("range", F.size(F.filter(bounds[F.col("feature")], lambda cut: cut < F.col("value"))))
    total = lambda c: F.sum(c).alias(c)
    share = placed.groupBy("feature", "range").agg(
        total("now"), total("before"), F.sum(F.col("now") * F.col("value")).alias("sum_now"),
        F.sum(F.col("before") * F.col("value")).alias("sum_before"))
    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    start = share.select("feature", "range", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("now", "before")))
    totals = share.groupBy("feature").agg(
        F.sum("before").alias("n_reference"), F.sum("now").alias("n_current"),
        (F.sum("sum_before") / F.nullif(F.sum("before"), F.lit(0))).alias("mean_reference"),
        (F.sum("sum_now") / F.sum("now")).alias("mean_current"))
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.col("upto_before") / F.nullif(F.col("n_reference"), F.lit(0)) - F.col("upto_now") / F.col("n_current"))
    return (placed.withColumns({f"run_{c}": F.sum(c).over(upto) for c in ("now", "before")})
            .join(start, ["feature", "range"]).join(totals, "feature")
            .withColumns({f"upto_{c}": F.col(f"run_{c}") + F.col(f"{c}_below") for c in ("now", "before")})
            .groupBy("feature", "n_reference", "n_current", "mean_reference", "mean_current").agg(F.max(gap).alias("drift")))
