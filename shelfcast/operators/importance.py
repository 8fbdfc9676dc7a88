"""Which inputs a fitted model relies on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.model import predict, present_features
from shelfcast.settings import GBT_SEED, SERIES_KEYS

IMPORTANCE_SCHEMA = "feature string, test_rows bigint, mae double, shuffled_mae double, importance double"
#: Random order is dealt to so many blocks, each numbered by one task.
BLOCKS = 1024


def numbered(rows: DataFrame, seed: int, keys=(*SERIES_KEYS, "date")) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 in a random order that depends on
    keys and seed only."""
    order = F.xxhash64(*keys, F.lit(seed))
    dealt = rows.withColumns({"_order": order, "_block": F.pmod(order, F.lit(BLOCKS))})
    # One row for each block, so one task may add them up and all may hold them.
    ahead = dealt.groupBy("_block").agg(F.count("*").alias("_count")).select(
        "_block", (F.sum("_count").over(Window.orderBy("_block")) - F.col("_count")).alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy("_order", *keys)) - 1
    return dealt.join(F.broadcast(ahead), "_block").withColumn("place", F.col("_ahead") + within).drop(
        "_order", "_block", "_ahead")


def shuffled_errors(model: PipelineModel, test: DataFrame, seed: int = GBT_SEED) -> DataFrame:
    """Mean absolute error on ``test`` as it is, and after the values of one
    feature at a time changed places over all rows.

    Every row gets another row's features by one join; all variants of a row are
    then scored in the same pass."""
    features = present_features(test)
    own = test.select(*SERIES_KEYS, "date", "sales", *(F.col(c).cast("double").alias(c) for c in features))
    other = numbered(own.drop("sales"), seed + 1).select("place", F.struct(*features).alias("other"))

    def variant(shuffled: str | None):
        return F.struct(F.lit(shuffled).cast("string").alias("feature"), *(
            F.col(f"other.{c}" if c == shuffled else c).alias(c) for c in features))

    variants = (numbered(own, seed).join(other, "place")
                .select("sales", F.explode(F.array(*map(variant, (None, *features)))).alias("variant")).select("sales", "variant.*"))
    found = {r.feature: r for r in predict(model, variants).groupBy("feature").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("prediction") - F.col("sales"))).alias("mae")).collect()}
    if not found:
        return test.sparkSession.createDataFrame([(c, 0, None, None, None) for c in features], IMPORTANCE_SCHEMA)
    mae = found[None].mae
    return test.sparkSession.createDataFrame(
        [(c, found[c].n, mae, found[c].mae, found[c].mae - mae) for c in features], IMPORTANCE_SCHEMA)
