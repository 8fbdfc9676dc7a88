"""Mixing sources to target weights, in whole documents.

Sources in code point order, a missing source last, weigh 5, 2, 1 and again.
They share the total of all sizes (words) by weight, but none takes more than
three times what it has; what one can't take is shared among the others.  A
source's documents are in a fixed random order, cut into blocks.  Whole passes
over a source, then a part of one up to a threshold in that order and one more
document of a fitting size, bring it next to its target.

Output shards get their blocks from a splitting tree: at each node a
multivariate hypergeometric draw divides the blocks of every source between the
two halves of the shards, so quotas are exact and each shard's mix is random.
Blocks are then dealt out in order and shuffled within each shard.

Documents without words (null and empty texts too) have size 0 and follow the
same thresholds.  Rows with equal ids are taken together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.checkpoints import checkpointed
from shelfcast.llm.text_arrays import texts_of, words_of
from shelfcast.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_ROWS = 500
SHARDS = 16
SEED = 2024


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.diff(words_of(texts).offsets) for _, _, texts in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))],
                names=["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       "text").mapInArrow(run, "doc_id long, source string, size long")


def place(doc_id: Column, seed: int) -> Column:
    """A document's place, from 0 to 1, in the random order of its source."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def targets(sized: DataFrame) -> DataFrame:
    """Per source its size, rows and target.  There is one row for each
    source, so the windows over all of them are small."""
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    everywhere = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS) + 1).cast("double")
    most = (MOST_REPEATS * F.col("source_size")).cast("double")
    # From the source that its weight fills first on, check whether an equal
    # share of what is left would exceed what it may take.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everywhere)
    full = F.col("most") * F.col("weight_left") <= F.col("weight") * (F.col("total") - F.col("before"))
    share = (F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everywhere)) \
        / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    return (per_source.withColumn("weight", weight).withColumn("most", most)
            .withColumns({"before": before, "weight_left": weight_left, "total": total})
            .withColumn("full", full).withColumn("share", share)
            .select("source", "source_size", "n_rows", F.when(F.col("full"), F.col("most")).otherwise(
                F.least(F.col("most"), F.col("share") * F.col("weight"))).alias("target")))


def splitting_tree(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's blocks each shard gets (source by shard).
    Shard totals differ by one at most."""
    random = np.random.Generator(np.random.PCG64(seed))
    out = np.zeros((len(blocks), shards), np.int64)
    total = int(blocks.sum())
    quota = np.array([total // shards + (s < total % shards) for s in range(shards)])

    def split(left: np.ndarray, lo: int, hi: int) -> None:
        if hi - lo == 1:
            out[:, lo] = left
            return
        middle = (lo + hi) // 2
        half = random.multivariate_hypergeometric(left, int(quota[lo:middle].sum()), method="marginals")
        split(half, lo, middle)
        split(left - half, middle, hi)

    if len(blocks):
        split(blocks.astype(np.int64), 0, shards)
    return out


def plan(sized: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Per source: whole passes, the place up to which one more pass goes, the
    number of blocks in a pass, and the bounds in blocks between shards."""
    per_source = targets(sized).withColumns({
        "passes": F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")),
                                                           F.lit(MOST_REPEATS))).otherwise(0).cast("int"),
        "n_blocks": F.ceil(F.col("n_rows") / BLOCK_ROWS).cast("long")})
    per_source = per_source.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    # Running totals of blocks find the block in which a target falls; only its
    # documents are then added up one by one.
    at = place(F.col("doc_id"), seed)
    placed = sized.select("doc_id", "source", "size", at.alias("at")).join(
        per_source.select(F.col("source").alias("own"), "n_blocks", "rest"), F.col("source").eqNullSafe(F.col("own"))
    ).withColumn("block", F.floor(F.col("at") * F.col("n_blocks")))
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("block_size"), F.first("rest").alias("rest"))
    blocks = blocks.withColumn("ahead", F.sum("block_size").over(
        Window.partitionBy("source").orderBy("block")) - F.col("block_size"))
    cut = blocks.where((F.col("ahead") <= F.col("rest")) & (F.col("rest") < F.col("ahead") + F.col("block_size"))).select(
        F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), "ahead")
    inside = placed.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
    # Rows with one id share a place, so they count as one step.
    steps = inside.groupBy("source", "block", "ahead", "rest", "at").agg(F.sum("size").alias("size")).withColumn(
        "reached", F.col("ahead") + F.sum("size").over(Window.partitionBy("source").orderBy("at")))
    own = Window.partitionBy("source")
    within = F.col("reached") <= F.col("rest")
    steps = steps.withColumn("gap", F.col("rest") - F.coalesce(F.max(F.when(within, F.col("reached"))).over(own), F.col("ahead")))
    # One more document of about the size of the gap brings the source closer.
    closer = ~within & (F.abs(F.col("size") - F.col("gap")) < F.col("gap"))
    ends = steps.groupBy(F.col("source").alias("end_source"), (F.col("block") + 1).alias("n_part")).agg(
        F.max(F.when(within, F.col("at"))).alias("upto"),
        F.min_by("at", F.when(closer, F.struct(F.abs(F.col("size") - F.col("gap")), F.col("at")))).alias("extra"))
    found = per_source.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        "source", "source_size", "target", "passes", "n_blocks", F.coalesce("n_part", F.lit(0)).alias("n_part"),
        # Up to a block's start nothing of that block is taken.
        F.coalesce("upto", (F.col("n_part") - 1) / F.col("n_blocks") - 1e-15, F.lit(-1.0)).alias("upto"),
        F.coalesce("extra", F.lit(-1.0)).alias("extra"))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last", kind="stable")
        count = rows["passes"] * rows["n_blocks"] + rows["n_part"]
        bounds = np.cumsum(splitting_tree(count.to_numpy(np.int64), shards, seed), axis=1)
        return rows.assign(bounds=list(bounds))

    return found.groupBy().applyInPandas(
        deal, "source string, source_size long, target double, passes int, n_blocks long, n_part long, upto double, "
              "extra double, bounds array<long>")


def dealt(rows: DataFrame, planned: DataFrame, seed: int) -> DataFrame:
    """``rows`` with ``plan``, that of their source, and ``shards``: where the
    splitting tree puts each copy that is taken."""
    plans = planned.select(F.struct("*").alias("plan"))
    at = place(F.col("doc_id"), seed)
    part = (at <= F.col("plan.upto")) | (at == F.col("plan.extra"))
    n_blocks, passes = F.col("plan.n_blocks"), F.col("plan.passes")
    # Pass by pass the document is in the same block of its source.
    blocks = F.transform(F.filter(F.sequence(F.lit(0), passes), lambda copy: (copy < passes) | part),
                         lambda copy: copy * n_blocks + F.floor(at * n_blocks))
    shards = F.transform(blocks, lambda block: F.size(F.filter("plan.bounds", lambda bound: bound <= block)))
    return rows.join(plans, F.col("source").eqNullSafe(F.col("plan.source"))).withColumn("shards", shards)


def mixture(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mixed documents with their columns, each as often as it is taken,
    shard by shard in shuffled order."""
    planned = checkpointed(plan(checkpointed(sizes(docs)), shards, seed))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.struct(*docs.columns).alias("document"))
    copies = dealt(rows, planned, seed).select("doc_id", "document", F.posexplode("shards").alias("copy", "shard"))
    # Large shards are written by several tasks, each with a random part.
    return (copies.withColumn("order", F.xxhash64("doc_id", "copy", F.lit(seed + 1)))
            .repartition("shard", F.pmod("order", F.lit(16))).sortWithinPartitions("shard", "order").select("document.*"))


def taken(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """For each document how many words the mix takes of it, and the output
    shard of each copy."""
    sized = checkpointed(sizes(docs))
    return dealt(sized, plan(sized, shards, seed), seed).select(
        "doc_id", "size", F.col("plan.source_size").alias("source_size"), F.col("plan.target").alias("target"),
        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document of ``folder``."""
    return taken(read_table(spark, folder, "documents"))
