"""Shards of documents by balanced label propagation.

Documents with equal texts are linked.  They start spread evenly over the
shards.  In each round a document looks where most of its equals are, among the
shards with room for all of them, and they gather there as far as the shard's
quota goes, large groups first.  Documents in shards without that room drift to
others with more, which changes the next vote.  Rounds end when no group can move
any more, so no link that is still cut could be saved by a free shard.

Documents without links, and groups that fit no shard as a whole, fill the room
that is left, so row counts of shards differ by one at most.  All steps are joins
and aggregates over rows without texts.  A null text counts as empty; rows with
equal ids are separate documents.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.checkpoints import checkpointed
from shelfcast.sources.tables import read_table

SHARDS = 16
#: Ranks are counted in so many blocks of groups times blocks of documents, so
#: neither a large shard nor a large group is ranked by one task.
GROUP_BLOCKS = 128
ROW_BLOCKS = 16


def described(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32`` and a 128-bit key of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("same"))


def ranked(rows: DataFrame, within: Column | None = None) -> DataFrame:
    """``rows`` with ``rank``, gapless from 0 within each value of ``within``;
    groups of equal texts stay close together."""
    rows = rows.withColumns({
        "_within": F.lit(0) if within is None else within,
        "_block": F.pmod(F.xxhash64("same"), F.lit(GROUP_BLOCKS)) * ROW_BLOCKS + F.pmod(F.xxhash64("doc_id"), F.lit(ROW_BLOCKS))})
    # At most one row for each shard and block: small enough to broadcast.
    ahead = rows.groupBy("_within", "_block").count().select(
        "_within", "_block", (F.sum("count").over(Window.partitionBy("_within").orderBy("_block")) - F.col("count")).alias("_ahead"))
    own = F.row_number().over(Window.partitionBy("_within", "_block").orderBy("same", "doc_id", "size"))
    return rows.join(F.broadcast(ahead), ["_within", "_block"]).withColumn(
        "rank", F.col("_ahead") + own - 1).drop("_within", "_block", "_ahead")


def _counts(rows: DataFrame, shard: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in rows.groupBy(shard).count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _ahead(groups: DataFrame) -> DataFrame:
    """``groups`` with ``ahead``: the rows of those that come before them at the
    same shard.  Large groups come first, by powers of two."""
    rows = groups.withColumns({"class": F.floor(F.log2("n_same")).cast("int"),
                               "block": F.pmod(F.xxhash64("same"), F.lit(ROW_BLOCKS)).cast("int")})
    # One row for each shard, power of two and block: small enough to broadcast.
    order = Window.partitionBy("shard").orderBy(F.desc("class"), "block")
    before = rows.groupBy("shard", "class", "block").agg(F.sum("n_same").alias("n")).select(
        "shard", "class", "block", (F.sum("n").over(order) - F.col("n")).alias("before"))
    own = F.sum("n_same").over(Window.partitionBy("shard", "class", "block").orderBy(F.desc("n_same"), "same").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("n_same")
    return rows.join(F.broadcast(before), ["shard", "class", "block"]).withColumn("ahead", F.col("before") + own).select(
        *groups.columns, "ahead")


def propagate(linked: DataFrame, room: list[int]) -> DataFrame:
    """``linked`` with ``shard``: rows end up where their groups are, and no
    shard gets more rows than it has room for.  Rows of groups that fit nowhere
    as a whole have none."""
    room = list(room)
    # Equal documents in one shard are alike, so labels are counts by text and shard.
    labels = checkpointed(ranked(linked).groupBy("same", "n_same", (F.col("rank") % len(room)).cast("int").alias("shard"))
                          .agg(F.count("*").alias("n")))
    gathered = linked.select("same", F.lit(0).alias("shard")).where(F.lit(False))
    for turn in itertools.count():
        quota = F.array(*map(F.lit, room)).cast("array<long>")
        fits = F.get(quota, F.col("shard")) >= F.col("n_same")
        votes = labels.where(fits).groupBy("same", "n_same").agg(
            F.max_by("shard", F.struct("n", F.xxhash64("same", "shard"))).alias("shard"))
        moved = checkpointed(_ahead(votes).where(F.col("ahead") + F.col("n_same") <= F.get(quota, F.col("shard"))))
        taken = {r.shard: r.n for r in moved.groupBy("shard").agg(F.sum("n_same").alias("n")).collect()}
        gathered = gathered.unionByName(moved.select("same", "shard"))
        room = [n - taken.get(s, 0) for s, n in enumerate(room)]
        # Where a group no longer fits, its documents drift, rather to much room than to little.
        quota = F.array(*map(F.lit, room)).cast("array<long>")
        chance = lambda shard: (F.pmod(F.xxhash64("same", "from", shard, F.lit(turn)), F.lit(1 << 30)) + 1) / F.lit(float(1 << 30))
        other = F.array_min(F.transform(quota, lambda free, shard: F.when(
            free >= F.col("n_same"), F.struct((-F.ln(chance(shard)) / free).alias("wait"), shard.alias("shard")))))["shard"]
        labels = checkpointed(
            labels.join(moved.select("same"), "same", "left_anti").withColumnRenamed("shard", "from")
            .withColumn("shard", F.when(F.get(quota, F.col("from")) >= F.col("n_same"), F.col("from")).otherwise(other))
            .where("shard is not null").groupBy("same", "n_same", "shard").agg(F.sum("n").alias("n")))
        if labels.isEmpty():
            return checkpointed(linked.join(gathered, "same", "left"))


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document."""
    rows = described(docs)
    groups = rows.groupBy("same").agg(F.count("*").alias("n_same")).where("n_same > 1")
    rows = checkpointed(rows.join(groups, "same", "left").withColumn("linked", F.col("n_same").isNotNull()))
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    linked = propagate(rows.where("linked"), room)
    together = linked.where("shard is not null")
    left = [r - n for r, n in zip(room, _counts(together, "shard", shards))]
    bounds = F.array(*[F.lit(sum(left[:s + 1])).cast("long") for s in range(shards)])
    others = rows.where("not linked").unionByName(linked.where("shard is null").select(*rows.columns))
    filling = ranked(others).withColumn(
        "shard", F.size(F.filter(bounds, lambda bound: bound <= F.col("rank")))).select(*linked.columns)
    placed = checkpointed(together.unionByName(filling))
    return ranked(placed, F.col("shard")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("rank").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in 16 shards of equal row counts."""
    return assign(read_table(spark, folder, "documents"))
