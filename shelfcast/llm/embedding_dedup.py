"""Near-duplicate embeddings by small-world graphs.

Vectors link at a cosine of 0.95 or more.  They are dealt to shards by a hash;
each shard has its own graph, and every vector searches every shard of vectors
as long as itself.  A search widens its beam while all it has found links, and
for all queries until an audit against brute force finds at least 99% of a
sample's links to other vectors; a shard where no beam does is compared in full.
Cosines are verified in double precision.  Linked vectors form components, whose smallest id
is kept.

Equal vectors count as one while searching.  Vectors that are null, empty, zero
or hold a null or non-finite component link with nothing.  A row without an id
links with nothing and isn't kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.checkpoints import checkpointed
from shelfcast.llm.components import components
from shelfcast.llm.small_world import SmallWorld
from shelfcast.sources.tables import read_table

LEAST = 0.95
#: A shard holds about so many vectors, which must fit a task; every vector
#: searches every shard.
SHARD_ROWS = 20_000
#: Fewer shards than this would leave a small cluster idle.
LEAST_SHARDS = 12
BEAM = 16
AUDITED = 200
#: Links to other vectors that an audit looks for, if there are so many.
AUDITED_LINKS = 100
RECALL = 0.99
QUERIES = 512


def _directions(batch: pa.RecordBatch) -> np.ndarray:
    """Unit vectors; tiny and huge components neither vanish nor overflow."""
    lists = batch.column("embedding")
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Shard:
    def __init__(self, ids: np.ndarray, weight: np.ndarray, unit: np.ndarray, least: float):
        order = np.random.default_rng(1).permutation(len(ids))
        self.ids, self.weight, self.least, self.unit = ids[order], weight[order], least, unit[order]
        self.graph, self.beam, self.in_full = SmallWorld(self.unit), min(BEAM, len(ids)), False
        audited, true = 0, 0
        while audited < len(ids) and true < AUDITED_LINKS:
            a, b = self._compare(self.unit[audited:audited + AUDITED])
            true, audited = true + int((a + audited != b).sum()), min(audited + AUDITED, len(ids))
        while not self.in_full:
            a, b = self.links(self.unit[:audited])
            if (a != b).sum() >= RECALL * true:
                break
            self.in_full, self.beam = self.beam == len(ids), min(2 * self.beam, len(ids))

    def _compare(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(queries @ self.unit.T >= self.least)

    def links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector of the shard that link."""
        if self.in_full:
            return self._compare(queries)
        rows, beam, out = np.arange(len(queries)), self.beam, []
        while len(rows):
            found, score = self.graph.search(queries[rows], beam)
            full = (score[:, -1] >= self.least - 1e-4) & (beam < len(self.ids))
            row, column = np.nonzero((score >= self.least - 1e-4) & ~full[:, None])
            a, b = rows[row], found[row, column]
            sure = np.einsum("nd,nd->n", queries[a], self.unit[b]) >= self.least
            out.append((a[sure], b[sure]))
            rows, beam = rows[full], min(4 * beam, len(self.ids))
        return (np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])) if out else (rows, rows)


def search_shards(vectors: DataFrame, n_shards: int, least: float = LEAST) -> DataFrame:
    """Rows ``a, b, n``: ``n`` more links of vector ``a``, or a link between
    ``a`` and ``b`` (then ``n`` is null).  Of all links only so many come out
    as keep connected what they connect.

    ``vectors`` have ``first_shard`` and ``shards``, those of their length, of
    ``n_shards`` in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shard = number = None
        for batch in batches:
            place = batch.column("shard").to_numpy() * 2 + batch.column("query").to_numpy()
            for lo, hi in zip(*(lambda c: (c[:-1], c[1:]))(np.flatnonzero(np.r_[True, place[1:] != place[:-1], True]))):
                part = batch.slice(lo, hi - lo)
                if place[lo] % 2 == 0:
                    if number != place[lo] // 2:
                        held, shard, number = [], None, place[lo] // 2
                    held.append(part)
                    continue
                if number != place[lo] // 2:
                    continue  # no vector in this shard
                if shard is None:
                    shard = Shard(*(np.concatenate([f(b) for b in held]) for f in (
                        lambda b: b.column("vec_id").to_numpy(), lambda b: b.column("weight").to_numpy(), _directions)), least)
                for at in range(0, len(part), QUERIES):
                    block = part.slice(at, QUERIES)
                    ids, unit = block.column("vec_id").to_numpy(), _directions(block)
                    a, b = shard.links(unit)
                    other = shard.ids[b] != ids[a]
                    a, b = a[other], b[other]
                    count = np.bincount(a, shard.weight[b], len(ids)).astype(np.int64)
                    hub = ids.copy()
                    np.minimum.at(hub, a, shard.ids[b])
                    edges = np.unique(np.stack([np.r_[shard.ids[b], ids[a]], np.r_[hub[a], hub[a]]], 1), axis=0)
                    some, edges = np.flatnonzero(count), edges[edges[:, 0] != edges[:, 1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.r_[ids[some], edges[:, 0]]), pa.array(np.r_[ids[some], edges[:, 1]]),
                         pa.array(np.r_[count[some], np.zeros(len(edges), np.int64)],
                                  mask=np.arange(len(some) + len(edges)) >= len(some))], names=["a", "b", "n"])

    first = F.col("first_shard")
    own = vectors.withColumns({"shard": first + F.pmod(F.xxhash64("vec_id"), F.col("shards")), "query": F.lit(0)})
    asked = vectors.withColumns({"shard": F.explode(F.sequence(first, first + F.col("shards") - 1)), "query": F.lit(1)})
    return (own.unionByName(asked).select("vec_id", "weight", "embedding", "shard", "query")
            .repartition(4 * n_shards, "shard").sortWithinPartitions("shard", "query", "vec_id")
            .mapInArrow(run, "a long, b long, n long"))


def near_duplicates(table: DataFrame, shards: int | None = None, least: float = LEAST) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``.
    The number of ``shards`` for a length follows that of its vectors unless
    given."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.when(F.coalesce(usable, F.lit(False)), vector).alias("embedding"))
    alike = rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
    # One row for each length that vectors have.
    number = F.lit(shards) if shards else F.greatest(F.lit(LEAST_SHARDS), F.ceil(F.count("*") / SHARD_ROWS))
    lengths = alike.groupBy(F.size("embedding").alias("length")).agg(number.cast("long").alias("shards"))
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    lengths = lengths.withColumn("first_shard", F.coalesce(F.sum("shards").over(shorter), F.lit(0)))
    vectors = alike.join(lengths, F.size("embedding") == F.col("length")).select(
        F.col("first_id").alias("vec_id"), "weight", "embedding", "first_shard", "shards")
    n_shards = lengths.agg(F.sum("shards")).first()[0] or 1
    found = checkpointed(search_shards(vectors, n_shards, least))
    group = components(found.where("n is null").select("a", "b"))
    counts = found.where("n is not null").groupBy("a").agg(F.sum("n").alias("n"))
    own = alike.join(counts, F.col("first_id") == F.col("a"), "left").join(
        group, F.col("first_id") == F.col("node"), "left").select(
        F.col("embedding").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(own, F.col("embedding") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of ``folder``."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
