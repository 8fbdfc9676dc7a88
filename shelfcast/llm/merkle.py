"""A manifest of a dataset as a tree of digests, and a proof for every document.

A leaf is the digest of a document's fields.  Within a source, leaves go by
``doc_id``; every three consecutive digests have their joined digest as parent,
until one is left.  These digests of the sources, by name, form the tree above.

What is stored are records from a digest to its children, in pages of eight
levels.  Requests for leaves descend from the root: the digits of a leaf's place,
in base three, choose the child at each level, and the other children are what
its proof needs.  A page hands the way to it down to the pages below, so no task
holds more than a page, whatever the size of a source.

Null fields differ from empty ones.  Documents without an id come first in their
source; those with equal ids go by their digest, and rows repeated in full are
leaves of their own with one digest.  No documents have no manifest.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.checkpoints import checkpointed
from shelfcast.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
#: Levels of digests in a page.
LEVELS = 8

_PATH = "array<struct<digit:int,others:string>>"
_PAGE = "tree string, page long, n long, depth int, top string, nodes array<struct<digest:string,children:array<string>>>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """``-`` for null, else the length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf(**changed: Column) -> Column:
    """Digest of a document, some fields of which may have ``changed``."""
    return F.sha2(F.concat(*(field(changed.get(name, F.col(name))) for name in FIELDS)), 256)


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 among those of one ``tree`` by
    ``order``, and ``n``, how many these are.

    Rows are sorted over many tasks; a row's place is that in its task plus the
    rows of earlier ones."""
    parts = checkpointed(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumns(
        {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    runs = parts.groupBy(tree, "_part").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col(tree).alias("_tree"), F.col("_part").alias("_run"), "_first",
                       F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_rows").over(Window.partitionBy(tree)).alias("n"))
    return (parts.join(runs, (F.col("_part") == F.col("_run")) & F.col(tree).eqNullSafe(F.col("_tree")))
            .withColumn("rank", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_part", "_at", "_run", "_tree", "_first", "_before"))


def _page_of(rank: str, levels: int) -> Column:
    return F.call_function("div", F.col(rank), F.lit(FANOUT ** levels))


def storeys(items: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """Pages of the trees over ``items`` (``tree, rank, n, digest``), lowest
    first.  The top digests of one storey's pages are the items of the next,
    until each tree has one page."""
    size, pages_type = FANOUT ** levels, to_arrow_schema(StructType.fromDDL(_PAGE))

    def build(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        level, nodes, depth = table.sort_by("rank").column("digest").to_pylist(), [], 0
        while len(level) > 1 if first["n"] <= size else depth < levels:
            runs = [level[at:at + FANOUT] for at in range(0, len(level), FANOUT)]
            level, depth = [_digest("".join(run)) for run in runs], depth + 1
            nodes += [{"digest": digest, "children": run} for digest, run in zip(level, runs)]
        return pa.Table.from_pylist([{"tree": first["tree"], "page": first["rank"] // size, "n": first["n"], "depth": depth,
                                      "top": level[0], "nodes": nodes}], schema=pages_type)

    found = []
    while True:
        pages = checkpointed(items.select("tree", "rank", "n", "digest").groupBy("tree", _page_of("rank", levels))
                             .applyInArrow(build, _PAGE))
        found.append(pages)
        above = pages.where(F.col("n") > size)
        if above.isEmpty():
            return found
        items = above.select("tree", F.col("page").alias("rank"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"))


def tops(floors: list[DataFrame], levels: int = LEVELS) -> DataFrame:
    """``tree, digest``: the one digest left of each tree."""
    found = [pages.where(F.col("n") <= FANOUT ** levels).select("tree", F.col("top").alias("digest")) for pages in floors]
    return reduce(DataFrame.unionByName, found)


def _descend(items: DataFrame, pages: DataFrame, levels: int) -> DataFrame:
    """``items`` with the way from each through its page, and on as ``pages``
    have it (``path, subroot, root``)."""

    def walk(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not len(rows):
            return rows_type.empty_table()
        page = found.to_pylist()[0]
        children = {node["digest"]: node["children"] for node in page["nodes"]}
        on = [(step["digit"], step["others"]) for step in page["path"]]
        steps, offsets = [], [0]
        for rank in rows.column("rank").to_pylist():
            node, way = page["top"], []
            for level in reversed(range(page["depth"])):
                digit, run = rank // FANOUT ** level % FANOUT, children[node]
                way.append((digit, "".join(run[:digit] + run[digit + 1:])))
                node = run[digit]
            steps += way[::-1] + on
            offsets.append(len(steps))
        digits, others = zip(*steps) if steps else ((), ())
        path = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(digits, pa.int32()), pa.array(others, pa.string())], ["digit", "others"]))
        same = [pa.array([page[c]] * len(rows), pa.string()) for c in ("subroot", "root")]
        return pa.Table.from_arrays([*rows.columns, path, *same], names=[*rows.column_names, "path", "subroot", "root"])

    schema = StructType(items.schema.fields + pages.select("path", "subroot", "root").schema.fields)
    rows_type = to_arrow_schema(schema)
    return items.groupBy("tree", _page_of("rank", levels)).cogroup(pages.groupBy("tree", "page")).applyInArrow(walk, schema)


def ways(items: DataFrame, floors: list[DataFrame], above: DataFrame | None = None, levels: int = LEVELS) -> DataFrame:
    """``items`` (``tree, rank`` and others) with ``path``, their way up to
    ``root``, and ``subroot``, the top of their tree.

    A step of a path has the other children, joined, and the place among them.
    ``above`` tells for each tree how its top goes on (``tree, path, root``);
    without it, that is the root."""
    inner, found = F.col("n") > FANOUT ** levels, None
    for k in reversed(range(len(floors))):
        pages = floors[k].where(~inner).withColumn("subroot", F.col("top"))
        if above is None:
            pages = pages.withColumns({"path": F.array().cast(_PATH), "root": F.col("top")})
        else:
            pages = pages.join(above.select("tree", "path", "root"), "tree")
        if found is not None:
            pages = pages.unionByName(floors[k].where(inner).join(found.withColumnRenamed("rank", "page"), ["tree", "page"]))
        found = _descend(floors[k - 1].where(inner).select("tree", F.col("page").alias("rank")) if k else items, pages, levels)
    return found


def folded(start: str) -> Column:
    """Root that follows from the digest in column ``start`` and its path."""
    def up(digest: Column, step: Column) -> Column:
        cut = 64 * step["digit"]
        return F.sha2(F.concat(F.substr(step["others"], F.lit(1), cut), digest, F.substr(step["others"], cut + 1)), 256)

    return F.aggregate("path", F.col(start), up)


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (``source, doc_id, leaf`` and others) with ``subroot``,
    ``root`` and ``path``, the proof that the root holds them."""
    items = placed(leaves.withColumn("tree", field(F.col("source"))), "tree", ["doc_id", "leaf"])
    floors = storeys(items.withColumnRenamed("leaf", "digest"), levels)
    name = F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)"))
    sources = placed(tops(floors, levels).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", name.alias("name")),
                     "tree", ["name"])
    above = ways(sources.select("tree", "rank", "of"), storeys(sources, levels), None, levels)
    return ways(items, floors, above.select(F.col("of").alias("tree"), "path", "root"), levels).drop("tree", "rank", "n")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents of ``folder``, checked on documents of which
    every other one, by a hash of its id, has lost its line ends."""
    docs = read_table(spark, folder, "documents")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf().alias("leaf"), leaf(text=damaged).alias("received"))
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path.others", ""), 256).alias("proof_sha256"),
        folded("received").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
