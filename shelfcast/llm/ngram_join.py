"""Similarity join of documents on word n-grams, by vertical partitioning.

Documents link if the Jaccard similarity of their sets of 4-word shingles
(A to Z in lower case) is at least 0.85.  Families of documents that may link
meet first: documents with one of many combined minimum hashes in common.  In a
family, the order of all n-grams is cut into fragments; overlaps are counted
fragment by fragment and summed for each pair, and the exact sums decide.  Large
families are compared block by block, and only as many links leave a task as
connect its documents.

Two documents at the threshold fail to meet about five times in a million, and
then they may still be connected through others.

A text of fewer than four words is one shingle.  Null and empty texts, and those
without words, have none and link with nothing.  Equal texts are linked; rows
without an id come last and have a component without an id if they are alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.checkpoints import checkpointed
from shelfcast.llm.components import components
from shelfcast.llm.repeats import keyed
from shelfcast.llm.text_arrays import PrefixHash, Texts, byte_hash, mix, texts_of, windows_of, words_of
from shelfcast.sources.tables import read_table

WORDS = 4
PERCENT = 85
HASHES = 96
BLOCK_ROWS = 1000
FRAGMENT = 4096
_SEED = np.random.default_rng(3).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def combined_hashes(percent: int) -> np.ndarray:
    """Which minimum hashes each key combines: as many as agree for about a
    quarter of the pairs at the threshold.  There are as many keys as hashes."""
    count = max(1, int(np.log(0.25) / np.log(min(percent, 99) / 100)))
    return np.stack([np.random.default_rng(k).choice(HASHES, min(count, HASHES), replace=False) for k in range(HASHES)])


def shingles(texts: Texts, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and their bounds."""
    texts = texts.lower()
    words = words_of(texts)
    items = PrefixHash(byte_hash(texts.data).of(words.start, words.end))
    start = windows_of(words.offsets, size)
    length = np.diff(words.offsets)
    short = np.flatnonzero((length > 0) & (length < size))
    value = np.concatenate([items.of(start, start + size), items.of(words.offsets[short], words.offsets[short + 1])])
    text = np.concatenate([words.text()[start], short])
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def meeting_keys(value: np.ndarray, offsets: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Keys (a row for each non-empty set) under which similar sets meet."""
    first = offsets[:-1][np.diff(offsets) > 0]
    if not len(first):
        return np.zeros((0, HASHES), np.uint64)
    least = np.stack([np.minimum.reduceat(value * seed, first) for seed in _SEED], 1)
    out = np.zeros_like(least)
    for k in range(choice.shape[1]):
        out = mix(out + least[:, choice[:, k]])
    return out + np.arange(HASHES, dtype=np.uint64)


def described(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``rank, body, n_shingles, keys`` for documents as of ``keyed``."""
    choice = combined_hashes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                value, offsets = shingles(texts, size)
                count = np.diff(offsets)
                keys = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(count > 0)]).astype(np.int32) * HASHES),
                    pa.array(meeting_keys(value, offsets, choice).ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(lo, hi - lo) for c in ("rank", "body")), pa.array(count), keys],
                    names=["rank", "body", "n_shingles", "keys"])

    return docs.select("rank", "body", "text").mapInArrow(run, "rank long, body long, n_shingles long, keys array<long>")


def _forest(sets: list[np.ndarray], percent: int, split: int | None) -> list[tuple[int, int]]:
    """Links that connect what similar sets connect.  With ``split``, only
    pairs across that position count."""
    sizes = np.array([len(s) for s in sets])
    grams, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # N-grams of one document overlap with nothing.
    shared = counts > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    row, column = row[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(shared.sum()), FRAGMENT):
        a, b = np.searchsorted(column, [lo, lo + FRAGMENT])
        fragment = np.zeros((len(sets), FRAGMENT), np.float32)
        fragment[row[a:b], column[a:b] - lo] = 1
        overlap += fragment @ fragment.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    if split is not None:
        linked[:split, :split] = linked[split:, split:] = False
    out, open_ = [], np.ones(len(sets), bool)
    while open_.any():
        edge = [int(np.argmax(open_))]
        open_[edge[0]] = False
        while edge:
            at = edge.pop()
            near = np.flatnonzero(linked[at] & open_)
            open_[near] = False
            out += [(at, int(n)) for n in near]
            edge += near.tolist()
    return out


def links(docs: DataFrame, found: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Links ``a, b`` between bodies that connect all similar documents."""
    keys = found.where("n_shingles > 0").groupBy("body").agg(F.first("keys").alias("keys")).select(
        "body", F.explode("keys").alias("key"))
    hub = F.min("body").over(Window.partitionBy("key"))
    family = components(keys.withColumn("hub", hub).where("body != hub").select(
        F.col("body").alias("a"), F.col("hub").alias("b")))
    # Positions within a family cut it into blocks; each pair of blocks is a task's.
    own = Window.partitionBy("component")
    blocks = (family.withColumn("place", F.row_number().over(own.orderBy("node")) - 1)
              .withColumn("n_blocks", F.ceil(F.count("*").over(own) / BLOCK_ROWS).cast("int"))
              .select(F.col("node").alias("body"), "component", F.floor(F.col("place") / BLOCK_ROWS).cast("int").alias("block"),
                      "n_blocks"))
    one = docs.join(found.groupBy("body").agg(F.min("rank").alias("first_rank")), "body").where("rank <= first_rank")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                value, offsets = shingles(texts, size)
                data = value.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(lo, hi - lo) for c in ("body", "component", "block", "n_blocks")),
                     pa.array([data[8 * a:8 * b] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    names=["body", "component", "block", "n_blocks", "grams"])

    members = one.join(blocks, "body").select("body", "text", "component", "block", "n_blocks").mapInArrow(
        sets, "body long, component long, block int, n_blocks int, grams binary")
    members = members.withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)"))).select(
        "body", "grams", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def ended(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).to_pandas().drop_duplicates("body")
            out: list[tuple[int, int]] = []
            for (_, low, high), part in table.groupby(["component", "low", "high"], sort=False):
                body = part["body"].tolist()
                split = int((part["block"] == low).sum()) if low != high else None
                found = _forest([np.frombuffer(g, np.uint64) for g in part["grams"]], percent, split)
                out += [(body[i], body[j]) for i, j in found]
            return pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["a", "b"], dtype="int64"), preserve_index=False)

        last = None
        for batch in batches:
            group = np.stack([batch.column(c).to_numpy() for c in ("component", "low", "high")], 1)
            cut = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
            if last is not None and len(group) and (group[0] != last).any():
                cut = np.append(0, cut)
            at = 0
            for end in cut.tolist():
                held.append(batch.slice(at, end - at))
                yield ended(held)
                held, at = [], end
            if len(group):
                held.append(batch.slice(at))
                last = group[-1]
        if held:
            yield ended(held)

    return (members.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "block", "body")
            .mapInArrow(compare, "a long, b long"))


def grouped(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``rank, body, n_shingles, first``: for each document (as of ``keyed``)
    the rank and body of the first in its group."""
    found = checkpointed(described(docs, size, percent))
    group = components(links(docs, found, size, percent))
    rows = found.select("rank", "body", "n_shingles").join(group, F.col("body") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "body"))
    own = F.struct("rank", "body")
    first = rows.where("n_shingles > 0").groupBy("component").agg(F.min(own).alias("first"))
    return rows.join(first, "component", "left").select(
        "rank", "body", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(own).alias("first"))


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    no_id = F.lit((1 << 63) - 1)
    return grouped(keyed(docs), size, percent).select(
        F.nullif("rank", no_id).alias("doc_id"), "n_shingles", F.nullif("first.rank", no_id).alias("component_id"))


def keep_one(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The first document of each group, with all its columns."""
    found = grouped(keyed(docs), size, percent)
    kept = found.where("rank = first.rank and body = first.body").select(
        F.col("rank").alias("_first_rank"), F.col("body").alias("_first_body")).distinct()
    return (docs.withColumns({"_rank": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
                              "_body": F.xxhash64(F.coalesce("text", F.lit("")))})
            .join(kept, (F.col("_body") == F.col("_first_body")) & (F.col("_rank") == F.col("_first_rank")))
            .dropDuplicates(["_body", "_rank"]).select(*docs.columns))


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents of ``folder``."""
    return similar_documents(read_table(spark, folder, "documents"))
