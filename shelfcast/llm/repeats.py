"""Finding where long sequences repeat across documents without comparing all
of their windows.

Every window of ``size`` items holds ``size - gram + 1`` short grams; the one
with the least hash is its scout.  Equal windows have equal scouts, and
neighbouring windows mostly share one, so a document has few.  Scouts that occur
in one text only rule their windows out; all others are looked at in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import PrefixHash, Texts, texts_of, windows_of

_LOW = np.uint64(0xFFFFFFFF)
CHUNK_BYTES = 4 << 20
#: One in so many texts tells which scouts are common.
SHARE = 16


def keyed(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id, text`` and ``others`` with ``rank``, the place of a document among all (a
    missing id comes last), and ``body``, a hash of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("rank"),
                       F.xxhash64(text).alias("body"), text.alias("text"), *(c.alias("others") for c in others))


def first_copies(docs: DataFrame) -> DataFrame:
    """For each text the rank of the first document with it."""
    return docs.groupBy("body").agg(F.min("rank").alias("first_rank"))


def documents_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with rows repeated in full only once: they are one document,
    so none of them is a later copy of another."""
    keys = np.stack([batch.column("rank").to_numpy(), batch.column("body").to_numpy()])
    first = np.unique(keys, axis=1, return_index=True)[1]
    return batch if len(first) == len(batch) else batch.take(pa.array(np.sort(first)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def scouts(items: PrefixHash, offsets: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the position of each one's scout (the leftmost
    of equals), and the scout's hash."""
    start = windows_of(offsets, size)
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    at = np.arange(int(offsets[-1]) - gram + 1)
    value = items.of(at, at + gram)
    least = _least((value & ~_LOW) | at.astype(np.uint64), size - gram + 1)
    scout = (least[start] & _LOW).astype(np.int64)
    return start, scout, value[scout]


def _rows_of_chunk(body: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``scout, body, lane`` for the scouts of a chunk of documents.

    In lane 0 a scout meets those of other chunks.  Two bodies are enough to
    tell there that it repeats; what else is known to repeat within the chunk
    gets lanes of its own, so a very common scout doesn't gather in one task."""
    order = np.lexsort((body, value))
    value, body = value[order], body[order]
    new_value = np.ones(len(value), bool)
    new_value[1:] = value[1:] != value[:-1]
    new = new_value.copy()
    new[1:] |= body[1:] != body[:-1]
    first = np.flatnonzero(new)
    twice = np.diff(np.append(first, len(value))) > 1
    value, body, new_value = value[first], body[first], new_value[first]
    place = np.arange(len(value)) - np.flatnonzero(new_value)[np.cumsum(new_value) - 1]
    lane = np.where(place < 2, 0, (body.view(np.uint64) >> np.uint64(34)).astype(np.int64) + 1)
    again = np.flatnonzero(twice & (place < 2))
    return (np.append(value, value[again]).view(np.int64), np.append(body, body[again]),
            np.append(lane, np.ones(len(again), np.int64)).astype(np.int32))


def repeated_scouts(docs: DataFrame, find: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
                    chunk: int = CHUNK_BYTES) -> DataFrame:
    """``body, scouts``: for each text its scouts that another text has too, or
    that it holds twice.  ``find`` gives the text index and hash of each, for
    about ``chunk`` bytes of texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body = batch.column("body").to_numpy()
            for lo, hi, texts in texts_of(batch.column("text"), chunk):
                text, value = find(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in _rows_of_chunk(body[lo:hi][text], value)], names=["scout", "body", "lane"])

    found = docs.select("body", "text").mapInArrow(run, "scout long, body long, lane int")
    meeting = Window.partitionBy("scout", "lane")
    return (found.withColumn("repeats", (F.col("lane") > 0) | (F.min("body").over(meeting) != F.max("body").over(meeting)))
            .where("repeats").groupBy("body").agg(F.collect_set("scout").alias("scouts")))


def common_scouts(docs: DataFrame, find: Callable[[Texts], np.ndarray], most: int, chunk: int = CHUNK_BYTES) -> np.ndarray:
    """Scouts that come about ``most`` times or more, as ``find`` gives them.

    A share of the texts is enough to tell: how work is dealt depends on this, but
    no result does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in texts_of(batch.column("text"), chunk):
                value, times = np.unique(find(texts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times)], names=["scout", "times"])

    found = (docs.where(F.pmod("body", F.lit(SHARE)) == 0).select("text").mapInArrow(run, "scout long, times long")
             .groupBy("scout").agg(F.sum("times").alias("times")).where(F.col("times") * SHARE >= most))
    return np.array([r.scout for r in found.select("scout").collect()], np.int64).view(np.uint64)


def suspects(docs: DataFrame, find: Callable[[Texts], tuple[np.ndarray, np.ndarray]], chunk: int = CHUNK_BYTES) -> DataFrame:
    """First documents of each text that has repeated scouts, with these.

    All columns of ``docs`` come along, and no rank is less than the first:
    so this join and a caller's own with ``first_copies`` share one shuffle of
    the texts."""
    return (docs.join(first_copies(docs), "body").where(F.col("rank") <= F.col("first_rank"))
            .join(repeated_scouts(docs, find, chunk), "body").select(*docs.columns, "scouts"))


def in_lists(value: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which of the hashes are in any of the lists.  A scout that repeats does
    so in every text, so the lists of a chunk may be pooled."""
    return np.isin(value.view(np.int64), lists.flatten().to_numpy())
