"""Removal of repeated token windows.

A word goes if it lies in a window of 20 consecutive words that also starts
earlier: in a document with a smaller id, or further ahead in its own.  Windows
get Rabin-Karp hashes; Spark counts equal ones, and all but the first of each
merge into maximal intervals.  Texts that are equal as a whole are settled
without windows, and windows whose scout occurs once can't repeat.

Null and empty texts have no words.  Of rows with equal ids and different
texts, the order is that of a hash; rows repeated in full are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.repeats import CHUNK_BYTES, documents_of, first_copies, in_lists, keyed, scouts, suspects
from shelfcast.llm.text_arrays import PrefixHash, Texts, Words, byte_hash, covered, texts_of, words_of
from shelfcast.sources.tables import read_table

SIZE = 20
GRAM = 8


def _scouts(texts: Texts, size: int) -> tuple[Words, PrefixHash, np.ndarray, np.ndarray, np.ndarray]:
    words = words_of(texts)
    items = PrefixHash(byte_hash(texts.data).of(words.start, words.end))
    return words, items, *scouts(items, words.offsets, size, max(1, min(GRAM, size // 2)))


def repeated_windows(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``body, start`` (in words) of every window that isn't the first of its
    kind, in documents as of ``keyed``."""

    def find(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, _, start, scout, value = _scouts(texts, size)
        new = np.ones(len(start), bool)
        new[1:] = scout[1:] != scout[:-1]
        return words.text()[start[new]], value[new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(documents_of, batches):
            rank, body = batch.column("rank").to_numpy(), batch.column("body").to_numpy()
            for lo, hi, texts in texts_of(batch.column("text"), CHUNK_BYTES):
                words, items, start, _, value = _scouts(texts, size)
                start = start[in_lists(value, batch.column("scouts").slice(lo, hi - lo))]
                window, text = items.of(start, start + size), words.text()[start]
                place = start - words.offsets[text]
                order = np.lexsort((place, body[lo:hi][text], rank[lo:hi][text], window))
                window, text, place = window[order], text[order], place[order]
                # Only the first of equal windows in a chunk meets the others.
                later = np.zeros(len(window), bool)
                later[1:] = window[1:] == window[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(np.where(later, text + 1, 0).astype(np.int32)),
                     pa.array(rank[lo:hi][text]), pa.array(body[lo:hi][text]), pa.array(place.astype(np.int32))],
                    names=["window", "lane", "rank", "body", "start"])

    windows = suspects(docs, find).mapInArrow(run, "window long, lane int, rank long, body long, start int")
    # A row repeated in full ties with itself and is still the first.
    earlier = F.rank().over(Window.partitionBy("window", "lane").orderBy("rank", "body", "start"))
    return windows.withColumn("place", earlier).where("lane > 0 or place > 1").select("body", "start")


def remove_repeated(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept``: what stays of each
    document, its words joined by single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c) for c in ("text", "copy", "starts"))
            for text, copy, starts in zip(*columns):
                words = text.as_py().encode().split()
                kept = words
                if copy.as_py() and len(words) >= size:
                    kept = []
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    kept = list(compress(words, ~covered(len(words), at, at + size)))
                kept_text = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(kept_text).hexdigest(), kept_text))
            n_words, n_removed, digest, kept = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    docs = keyed(docs)
    starts = repeated_windows(docs, size).groupBy("body").agg(F.collect_list("start").alias("starts"))
    return (docs.join(first_copies(docs), "body").join(starts, "body", "left")
            .select("doc_id", "text", (F.col("rank") > F.col("first_rank")).alias("copy"), "starts")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated windows take from all documents of ``folder``."""
    return remove_repeated(read_table(spark, folder, "documents")).drop("kept")
