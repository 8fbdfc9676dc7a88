"""Removal of repeated text by suffix sorting.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller id, or further ahead in its own.  Stretches of text that
may repeat meet by the scout (see ``repeats``) that their windows share; the
suffixes there are sorted with hash comparisons, equal neighbours are verified
on their bytes, and all but the first of each are removed.

Null and empty texts have no bytes.  Of rows with equal ids and different
texts, the order is that of a hash; rows repeated in full are one document.  A
task holds the different stretches around one scout; equal ones meet only once
for each chunk of documents.  Around a scout that is too common for one task,
each window meets only windows with the same hash, so these spread over many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.repeats import common_scouts, documents_of, first_copies, in_lists, keyed, scouts, suspects
from shelfcast.llm.suffix_sort import equal_suffixes
from shelfcast.llm.text_arrays import PrefixHash, Texts, byte_hash, covered, mix, texts_of
from shelfcast.sources.tables import read_table

SIZE = 100
GRAM = 32
#: Stretches around one scout that a task may hold: about 5 KB each in the sort.
MOST = 10_000
#: Bytes of texts whose suffixes a task hashes at a time.
CHUNK_BYTES = 1 << 20
#: Stretches in one batch, so that their bytes don't add up.
ROWS = 1 << 16

_STRETCHES = "scout long, lane int, rank long, body long, start int, length int, back int, stretch binary"


def _scouts(texts: Texts, size: int) -> tuple[PrefixHash, np.ndarray, np.ndarray, np.ndarray]:
    items = byte_hash(texts.data)
    return items, *scouts(items, texts.offsets, size, max(1, min(GRAM, size // 2)))


def _text_of(texts: Texts, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, at, "right") - 1


def _stretches(batch: pa.RecordBatch, size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one scout, where that scout repeats.  A window
    whose scout is ``common`` is a run of its own and its own scout."""
    rank, body = batch.column("rank").to_numpy(), batch.column("body").to_numpy()
    for lo, hi, texts in texts_of(batch.column("text"), CHUNK_BYTES):
        items, start, scout, value = _scouts(texts, size)
        # Neighbours mostly share a scout, which is looked up once.
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1])[:len(value)])
        times = np.diff(np.append(first, len(value)))
        hit = np.repeat(in_lists(value[first], batch.column("scouts").slice(lo, hi - lo)), times)
        alone = np.repeat(np.isin(value[first], common), times)[hit]
        start, scout, value = start[hit], scout[hit], value[hit]
        scout[alone], value[alone] = start[alone], items.of(start[alone], start[alone] + size)
        new = np.ones(len(start), bool)
        new[1:] = (scout[1:] != scout[:-1]) | (value[1:] != value[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        end = start[np.append(first[1:], len(start)) - 1] + size if len(first) else start
        start, scout, value = start[first], scout[first], value[first]
        text = _text_of(texts, start)
        place = start - texts.offsets[text]
        key = mix(items.of(start, end) + value) + (scout - start).astype(np.uint64)
        order = np.lexsort((place, body[lo:hi][text], rank[lo:hi][text], key))
        # Of equal stretches in a chunk only the first meets the others.
        later = np.zeros(len(order), bool)
        later[1:] = key[order[1:]] == key[order[:-1]]
        head = order[np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))]
        data = texts.data.tobytes()
        for since in range(0, len(order), ROWS):
            own, first = order[since:since + ROWS], head[since:since + ROWS]
            stretch = [data[a:b] for a, b in zip(start[own].tolist(), end[own].tolist())]
            for i in np.flatnonzero(own != first):
                if stretch[i] == data[start[first[i]]:end[first[i]]]:
                    stretch[i] = None
            lane = np.array([s is None for s in stretch], bool) * (text[own] + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[own].view(np.int64)), pa.array(lane.astype(np.int32)), pa.array(rank[lo:hi][text[own]]),
                 pa.array(body[lo:hi][text[own]]), pa.array(place[own].astype(np.int32)),
                 pa.array((end - start)[own].astype(np.int32)), pa.array((scout - start)[own].astype(np.int32)),
                 pa.array(stretch, pa.binary())], names=[c.split()[0] for c in _STRETCHES.split(", ")])


def _repeats(table: pa.Table, size: int) -> pa.RecordBatch:
    """``body, start, end`` of what repeats earlier text, for rows sorted by
    scout and then document order."""
    column = {c: table.column(c).to_numpy() for c in ("scout", "lane", "rank", "body", "start", "length", "back")}
    gone_from, gone_to = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
    known = column["lane"] > 0
    gone_to[known] = column["length"][known]

    rows = np.flatnonzero(~known)
    stretch = table.column("stretch").combine_chunks().take(pa.array(rows)).cast(pa.large_binary())
    scout, back, length = (column[c][rows] for c in ("scout", "back", "length"))
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    data = np.frombuffer(b"".join(stretch.to_pylist()), np.uint8)
    # Rows repeated in full have one place in the order.
    place = np.zeros(len(rows), np.int64)
    if len(rows):
        place[1:] = np.cumsum(np.any([column[c][rows][1:] != column[c][rows][:-1] for c in ("scout", "rank", "body", "start")], 0))

    # Suffixes of stretches can be equal only if they are as far from the scout.
    group = np.cumsum(np.append(True, scout[1:] != scout[:-1])) if len(rows) else scout
    sole = np.bincount(group, minlength=1)[group] == 1
    windows = np.where(sole, 0, length - size + 1)
    # Stretches that are equal as a whole need no suffixes.
    key = mix(byte_hash(data).of(offsets[:-1], offsets[1:]) + back.astype(np.uint64)) + mix(group.astype(np.uint64))
    _, head, which = np.unique(key, return_index=True, return_inverse=True)
    head = head[which]
    for i in np.flatnonzero((head != np.arange(len(rows))) & ~sole):
        if np.array_equal(data[offsets[i]:offsets[i + 1]], data[offsets[head[i]]:offsets[head[i] + 1]]):
            windows[i] = 0
            if place[i] > place[head[i]]:
                gone_to[rows[i]] = length[i]
    several = np.bincount(group, windows > 0, minlength=1)[group] > 1
    windows = np.where(several, windows, 0)

    owner = np.repeat(np.arange(len(rows)), windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    same_back = group[owner] * (size + 1) + back[owner] - step
    order = np.lexsort((place[owner], same_back))
    owner, step, same_back = owner[order], step[order], same_back[order]
    order, same = equal_suffixes(data, offsets[owner] + step, same_back, size)
    owner, step = owner[order], step[order]
    if len(owner):
        first = np.flatnonzero(~same)
        least = np.repeat(np.minimum.reduceat(place[owner], first), np.diff(np.append(first, len(owner))))
        hit = place[owner] > least
        # All windows of a stretch hold its scout, so their union has no gap.
        upto, since = np.zeros(len(rows), np.int64), np.full(len(rows), 1 << 40)
        np.maximum.at(upto, owner[hit], step[hit] + size)
        np.minimum.at(since, owner[hit], step[hit])
        found = np.flatnonzero(upto)
        gone_from[rows[found]], gone_to[rows[found]] = since[found], upto[found]
    gone = np.flatnonzero(gone_to)
    at = column["start"].astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(column["body"][gone]), pa.array((at + gone_from)[gone]),
                                       pa.array((at + gone_to)[gone])], names=["body", "start", "end"])


def stretches(docs: DataFrame, size: int = SIZE, most: int = MOST) -> DataFrame:
    """Parts of documents (as of ``keyed``) that may repeat; those with one
    ``scout`` and ``lane`` have to meet."""

    def find(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        _, start, scout, value = _scouts(texts, size)
        new = np.ones(len(start), bool)
        new[1:] = scout[1:] != scout[:-1]
        return _text_of(texts, start[new]), value[new]

    def different(texts: Texts) -> np.ndarray:
        items, start, scout, value = _scouts(texts, size)
        first = np.flatnonzero(np.append(True, scout[1:] != scout[:-1])[:len(scout)])
        end = start[np.append(first[1:], len(start)) - 1] + size if len(first) else start
        key = mix(items.of(start[first], end) + value[first]) + (scout - start)[first].astype(np.uint64)
        return value[first][np.unique(key, return_index=True)[1]]

    common = common_scouts(docs, different, most, CHUNK_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(documents_of, batches):
            yield from _stretches(batch, size, common)

    return suspects(docs, find, CHUNK_BYTES).mapInArrow(cut, _STRETCHES)


def repeated_spans(docs: DataFrame, size: int = SIZE, most: int = MOST) -> DataFrame:
    """``body, start, end`` in bytes: parts of documents (as of ``keyed``) that
    repeat earlier text.  They may overlap."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            scout = batch.column("scout").to_numpy()
            # The last scout of a batch may go on in the next.
            whole = int(np.searchsorted(scout, scout[-1])) if len(scout) else 0
            if whole or held and len(scout) and held[-1].column("scout")[-1].as_py() != scout[0]:
                yield _repeats(pa.Table.from_batches([*held, batch.slice(0, whole)]), size)
                held = []
            if len(scout):
                held.append(batch.slice(whole))
        if held:
            yield _repeats(pa.Table.from_batches(held), size)

    return (stretches(docs, size, most).repartition("scout", "lane")
            .sortWithinPartitions("scout", "rank", "body", "start").mapInArrow(compare, "body long, start long, end long"))


def remove_repeated(docs: DataFrame, size: int = SIZE, as_text: bool = False) -> DataFrame:
    """``doc_id, others, n_bytes, n_removed, n_spans, kept_sha256`` and
    ``kept``, the bytes that stay, for each document; ``others`` holds the
    other columns.  With ``as_text``, ``kept`` is text, without the characters
    that a cut splits."""
    kept_as = "string" if as_text else "binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copy, spans in zip(*(batch.column(c) for c in ("text", "copy", "spans"))):
                data = text.as_py().encode()
                kept, n_spans = data, 0
                if copy.as_py() and len(data) >= size:
                    kept, n_spans = b"", 1
                elif spans.is_valid:
                    gone = covered(len(data), spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if as_text else kept))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("others"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "others", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text")))
    docs = keyed(docs, others)
    kinds = docs.schema["others"].dataType.simpleString()
    spans = repeated_spans(docs, size).groupBy("body").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (docs.join(first_copies(docs), "body").join(spans, "body", "left")
            .select("doc_id", "others", "text", (F.col("rank") > F.col("first_rank")).alias("copy"), "spans")
            .mapInArrow(run, f"doc_id long, others {kinds}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept {kept_as}"))


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` less the text that repeats.  Documents with nothing left are
    dropped, a null text becomes an empty one, and ``n_chars`` is kept right."""
    found = remove_repeated(docs, size, as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    others = {c: F.col("others")[c] for c in docs.columns if c not in ("doc_id", "text")}
    if "n_chars" in others:
        others["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept"), **others}
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated text takes from all documents of ``folder``."""
    return remove_repeated(read_table(spark, folder, "documents")).drop("others", "kept")
