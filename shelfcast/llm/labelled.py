"""What the text classifiers share: which labelled rows they learn from, and
hashed counts as sparse rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import Texts, texts_of

#: Labelled rows that a model is fitted to at most.
MAX_ROWS = 8000


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, never learned from, on which accuracy is
    measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of all labelled documents to learn from.  Rows without a
    usable label and those held out are left out; of several labels for one
    document the greatest counts."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("label").alias("label")))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled documents, the same
    ones in each run."""
    chosen = usable_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The chosen ids are at most max_rows, so they may be broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


@dataclass
class Rows:
    """Sparse rows: row i has ``values[j]`` in column ``ids[j]`` for j in
    ``offsets[i]:offsets[i + 1]``."""

    ids: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> Rows:
        lengths = np.diff(self.offsets)[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1][rows] - offsets[:-1], lengths)
        return Rows(self.ids[at], self.values[at], offsets)


def counted(text: np.ndarray, ids: np.ndarray, n_texts: int, width: int) -> Rows:
    """How often each id below ``width`` occurs in each text."""
    keys, counts = np.unique(text.astype(np.int64) * width + ids, return_counts=True)
    return Rows((keys % width).astype(np.int32), counts.astype(np.float32),
                np.searchsorted(keys, np.arange(n_texts + 1, dtype=np.int64) * width))


def collect_features(rows: DataFrame, features: Callable[[Texts], Rows]) -> tuple[Rows, np.ndarray]:
    """Features and labels of ``learning_rows``; only features leave the
    tasks, so the driver's share is bounded by their width."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                found = features(texts)
                offsets = pa.array(found.offsets.astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(lo, hi - lo), batch.column("label").slice(lo, hi - lo),
                    pa.ListArray.from_arrays(offsets, pa.array(found.ids, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(found.values, pa.float32()))],
                    names=["doc_id", "label", "ids", "values"])

    table = (rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "label")
             .mapInArrow(extract, "doc_id long, label int, ids array<int>, values array<float>").toArrow())
    table = table.sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return Rows(np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(1, np.int64)), np.zeros(0)
    ids, values = (table.column(c).combine_chunks() for c in ("ids", "values"))
    lengths = ids.value_lengths().to_numpy(zero_copy_only=False)
    return (Rows(ids.flatten().to_numpy(), values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])),
            table.column("label").to_numpy().astype(float))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrated(raw: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into probabilities (logistic,
    by Newton's method, with a weak pull towards slope 1)."""
    slope, shift = 1.0, 0.0
    if len(set(label.tolist())) < 2:
        return slope, shift
    x = np.stack([raw, np.ones(len(raw))], 1)
    for _ in range(steps):
        p = sigmoid(slope * raw + shift)
        pull = np.array([slope - 1.0, 0.0])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1.0, 1e-3])
        step = np.linalg.solve(hessian, x.T @ (p - label) + pull)
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return (slope, shift) if np.isfinite([slope, shift]).all() and slope > 0 else (1.0, 0.0)
