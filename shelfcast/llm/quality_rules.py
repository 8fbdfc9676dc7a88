"""Quality rules: fixed count rules, then a calibrated logistic regression
over hashed words and character trigrams.

A document is dropped if it has under 50 words, if more than half of its words
lie in repeated three-word windows, or if the model gives it too low a
probability of good quality.  Null and empty texts have no words and are
dropped.  The model reads the text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.labelled import MAX_ROWS, Rows, calibrated, collect_features, counted, learning_rows, sigmoid
from shelfcast.llm.text_arrays import Texts, byte_hash, sums, texts_of, words_of
from shelfcast.llm.text_statistics import TextStatistics, text_statistics
from shelfcast.sources.tables import read_table

BUCKETS = 1 << 15
MIN_WORDS = 50
#: A document stays if its probability of good quality is at least this.
MIN_QUALITY = 0.3

COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, probability double")


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams within texts, and where they start."""
    data = texts.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    inside = np.ones(len(code), bool)
    for back in (1, 2):
        edge = texts.offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    kept = np.zeros(len(code) + 1, np.int64)
    np.cumsum(inside, out=kept[1:])
    return (code[inside] >> np.uint32(17)).astype(np.int32), kept[np.minimum(texts.offsets, len(code))]


def _buckets(word_hash: np.ndarray) -> np.ndarray:
    return (word_hash & np.uint64(BUCKETS - 1)).astype(np.int32)


def features(texts: Texts) -> Rows:
    """Shares of each hashed word and trigram, side by side."""
    words = words_of(texts)
    gram, at = _trigrams(texts)
    n = len(texts)
    text = np.concatenate([words.text(), np.repeat(np.arange(n), np.diff(at))])
    ids = np.concatenate([_buckets(byte_hash(texts.data).of(words.start, words.end)), gram + BUCKETS])
    rows = counted(text, ids, n, 2 * BUCKETS)
    total = np.stack([np.diff(words.offsets), np.diff(at)]).clip(1)
    rows.values = (rows.values / total[(rows.ids >= BUCKETS).astype(int), rows.row_of()]).astype(np.float32)
    return rows


@dataclass
class QualityModel:
    word_weight: np.ndarray
    gram_weight: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, texts: Texts, word_hash: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        gram, at = _trigrams(texts)
        return (sums(self.word_weight[_buckets(word_hash)], word_offsets) / np.diff(word_offsets).clip(1)
                + sums(self.gram_weight[gram], at) / np.diff(at).clip(1) + self.bias)

    def probability(self, texts: Texts, found: TextStatistics) -> np.ndarray:
        return sigmoid(self.slope * self.raw(texts, found.word_hash, found.words.offsets) + self.shift)


def fit(rows: Rows, label: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.5) -> QualityModel:
    """Logistic regression by adaptive gradient steps; every fifth row is kept
    back to calibrate probabilities.  Without rows the model keeps all."""
    weight, seen = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-6)
    bias, order = 2.0, np.random.default_rng(7)
    back = np.arange(len(rows)) % 5 == 4
    learn = np.flatnonzero(~back)
    for _ in range(epochs):
        order.shuffle(learn)
        for lo in range(0, len(learn), batch):
            part = rows.take(learn[lo:lo + batch])
            error = sigmoid(sums(weight[part.ids] * part.values, part.offsets) + bias) - label[learn[lo:lo + batch]]
            slope = np.bincount(part.ids, error[part.row_of()] * part.values, 2 * BUCKETS) / len(part)
            hit = np.flatnonzero(slope)
            seen[hit] += slope[hit] ** 2
            weight[hit] -= rate * slope[hit] / np.sqrt(seen[hit])
            bias -= 0.1 * error.mean()
    model = QualityModel(weight[:BUCKETS].astype(np.float32), weight[BUCKETS:].astype(np.float32), bias)
    if back.any():
        rest = rows.take(np.flatnonzero(back))
        model.slope, model.shift = calibrated(sums(weight[rest.ids] * rest.values, rest.offsets) + bias, label[back])
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    model = fit(*collect_features(learning_rows(docs, labels, "quality", max_rows), features))
    # Memory of the collected rows would stay with the driver.
    pa.default_memory_pool().release_unused()
    return model


def _judge(texts: Texts, model: QualityModel):
    found = text_statistics(texts)
    failed = (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > 50 * found.n_words)
    quality = model.probability(texts, found)
    return found, failed, ~failed & (quality >= MIN_QUALITY), quality


def assess(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document with its counts and whether it is kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                found, failed, kept, quality = _judge(texts, model)
                counts = (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), *(pa.array(c, pa.int64()) for c in counts),
                     pa.array(failed), pa.array(kept), pa.array(quality)],
                    names=[c.split()[0] for c in COLUMNS.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, COLUMNS)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_judge(texts, model)[2] for _, _, texts in texts_of(batch.column("text"))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    return assess(docs, train(docs, read_table(spark, folder, "labels")))
