"""Quality classifier: a factorisation machine over hashed words, structure
statistics and lengths.

Pairwise interactions have low rank, so a score takes time linear in the
features: the sum over pairs is half of the squared sum less the sum of
squares.  Null and empty texts get a score from the bias and their (zero)
statistics.  The model reads the text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.labelled import (
    MAX_ROWS, Rows, calibrated, collect_features, counted, held_out, learning_rows, sigmoid,
)
from shelfcast.llm.text_arrays import Texts, sums, texts_of
from shelfcast.llm.text_statistics import text_statistics
from shelfcast.sources.tables import read_table

BUCKETS = 1 << 15
RANK = 8
_UPPER, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_DIGIT[ord("0"):ord("9") + 1] = True
N_STATISTICS = 9
WIDTH = BUCKETS + N_STATISTICS


def features(texts: Texts) -> Rows:
    """Square roots of word shares, then the statistics, all within 0 to 1."""
    found = text_statistics(texts)
    n, words = len(texts), found.n_words.clip(1)
    size = np.diff(texts.offsets).clip(1)
    hashed = counted(found.words.text(), (found.word_hash & np.uint64(BUCKETS - 1)).astype(np.int64), n, BUCKETS)
    statistics = np.stack([
        found.n_symbols / words, sums(_UPPER[texts.data], texts.offsets) / size,
        sums(_DIGIT[texts.data], texts.offsets) / size, found.n_dup_lines / found.n_lines.clip(1),
        found.n_repeat_words / words, np.diff(hashed.offsets) / words, found.word_chars / words / 16,
        np.log1p(found.n_words) / 16, np.log1p(found.n_lines) / 16], 1).clip(0, 1)
    lengths = np.diff(hashed.offsets)
    offsets = np.concatenate([[0], np.cumsum(lengths + N_STATISTICS)])
    ids, values = np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32)
    tail = offsets[1:, None] - N_STATISTICS + np.arange(N_STATISTICS)
    ids[tail], values[tail] = BUCKETS + np.arange(N_STATISTICS), statistics
    at = np.arange(len(hashed.ids)) + N_STATISTICS * hashed.row_of()
    ids[at], values[at] = hashed.ids, np.sqrt(hashed.values / words[hashed.row_of()])
    return Rows(ids, values, offsets)


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    factors: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, rows: Rows) -> np.ndarray:
        out = sums(self.weight[rows.ids] * rows.values, rows.offsets) + self.bias
        for factor in self.factors:
            part = factor[rows.ids] * rows.values
            out += 0.5 * (sums(part, rows.offsets) ** 2 - sums(part * part, rows.offsets))
        return out

    def score(self, rows: Rows) -> np.ndarray:
        return sigmoid(self.slope * self.raw(rows) + self.shift)


def fit(rows: Rows, label: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.1) -> FactorisationMachine:
    """Adaptive gradient steps; every fifth row is kept back to calibrate."""
    random = np.random.default_rng(11)
    model = FactorisationMachine(1.0, np.zeros(WIDTH), random.normal(0, 0.05, (RANK, WIDTH)))
    seen, seen_factors = np.full(WIDTH, 1e-4), np.full((RANK, WIDTH), 1e-4)
    back = np.arange(len(rows)) % 5 == 4
    learn = np.flatnonzero(~back)
    for _ in range(epochs):
        random.shuffle(learn)
        for lo in range(0, len(learn), batch):
            part = rows.take(learn[lo:lo + batch])
            error = (sigmoid(model.raw(part)) - label[learn[lo:lo + batch]]) / len(part)
            hit, where = np.unique(part.ids, return_inverse=True)
            each = error[part.row_of()] * part.values
            slope = np.bincount(where, each, len(hit)) + 1e-6 * model.weight[hit]
            for k in range(RANK):
                own = model.factors[k][part.ids]
                total = sums(own * part.values, part.offsets)[part.row_of()]
                pair = np.bincount(where, each * (total - own * part.values), len(hit)) + 1e-5 * model.factors[k][hit]
                seen_factors[k][hit] += pair**2
                model.factors[k][hit] -= rate * pair / np.sqrt(seen_factors[k][hit])
            seen[hit] += slope**2
            model.weight[hit] -= rate * slope / np.sqrt(seen[hit])
            model.bias -= rate * error.sum()
    if back.any():
        model.slope, model.shift = calibrated(model.raw(rows.take(np.flatnonzero(back))), label[back])
    return FactorisationMachine(model.bias, model.weight.astype(np.float32), model.factors.astype(np.float32),
                                model.slope, model.shift)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FactorisationMachine:
    return fit(*collect_features(learning_rows(docs, labels, "quality", max_rows), features))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo),
                                                  pa.array(model.score(features(texts)))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels")))
