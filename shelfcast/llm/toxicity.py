"""Toxicity: a convolutional classifier over hashed words.

Each word is a run of letters in lower case; its embedding is the sum of those
of the hashed word and of its hashed beginnings, so forms of one stem are alike.
Filters one, two and three words wide slide over the whole text; the greatest response
of each enters a logistic output, so one passage in a long text is enough.
Scores never depend on the language; the threshold that ``flagged`` uses is
calibrated by language.  Null and empty texts get the score of no response.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.labelled import calibrated, held_out, sigmoid, usable_labels
from shelfcast.llm.text_arrays import Texts, byte_hash, split_where, texts_of
from shelfcast.sources.tables import read_table

BUCKETS = 1 << 20
EMBEDDING = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Words in a learning batch: of long texts it has fewer.
BATCH_WORDS = 32_000
#: Bytes of a word's beginnings that have embeddings.
STEMS = (4, 6)
PARTS = 1 + len(STEMS)
#: What a smaller share of the learning texts holds has no embedding of its own:
#: copies of one text would make it look telling.
MIN_SHARE = 0.0025
THRESHOLD = 0.7
#: Labelled texts that one task learns from, about.
PART_TEXTS = 8000
#: Hashed words, labels and languages of some texts.
Part = tuple[list[np.ndarray], np.ndarray, list[str | None]]
#: Weights, their summed squared slopes, the random generator, and how many parts were added up.
State = tuple[dict, dict, np.random.Generator, int]
_GAP = np.ones(256, bool)
_GAP[ord("a"):ord("z") + 1] = False
_GAP[0x80:] = False


def word_ids(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each word the hashes of its parts (a row; 0 is kept for padding),
    and the bounds of texts in words."""
    texts = texts.lower()
    words = split_where(texts, _GAP[texts.data])
    hashes = byte_hash(texts.data)
    parts = [hashes.of(words.start, np.minimum(words.end, words.start + n)) + np.uint64(n) for n in STEMS]
    ids = np.stack([hashes.of(words.start, words.end), *parts], 1) % np.uint64(BUCKETS - 1)
    return ids.astype(np.int32) + 1, words.offsets


@dataclass
class ToxicityModel:
    """``place`` gives the row of ``embedding`` for each hashed word; row 0, for
    padding and for words without an embedding, is zero."""

    place: np.ndarray
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def raw(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores before calibration.  Padding ends each text, and filters that
        start there respond with zero, so none reaches into the next text."""
        n, pad = len(offsets) - 1, max(WIDTHS) - 1
        if not n:
            return np.zeros(0)
        vectors = np.zeros((len(ids) + pad * (n + 1), EMBEDDING), np.float32)
        at = np.arange(len(ids)) + pad * np.repeat(np.arange(n), np.diff(offsets))
        vectors[at] = sum(self.embedding[self.place[ids[:, k]]] for k in range(PARTS))
        first, size = offsets[:-1] + pad * np.arange(n), len(ids) + pad * n
        padding, best = np.ones(size, bool), []
        padding[at] = False
        for w in WIDTHS:
            response = sum(vectors[j:j + size] @ self.filters[w][j] for j in range(w))
            response[padding] = 0
            best.append(np.maximum.reduceat(response, first, axis=0))
        return np.maximum(np.concatenate(best, 1) + self.filter_bias, 0) @ self.output + self.bias

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.raw(*word_ids(texts)) + self.shift)


def _occurrences(part: Part) -> np.ndarray:
    """In how many texts of either label each hashed word stands."""
    seen_by = np.zeros((2, BUCKETS), np.int32)
    for i, t in enumerate(part[0]):
        if i % 5 != 4:
            seen_by[int(part[1][i]), np.unique(t)] += 1
    return seen_by


def _places(known: np.ndarray) -> np.ndarray:
    """For each hashed word its row among the embeddings of the ``known`` ones, or 0."""
    place = np.zeros(BUCKETS, np.int32)
    place[known] = np.arange(1, len(known) + 1)
    return place


def _epoch(part: Part, known: np.ndarray, state: State, batch: int, rate: float) -> State:
    """The state after one pass over the texts of ``part``, in the precision of ``state``."""
    texts, label, _ = part
    place = _places(known)
    values, seen, random, _ = deepcopy(state)
    table, table_seen = values["table"], seen["table"]
    filters = {w: values[w] for w in WIDTHS}
    filter_bias, output, bias = values["filter_bias"], values["output"], values["bias"]

    def step(name, value, slope):
        seen[name] += slope**2
        value -= rate * slope / np.sqrt(seen[name])

    learn = np.flatnonzero(np.arange(len(texts)) % 5 != 4)
    sizes = np.array([len(t) for t in texts], np.int64)
    # Texts of like length share a batch, so that little is padding.
    order = learn[np.argsort(sizes[learn] + random.integers(0, 20, len(learn)), kind="stable")]
    parts, at = [], 0
    while at < len(order):
        longest = sizes[order[min(at + batch, len(order)) - 1]]
        parts.append(order[at:at + int(np.clip(BATCH_WORDS // (longest + 1), 1, batch))])
        at += len(parts[-1])
    random.shuffle(parts)
    for part in parts:
        grid = np.zeros((len(part), sizes[part].max() + max(WIDTHS), PARTS), np.int32)
        for i, t in enumerate(part):
            grid[i, :sizes[t]] = place[texts[t]]
        embedded = table[grid].sum(2)
        length, at, best = grid.shape[1] - max(WIDTHS) + 1, [], []
        for w in WIDTHS:
            response = sum(embedded[:, j:j + length] @ filters[w][j] for j in range(w))
            at.append(response.argmax(1))
            best.append(np.take_along_axis(response, at[-1][:, None], 1)[:, 0])
        hidden = np.concatenate(best, 1) + filter_bias
        active = np.maximum(hidden, 0)
        error = (sigmoid(active @ output + bias) - label[part]) / len(part)
        back = error[:, None] * output * (hidden > 0)
        ids, slopes = [], []
        for i, w in enumerate(WIDTHS):
            own, rows = back[:, i * FILTERS:(i + 1) * FILTERS], np.arange(len(part))[:, None]
            change = np.zeros_like(filters[w])
            for j in range(w):
                word = grid[rows, at[i] + j]
                change[j] = np.einsum("bf,bfe->ef", own, table[word].sum(2))
                slope = own[:, :, None] * filters[w][j].T
                for k in range(PARTS):
                    ids.append(word[:, :, k].ravel())
                    slopes.append(slope.reshape(-1, EMBEDDING))
            step(w, filters[w], change)
        hit, where = np.unique(np.concatenate(ids), return_inverse=True)
        slope = np.concatenate(slopes)
        total = np.stack([np.bincount(where, slope[:, e], len(hit)) for e in range(EMBEDDING)], 1)
        total *= (hit > 0)[:, None]
        table_seen[hit] += total**2
        table[hit] -= rate * total / np.sqrt(table_seen[hit])
        step("output", output, active.T @ error + 1e-4 * output)
        step("filter_bias", filter_bias, back.sum(0))
        step("bias", bias, error.sum(keepdims=True))
    return values, seen, random, 1


def _added(a: State, b: State) -> State:
    return *({k: x[k] + y[k] for k in x} for x, y in zip(a[:2], b[:2])), a[2], a[3] + b[3]


def _kept_back(part: Part, model: ToxicityModel) -> Counter:
    """How many texts kept back have each language, label and score."""
    texts, label, lang = part
    rest = range(4, len(texts), 5)
    if not rest:
        return Counter()
    raw = model.raw(np.concatenate([texts[i] for i in rest]), np.cumsum([0, *(len(texts[i]) for i in rest)]))
    return Counter((lang[i] or "", int(label[i]), round(float(x), 3)) for i, x in zip(rest, raw))


def fit(texts: list[np.ndarray], label: np.ndarray, lang: list[str | None], epochs: int = 10, batch: int = 32,
        rate: float = 0.05) -> ToxicityModel:
    """``fit_parts`` on texts that are all here."""
    return fit_parts(lambda task, add: task((texts, label, lang)), len(texts), epochs, batch, rate)


def fit_parts(over_parts: Callable, n_texts: int, epochs: int = 10, batch: int = 32, rate: float = 0.05) -> ToxicityModel:
    """Adaptive gradient steps through the greatest responses; every fifth
    text is kept back to calibrate scores and thresholds.

    ``over_parts(task, add)`` runs a task on each part of the texts and adds up what
    they return.  In each epoch all parts start from the same model, and the next one
    starts from the mean of theirs.

    Only greatest responses pass gradients on, so embeddings start with the
    words' log odds of standing in a toxic text as their first component."""
    random = np.random.default_rng(5)
    seen_by = over_parts(_occurrences, np.add)
    seen_in = seen_by.sum(0)
    seen_in[0] = 0
    known = np.flatnonzero(seen_in >= max(2, MIN_SHARE * n_texts)).astype(np.int32)
    table = random.normal(0, 0.3, (len(known) + 1, EMBEDDING))
    share = (seen_by + 1) / (seen_by.max(1, keepdims=True) + 2)
    table[1:, 0] = np.log(share[1] / share[0])[known] / PARTS
    table[0] = 0
    values = {"table": table} | {w: random.normal(0, 0.4, (w, EMBEDDING, FILTERS)) for w in WIDTHS}
    for w in WIDTHS:
        values[w][:, 0] = np.abs(values[w][:, 0])
    values |= {"filter_bias": np.zeros(len(WIDTHS) * FILTERS), "output": random.normal(0, 0.3, len(WIDTHS) * FILTERS),
               "bias": np.array([-2.0])}
    # Each part sends its weights in each epoch: with many parts, short floats halve what is moved.
    precision = np.float32 if n_texts > PART_TEXTS else np.float64
    values = {k: v.astype(precision) for k, v in values.items()}
    state = values, {k: np.full(v.shape, 1e-3, precision) for k, v in values.items()}, random, 1
    for _ in range(epochs):
        values, seen, random, n = over_parts(partial(_epoch, known=known, state=state, batch=batch, rate=rate), _added)
        state = {k: v / n for k, v in values.items()}, {k: v / n for k, v in seen.items()}, random, 1
    values = state[0]
    model = ToxicityModel(_places(known), values["table"].astype(np.float32), {w: values[w].astype(np.float32) for w in WIDTHS},
                          values["filter_bias"], values["output"], float(values["bias"][0]))
    if found := sorted(over_parts(partial(_kept_back, model=model), Counter.__add__).items()):
        times = [n for _, n in found]
        spoken, label, raw = (np.repeat(np.array(x), times) for x in zip(*(key for key, _ in found)))
        model.slope, model.shift = calibrated(raw, label)
        scores = sigmoid(model.slope * raw + model.shift)
        for name in np.unique(spoken):
            model.thresholds[str(name)] = best_threshold(scores[spoken == name], label[spoken == name])
    return model


def best_threshold(scores: np.ndarray, label: np.ndarray, least: int = 10) -> float:
    """The threshold with the fewest errors, the nearest to the common one on
    a tie; with under ``least`` rows of either label, the common one."""
    if min((label == 1).sum(), (label == 0).sum()) < least:
        return THRESHOLD
    grid = np.round(np.arange(0.3, 0.96, 0.05), 2)
    errors = [((scores >= t) != (label == 1)).sum() for t in grid]
    return float(min(zip(errors, np.abs(grid - THRESHOLD), grid))[2])


def with_lang(docs: DataFrame) -> DataFrame:
    """``doc_id, text, lang``; the language is null if the table has none."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lang.cast("string").alias("lang"))


def train(docs: DataFrame, labels: DataFrame, part_texts: int = PART_TEXTS) -> ToxicityModel:
    """Fit to all labelled texts, dealt to tasks of about ``part_texts``; only
    weights and counts leave these."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                ids, offsets = word_ids(texts)
                lists = pa.array([ids[a:b].astype(np.int32).tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(lo, hi - lo) for c in ("doc_id", "lang", "label")), lists],
                    names=["doc_id", "lang", "label", "ids"])

    def part(rows: Iterator) -> Iterator[Part]:
        if rows := sorted(rows, key=attrgetter("doc_id")):
            yield ([np.frombuffer(r.ids, np.int32).reshape(-1, PARTS) for r in rows], np.array([r.label for r in rows], float),
                   [r.lang for r in rows])

    docs, chosen = with_lang(docs), usable_labels(labels, "toxic")
    n = docs.join(chosen, "doc_id").count()
    if not n:
        return fit([], np.zeros(0), [])
    # Texts and labels are dealt to the parts together and meet there: texts move once and their longer hashes never.
    n_parts = -(-n // part_texts)
    dealt = (docs.where(~held_out(F.col("doc_id"))).withColumn("is_text", F.lit(True))
             .unionByName(chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "label"), allowMissingColumns=True)
             .repartition(n_parts, "doc_id"))
    rows = dealt.withColumn("label", F.max("label").over(Window.partitionBy("doc_id"))).where("is_text AND label IS NOT NULL")
    texts = rows.mapInArrow(hashed, "doc_id long, lang string, label int, ids binary").rdd
    parts = texts.coalesce(n_parts).mapPartitions(part).persist(StorageLevel.MEMORY_AND_DISK)
    # A core adds up what its own parts return, so what is moved in an epoch doesn't grow with the texts.
    cores = docs.sparkSession.sparkContext.defaultParallelism

    def over_parts(task: Callable, add: Callable):
        few = cores <= 16 and task is not _occurrences
        return parts.map(task).coalesce(cores).treeReduce(add, depth=1 if few else 2)

    model = fit_parts(over_parts, n)
    parts.unpersist()
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted, flagged`` for every document:
    ``predicted`` uses the common threshold, ``flagged`` that of the
    document's language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in texts_of(batch.column("text")):
                scores = model.score(texts)
                least = [model.thresholds.get(x or "", THRESHOLD) for x in batch.column("lang").slice(lo, hi - lo).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(scores), pa.array(scores >= np.array(least))],
                    names=["doc_id", "score", "flagged"])

    scored = with_lang(docs).mapInArrow(
        run, "doc_id long, score double, flagged boolean")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "flagged")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels")))
