"""Phrases whose words come together more often than by chance, per language.

Texts are cut into pieces at punctuation and line ends.  Each word starts a
window of up to five words of its piece; its columns are the words that lead on
from there, padded with nulls.  Only these longest windows are counted.  A
rollup over the columns then sums them to the counts of all shorter phrases,
single words and the language.

A pair of words that is too rare for a candidate pads the windows from there on,
so most of them come down to a word.  Which pairs are frequent is told to the
tasks by a bitmap of fixed size: a rare pair that shares the bit of a frequent
one costs a few more windows and changes no count that matters.

Null texts are empty, a null language is ``und``.  Repeated rows count each; ids
don't matter.  A long text is taken in parts that end at punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.checkpoints import checkpointed
from shelfcast.llm.text_arrays import Texts, byte_hash, mix, split_where, texts_of
from shelfcast.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
CHUNK_BYTES = 4 << 20
#: Bits of the map of frequent pairs: 8 MB.
PAIR_BITS = 1 << 26
_ROW_BITS = 1 << 15

_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _STOPS.copy()
_GAPS[[0x20, 0x09]] = True


def _parts(texts: Texts, most: int) -> Iterator[tuple[int, int, Texts]]:
    """``texts`` as it is or, if it is one long text, in parts of about ``most``
    bytes that end at stops; with the first and last text of each."""
    if len(texts) > 1 or len(texts.data) <= most:
        yield 0, len(texts), texts
        return
    stops = np.flatnonzero(_STOPS[texts.data]) + 1
    at = 0
    while at < len(texts.data):
        k = int(np.searchsorted(stops, at + most, "right"))
        end = int(stops[k - 1]) if k and stops[k - 1] > at else int(stops[k]) if k < len(stops) else len(texts.data)
        yield 0, 1, Texts(texts.data[at:end], np.array([0, end - at]))
        at = end


class _Chunk:
    """Words of some texts: a code for each, what the codes stand for, and
    whether the next word is in the same piece."""

    def __init__(self, texts: Texts, lang: pa.Array):
        texts = texts.lower()
        words = split_where(texts, _GAPS[texts.data])
        lengths = words.end - words.start
        self._offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = texts.data[~_GAPS[texts.data]]
        coded = pa.LargeStringArray.from_buffers(
            len(lengths), pa.py_buffer(self._offsets.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        self.code = coded.indices.to_numpy()
        self.words = coded.dictionary
        text = words.text()
        piece = np.cumsum(_STOPS[texts.data])[words.start] + text if len(text) else text
        self.joined = np.zeros(len(piece), bool)
        self.joined[:-1] = piece[1:] == piece[:-1]
        lang = lang.dictionary_encode()
        self.lang, self.langs = lang.indices.to_numpy()[text], lang.dictionary

    def pairs(self) -> np.ndarray:
        """Hash of each word, the next one and the language."""
        def hashes(values: pa.Array) -> np.ndarray:
            if not len(values):
                return np.zeros(0, np.uint64)
            _, offsets, data = values.cast(pa.large_string()).buffers()
            offsets = np.frombuffer(offsets, np.int64)[:len(values) + 1]
            return byte_hash(np.frombuffer(data or b"", np.uint8)).of(offsets[:-1], offsets[1:])

        value = hashes(self.words)[self.code]
        return mix(value[:-1] * np.uint64(3) + np.append(value, value[:0])[1:] + mix(hashes(self.langs))[self.lang[:-1]])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        for lo, hi, texts in texts_of(batch.column("text"), CHUNK_BYTES):
            for first, last, part in _parts(texts, CHUNK_BYTES):
                chunk = _Chunk(part, batch.column("lang").slice(lo + first, last - first))
                if len(chunk.code):
                    yield chunk


def frequent_pairs(docs: DataFrame, min_count: int = MIN_COUNT) -> np.ndarray:
    """Map of the bits that pairs of words with ``min_count`` occurrences have.

    Pairs are counted by a hash, so none is missed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            pair, times = np.unique(chunk.pairs()[chunk.joined[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(times)], names=["pair", "times"])

    bit = F.pmod("pair", F.lit(PAIR_BITS))
    rows = (docs.mapInArrow(run, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
            .where(F.col("times") >= min_count)
            .groupBy(F.floor(bit / _ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % _ROW_BITS).alias("bits")))
    found = np.zeros((PAIR_BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        found[row.row] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def windows(docs: DataFrame, pairs: np.ndarray, size: int = MAX_WORDS) -> DataFrame:
    """``lang, w1, w2, .., times``: the longest window from each word on, padded
    with nulls from the end of its piece or a rare pair on."""
    columns = [f"w{k + 1}" for k in range(size)]
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for chunk in _chunks(batches):
            bit = chunk.pairs() % np.uint64(PAIR_BITS)
            goes_on = chunk.joined.copy()
            goes_on[:-1] &= (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            lead, open_ = {"lang": chunk.lang, "w1": chunk.code}, np.ones(len(chunk.code), bool)
            for k in range(1, size):
                open_ = open_ & np.append(goes_on[k - 1:], np.zeros(k - 1, bool))[:len(open_)]
                lead[columns[k]] = np.where(open_, np.append(chunk.code[k:], np.full(k, -1, np.int32))[:len(open_)], -1)
            found = pa.table(lead).group_by(["lang", *columns], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            spelt = [chunk.words.take(pa.array(c, mask=c < 0)) for c in (found.column(c).to_numpy() for c in columns)]
            yield pa.RecordBatch.from_arrays(
                [chunk.langs.take(found.column("lang").combine_chunks()), *(w.cast(pa.string()) for w in spelt),
                 found.column("count_all").combine_chunks()], names=["lang", *columns, "times"])

    kinds = ", ".join(f"{c} string" for c in ["lang", *columns])
    return docs.mapInArrow(run, f"{kinds}, times long").groupBy("lang", *columns).agg(F.sum("times").alias("times"))


def phrase_counts(docs: DataFrame, size: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, phrase, times`` of all phrases of up to ``size`` words
    with ``min_count`` occurrences; the phrase of no words counts all words."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    columns = [f"w{k + 1}" for k in range(size)]
    summed = windows(docs, frequent_pairs(docs, min_count), size).rollup("lang", *columns).agg(
        F.sum("times").alias("times"), F.grouping_id().alias("rolled"))
    # The columns summed over are the last ones; each is a bit of ``rolled``.
    words = F.lit(size) - F.length(F.regexp_replace(F.bin("rolled"), "0", ""))
    last = F.element_at(F.array(F.lit(""), *columns), (words + 1).cast("int"))
    return (summed.withColumn("words", words)
            .where((F.col("words") == 0) | (F.col("words") > 0) & last.isNotNull() & (F.col("times") >= min_count))
            .select("lang", "words", F.concat_ws(" ", *columns).alias("phrase"), "times"))


def collocations(docs: DataFrame, size: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 percent: int = 100) -> DataFrame:
    """The first ``top`` phrases of each language by score: how many times more
    often a phrase occurs than its two parts would meet by chance, times 1000.

    The cut that gives the lowest score counts.  A phrase goes if a longer one
    holds it and has ``percent`` of its occurrences or more."""
    counts = checkpointed(phrase_counts(docs, size, min_count))
    candidates = counts.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("w"), "words", F.col("times").alias("a"))
    shorter = F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: F.array_join(F.slice("w", at, n), " ")))
    inside = (candidates.where("words > 2").select("lang", F.explode(F.flatten(shorter)).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (candidates.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(percent) * F.col("a"))))

    def parts(name: str, times: str) -> DataFrame:
        return counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))

    exact = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = (kept.select("lang", "phrase", "w", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumns({"left": F.array_join(F.slice("w", 1, F.col("k")), " "),
                          "right": F.array_join(F.slice("w", F.col("k") + 1, size), " ")})
            .join(parts("left", "l"), ["lang", "left"]).join(parts("right", "r"), ["lang", "right"])
            .join(counts.where("words = 0").select("lang", F.col("times").alias("n")), "lang")
            .withColumns({"over": F.lit(1000).cast("decimal(38,0)") * exact("a") * exact("n"), "under": exact("l") * exact("r")})
            .withColumn("score", F.expr("over div under")))
    best = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations in all documents of ``folder``."""
    return collocations(read_table(spark, folder, "documents"))
