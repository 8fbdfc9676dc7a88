"""Best-fit packing of tokenized documents into sequences of fixed capacity.

A document is its token ids and one end id.  Only documents longer than a
sequence are cut, into full pieces and a rest.  Within a task, pieces above a
third of the capacity come first: at most two of them share a sequence, so they
are matched greedily, each longest one with the longest that still fits.
Smaller pieces then go, longest first, where they leave the smallest gap.

Null and empty texts are documents of the end id alone.  Rows with equal ids
are packed each on its own.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
#: Documents for each packing task: few enough to hold, and so many that the
#: last sequences of a task, which may stay half empty, don't count.
GROUP_ROWS = 100_000
#: Fewer where a task holds their ids too.
GROUP_ROWS_WITH_IDS = 10_000
CACHED_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Western European letters, then punctuation that starts no contraction.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&|]*)")


class WordEncoder:
    """Token ids (little-endian, four bytes each) of texts.

    For tokenizers that lower the case, drop white space and never join a run of
    letters with what is beside it: then words can be encoded one by one, and
    those seen before are looked up."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        # How the model's vocabulary spells letters beyond ASCII.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100) if chr(c).isalpha()}
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._ends: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[bytes]) -> None:
        others, known, ends = [], self._known, self._ends
        for word in words:
            plain = _PLAIN.fullmatch(word.decode())
            if not plain:
                others.append(word)
                continue
            letters, end = plain.groups()
            letters = letters.lower()
            stem = letters.encode()
            if stem not in known:
                spelt = letters if len(stem) == len(letters) else letters.translate(self._spelling)
                ids = [t.id for t in self._model.tokenize(spelt)]
                known[stem] = struct.pack(f"<{len(ids)}I", *ids)
            if end not in ends:
                ends[end] = self._encode([end.encode()])[0]
            known[word] = known[stem] + ends[end]
        if others:
            known.update(zip(others, self._encode(others)))

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        for text in texts:
            words = (text or b"").split()
            new = set(words).difference(self._known)
            if len(self._known) + len(new) > CACHED_WORDS:
                self._known, self._ends, new = {}, {"": b""}, set(words)
            self._learn(list(new))
            yield b"".join(map(self._known.__getitem__, words))


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
           with_ids: bool = False) -> DataFrame:
    """Each document cut into pieces of at most ``capacity`` ids; the ids
    themselves, as bytes, only on request."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.large_binary())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(x.as_py() for x in texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)][:5 + with_ids],
                                             names=names[:5 + with_ids])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, PIECES + (", ids binary" if with_ids else ""))


def fit_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there.

    Pieces of one length, and sequences of one gap, are alike: each length and
    each gap has a stack, and the bits of a number tell which aren't empty."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable").tolist()
    size = lengths.tolist()
    n_large = int((lengths * 3 > capacity).sum())
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    lengths_left = gaps_left = n = 0
    for i in order[:n_large]:
        waiting[size[i]].append(i)
        lengths_left |= 1 << size[i]
    while lengths_left:
        longest, gap = lengths_left.bit_length() - 1, capacity
        for _ in range(2):
            i = waiting[longest].pop()
            if not waiting[longest]:
                lengths_left ^= 1 << longest
            sequence[i], offset[i] = n, capacity - gap
            gap -= longest
            fitting = lengths_left & ((1 << gap + 1) - 1)
            if not fitting:
                break
            longest = fitting.bit_length() - 1
        gaps[gap].append(n)
        gaps_left |= 1 << gap
        n += 1
    for i in order[n_large:]:
        fitting = gaps_left >> size[i]
        if fitting:
            gap = size[i] + (fitting & -fitting).bit_length() - 1
            at = gaps[gap].pop()
            if not gaps[gap]:
                gaps_left ^= 1 << gap
        else:
            gap, at, n = capacity, n, n + 1
        sequence[i], offset[i] = at, capacity - gap
        gap -= size[i]
        gaps[gap].append(at)
        gaps_left |= 1 << gap
    return sequence, offset


def pack(parts: DataFrame, n_groups: int, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``.

    Rows are dealt to ``n_groups`` tasks by a hash, so that each has all
    lengths, and are sorted there: a task that runs again packs alike."""
    schema = parts.schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 36, []

        def packed() -> pa.RecordBatch:
            nonlocal first
            table = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = fit_lengths(table.column("length").to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            first += len(sequence)
            return table.to_batches()[0]

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= 2 * group_rows:
                yield packed()
                held = []
        if held:
            yield packed()

    return (parts.repartition(n_groups, F.xxhash64("doc_id", "piece"))
            .sortWithinPartitions("doc_id", "piece", "length", "ids_crc32").mapInArrow(run, schema))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize and pack all of ``docs``."""
    group_rows = GROUP_ROWS_WITH_IDS if with_ids else GROUP_ROWS
    return pack(pieces(docs, tokenizer, capacity, end_id, with_ids), 1 + docs.count() // group_rows, capacity, group_rows)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
