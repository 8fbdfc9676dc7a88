"""Byte-pair encoding and decoding of documents with a trained vocabulary.

The ids of a word follow from those of its prefixes.  Each prefix has one last
token: of all tokens that end there, which an automaton finds in one pass over
the word, the one that the rest's last token stays apart from when the two are
encoded together.  Following these tokens back from the end of the word gives
the ids, in time linear in its length, however long it is.

Vocabularies are byte-level ones in the ``tokenizers`` format, without a
normalizer.  Their special tokens are found in texts too.  Null texts are empty;
rows are independent, so equal ids and repeated rows make no difference.
"""

from __future__ import annotations

import json
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.packing import tokenizer_path
from shelfcast.sources.tables import read_table

CACHED_WORDS = 500_000
#: Longer words are encoded each time, not kept.
LONGEST_CACHED = 64
#: Characters of a text that are split into words at a time.
SLICE = 1 << 20
#: Documents in a batch of results.
ROWS = 2000

#: White space as the words of such vocabularies know it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token spans a change from text to white space.
_WORD = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_BORDER = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])")
#: Words of ASCII texts: contractions, letters, digits, signs, white space.
_ASCII = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


class _Known(dict):
    """Ids of words seen before; others are encoded when asked for."""

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _read(path: str) -> tuple[dict, list[dict], int]:
    """Model and special tokens of a vocabulary file, and one more than the
    greatest id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, special, words = spec["model"], spec["added_tokens"], spec["pre_tokenizer"] or {}
    if (spec["normalizer"] or words.get("type") != "ByteLevel" or words["add_prefix_space"] or not words["use_regex"]
            or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            or any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip"))):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    return model, special, 1 + max([*model["vocab"].values(), *(t["id"] for t in special)])


def _byte_values() -> dict[str, int]:
    """Byte that each character of a token stands for: printable Latin
    characters for themselves, those from U+0100 on for the other bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of texts."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import pre_tokenizers

        model, special, size = _read(path)
        # Splits a text into the words that merges stay within, spelt as in the vocabulary.
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self._spelling = {byte: char for char, byte in _byte_values().items()}
        ids = model["vocab"]
        self._made, self._halves = [-1] * size, [(0, 0)] * size
        self._rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            halves, token = (ids[left], ids[right]), ids[left + right]
            if self._made[token] >= 0 or max(self._made[halves[0]], self._made[halves[1]]) >= rank:
                raise ValueError(f"merge {rank} of {path} is out of order")
            self._made[token], self._halves[token], self._rank[halves] = rank, halves, rank
        # Tokens that their own text is encoded as; halves come before the whole.
        # The automaton tries letters in the order they came in: frequent ones go first.
        whole, letters = [False] * size, Counter("".join(ids))
        self._ending = ahocorasick.Automaton()
        for token, number in sorted(ids.items(), key=lambda item: (self._made[item[1]], -letters[item[0]])):
            left, right = self._halves[number]
            whole[number] = len(token) == 1 or self._made[number] >= 0 and whole[left] and whole[right] and (
                self._stay_apart(left, right, self._made[number]))
            if whole[number]:
                self._ending.add_word(token, (number, len(token)))
        self._ending.make_automaton()
        self._apart = lru_cache(1 << 18)(self._stay_apart)

        self._special = {t["content"]: struct.pack("<I", t["id"]) for t in special}
        names = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._find_special = re.compile("(" + "|".join(names) + ")") if names else None
        self._words, self._known = _Known(self._encode_word), _Known(self._encode_piece)

    def _stay_apart(self, left: int, right: int, before: int = 1 << 40) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right``
        while these are made, or up to merge ``before``.

        Goes back in time: the later made of the two is split, and what it
        consisted of next to the border is looked at.  Of equal merges the one
        further left comes first."""
        left_until = right_until = before
        while True:
            rank = self._rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if self._made[left] > self._made[right]:
                left_until, left = self._made[left], self._halves[left][1]
            elif self._made[right] >= 0:
                right_until, right = self._made[right], self._halves[right][0]
            else:
                return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word in the vocabulary's spelling."""
        last, apart, done = [(0, 0)] * len(word), self._apart, -1
        for end, found in self._ending.iter(word):
            if end != done:
                token, length = found
                if length > end or apart(last[end - length][0], token):
                    last[end], done = found, end
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _encode_word(self, word: str) -> bytes:
        ids = self.word_ids(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii():
            words = [word.translate(self._spelling) for word in _ASCII.findall(piece)]
        else:
            words = [word for word, _ in self._split(piece)]
        return b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids, little-endian and four bytes each."""
        out = []
        for k, part in enumerate(self._find_special.split(text) if self._find_special else [text]):
            if k % 2:
                out.append(self._special[part])
                continue
            at = 0
            while at < len(part):
                border = _BORDER.search(part, at + SLICE) if len(part) > at + SLICE else None
                end = border.start() if border else len(part)
                out.extend(map(self._known.__getitem__, _WORD.findall(part, at, end)))
                at = end
        return b"".join(out)


class Decoder:
    """Texts of token ids."""

    def __init__(self, path: str):
        model, special, size = _read(path)
        byte_of, self._bytes = _byte_values(), [b""] * size
        for token, number in model["vocab"].items():
            self._bytes[number] = bytes(map(byte_of.__getitem__, token))
        for token in special:
            self._bytes[token["id"]] = token["content"].encode()

    def decode(self, ids: bytes) -> str:
        """Text of token ids; unknown ids have none."""
        found = np.frombuffer(ids, "<u4")
        found = found[found < len(self._bytes)]
        return b"".join(b"".join(map(self._bytes.__getitem__, found[at:at + SLICE].tolist()))
                        for at in range(0, len(found), SLICE)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Loaded once in each Python process, as is ``decoder``."""
    return Encoder(path)


@lru_cache(maxsize=1)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, as their ids and texts are held beside them."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for each document: its token ids, little-endian and four
    bytes each.  ``tokenizer`` is a path that all executors can open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in _slices(batches):
            ids = pa.array((known.encode(text.as_py() or "") for text in batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for rows as ``encode`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = decoder(tokenizer)
        for batch in _slices(batches):
            text = pa.array((known.decode(ids.as_py() or b"") for ids in batch.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and of the decoded text of all documents of ``folder``."""
    path = tokenizer_path("byte_bpe_50k.json")
    return decode(encode(read_table(spark, folder, "documents"), path), path).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
