"""Counts over each whole text that quality decisions rest on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.text_arrays import (
    PrefixHash, Texts, Words, byte_hash, covered, mix, repeated, space_of, split_where, sums, windows_of,
)

SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_WINDOW = 3


@dataclass
class TextStatistics:
    words: Words
    word_hash: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def _own(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return keys + mix(text.astype(np.uint64) + np.uint64(1))


def text_statistics(texts: Texts) -> TextStatistics:
    """Per text: words, code points in words, symbols, lines with a word,
    those equal to an earlier line, and words in three-word windows that the
    text holds twice or more."""
    space = space_of(texts)
    words = split_where(texts, space)
    hashes = byte_hash(texts.data)
    word_hash = hashes.of(words.start, words.end)
    chars = ~space & ((texts.data & 0xC0) != 0x80)

    lines = split_where(texts, texts.data == 10)
    inked = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(~space, out=inked[1:])
    line_text = lines.text()
    filled = inked[lines.end] > inked[lines.start]
    line_key = _own(hashes.of(lines.start, lines.end), line_text)[filled]
    line_text = line_text[filled]
    n_lines = np.bincount(line_text, minlength=len(texts))
    _, first = np.unique(line_key, return_index=True)

    start = windows_of(words.offsets, _WINDOW)
    again = np.zeros(len(word_hash), bool)
    if len(start):
        key = PrefixHash(word_hash).of(start, start + _WINDOW)
        hit = start[repeated(_own(key, words.text()[start]))]
        again = covered(len(word_hash), hit, hit + _WINDOW)
    return TextStatistics(
        words, word_hash, np.diff(words.offsets), sums(chars, texts.offsets), sums(_SYMBOL[texts.data], texts.offsets),
        n_lines, n_lines - np.bincount(line_text[first], minlength=len(texts)), sums(again, words.offsets))
