"""Encoding and decoding against the library that trained such vocabularies.
Texts are made up."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from shelfcast.llm import bpe

WORDS = ["the", "theatre", "s", "'s", "We'll", "don't", "1234567", "naïve", "Straße", "日本語", "🙂🙂", "ﬀ", "́", "...", "!?",
         "<|endoftext|>", "<|endoftext", "https://x.yz/?a=1&b=2", "aaaaaaa", "ababab", "ABAB", "\x00", "\x1c", "_", "²³", "xn--p1ai"]
GAPS = ["", "", " ", " ", " ", "  ", "   ", "\n", "\n\n", " \n", "\t", "\xa0", "  ", "　", "\r\n", "\x85", "   "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    random.seed(2)
    letters = "aabcdeeinorst "
    word = lambda: random.choice([random.choice(WORDS), "".join(random.choices(letters, k=random.randint(1, 15)))])
    texts = ["".join(word() + random.choice(GAPS) for _ in range(random.randint(0, 80))) for _ in range(1500)]
    return texts + ["", " ", "a" * 100_001, "ab" * 9_000, " " * 3_000 + "x", "".join(random.choices(letters[:-1], k=40_000)),
                    "".join(map(chr, random.choices([*range(0xD800), *range(0xE000, 0x30000)], k=5_000)))]


def _ids(text, library):
    return library.encode(text, add_special_tokens=False).ids


def test_ids_and_texts_match_the_library(path, library, texts, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE", 50)
    encoder, decoder = bpe.Encoder(path), bpe.Decoder(path)
    for text in texts:
        ids = _ids(text, library)
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert decoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_any_ids_decode_as_in_the_library(path, library):
    random.seed(3)
    for _ in range(300):
        ids = random.choices(range(50_257), k=20)
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert bpe.decoder(path).decode(raw) == library.decode(ids, skip_special_tokens=False)


def test_every_token_encodes_as_in_the_library(path, library):
    model, known = library.model, bpe.encoder(path)
    for token in library.get_vocab(with_added_tokens=False):
        assert known.word_ids(token) == [t.id for t in model.tokenize(token)]


def test_documents(spark, path, library, texts, monkeypatch):
    texts = texts[:40] + [None, "", texts[-5], texts[0]]
    rows = [(i if i != 3 else None, t, 5, "x") for i, t in enumerate(texts)] + [(0, texts[0], 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, n_tokens string")
    found = bpe.decode(bpe.encode(docs, path), path).collect()
    want = sorted((d or -1, _ids(t or "", library), t or "") for d, t, _, _ in rows)
    assert sorted((r.doc_id or -1, [*memoryview(bytes(r.ids)).cast("I")], r.text) for r in found) == want

    monkeypatch.setattr(bpe, "read_table", lambda *_: docs)
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.bpe_round_trip(spark, "").collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert digests == {(r.doc_id, len(r.ids) // 4, digest(bytes(r.ids)), digest(r.text.encode())) for r in found}
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
