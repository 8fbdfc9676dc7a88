"""The manifest against a tree built and walked in plain Python.  Texts are
made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from shelfcast.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf int, path string, rank int, tree string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(level):
    """Root of some digests and for each the runs it is in, from below."""
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            way.append((i % 3, level[i - i % 3:i - i % 3 + 3]))
        at = [i // 3 for i in at]
        level = [_digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], ways


def _expected(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0] or 0, _leaf(*row[:5]), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([d for _, _, d, _ in sorted(by_source[s], key=lambda x: x[:3])]) for s in names]
    root, above = _tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, ways), upper in zip(names, trees, above):
        for (_, _, leaf, row), way in zip(sorted(by_source[name], key=lambda x: x[:3]), ways):
            doc_id, text = row[0], row[4]
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            folded, proof = _leaf(*row[:4], text), []
            for digit, run in way + upper:
                proof += run[:digit] + run[digit + 1:]
                folded = _digest(*run[:digit], folded, *run[digit + 1:])
            out.append((str(doc_id), leaf, subroot, root, _digest(*proof), folded, folded == root))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(6)
    text = lambda: random.choice([None, "", "é\nß", "one\ntwo\n", "plain", "\n", "x" * 50_000])
    sizes = {"a": 1, "b": 3, "ß": 4, "": 10, None: 28, "hot": 300, "B": 2, "-": 1}
    rows = [(s, random.choice(["en", None, "-"]), random.choice([None, 0, 17]), text()) for s, n in sizes.items() for _ in range(n)]
    random.shuffle(rows)
    rows = [(i, *row, 1, "p", 2, "t") for i, row in enumerate(rows)]
    return rows + [rows[5], (None, "hot", None, None, None, 1, "p", 2, "t"), (7, "hot", "en", 1, "same id", 1, "p", 2, "t")]


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_match_a_plain_tree(spark, rows, monkeypatch, levels):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    monkeypatch.setattr(merkle, "read_table", lambda *_: docs)
    whole = merkle.manifest
    monkeypatch.setattr(merkle, "manifest", lambda leaves: whole(leaves, levels))
    found = merkle.dataset_manifest(spark, "").collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:]) for r in found) == _expected(rows)
    assert 50 < sum(r.verified for r in found) < len(rows) - 50


def test_one_document_and_none(spark, monkeypatch):
    rows = [(4, "a", None, None, "x\ny", 1, "p", 2, "t")]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(merkle, "read_table", lambda *_: docs)
    assert [(str(r.doc_id), *tuple(r)[1:]) for r in merkle.dataset_manifest(spark, "").collect()] == _expected(rows)
    monkeypatch.setattr(merkle, "read_table", lambda *_: docs.limit(0))
    assert merkle.dataset_manifest(spark, "").count() == 0
