"""Phrase mining against a plain count of every phrase.  Texts are made up."""

import random
import re
from collections import Counter

import pytest

from shelfcast.llm import phrases


def _plain(rows, size, min_count, top, percent):
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, size + 1):
                for i in range(len(words) - k + 1):
                    found[lang, tuple(words[i:i + k])] += 1
    candidates = {key: n for key, n in found.items() if len(key[1]) > 1 and n >= min_count}
    within = {(lang, w[i:i + k]) for (lang, w), n in candidates.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
              if 100 * n >= percent * candidates[lang, w[i:i + k]]}
    out = []
    for (lang, w), a in candidates.items():
        if (lang, w) in within:
            continue
        cuts = []
        for k in range(1, len(w)):
            l, r = found[lang, w[:k]], found[lang, w[k:]]
            cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, -score, -a, " ".join(w).encode(), l, r, total[lang]))
    out.sort()
    ranks = Counter()
    rows = []
    for lang, score, a, phrase, l, r, n in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return rows


@pytest.fixture(scope="module")
def rows():
    random.seed(8)
    vocabulary = ["".join(random.choices("abcdÉéß", k=random.randint(1, 4))) for _ in range(40)]
    glue = lambda: random.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "])
    text = lambda n: "".join(random.choice(vocabulary) + glue() for _ in range(n))
    phrase = ["red", "Hot", "chili", "pepper", "sauce", "bottle"]
    texts = [text(random.randint(0, 60)) + " ".join(phrase[:random.randint(0, 6)]) + glue() + text(9) for _ in range(300)]
    texts += [None, "", " \t\n", "...", "one", "a a a a a a a a", "x " * 500, text(3000), "word " * 3 + "\x0b" + "word"]
    return [(t, random.choice(["en", "en", "de", None, "und", ""])) for t in texts] + [(texts[0], "en")] * 3


def _found(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.mark.parametrize("size,min_count,top,percent", [(5, 5, 2000, 100), (3, 2, 7, 60)])
def test_phrases_match_a_plain_count(spark, rows, size, min_count, top, percent):
    docs = spark.createDataFrame([(i, t, lang, 1, 2) for i, (t, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string, words int, times int").repartition(4)
    want = _plain(rows, size, min_count, top, percent)
    assert _found(phrases.collocations(docs, size, min_count, top, percent)) == sorted(want)
    assert len(want) > 20


def test_long_texts_are_taken_in_parts():
    from shelfcast.llm.text_arrays import Texts
    import numpy as np
    data = np.frombuffer(("ab cd. " * 50 + "x" * 90 + "!" + "tail").encode(), np.uint8)
    parts = [p for _, _, p in phrases._parts(Texts(data, np.array([0, len(data)])), 40)]
    assert len(parts) > 8 and b"".join(p.data.tobytes() for p in parts) == data.tobytes()
    assert all(p.data.tobytes().endswith((b".", b"!", b"tail")) for p in parts)


def test_large_counts_are_exact(spark):
    """Counts whose products pass 64 bits, through the same expression."""
    n, a, l = 9_007_199_254_740_993, 3_000_000_000_001, 4_000_000_000_003
    row = spark.sql(f"select 1000bd * cast({a} as decimal(38,0)) * cast({n} as decimal(38,0)) div "
                    f"(cast({l} as decimal(38,0)) * cast({l} as decimal(38,0))) as score").first()
    assert row.score == 1000 * a * n // (l * l)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
