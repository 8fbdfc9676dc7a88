"""Operators on documents against plain versions of what they compute.

All texts are made up for the tests: words from a small vocabulary, with copies,
shared passages, repeated lines, null and empty texts, and rows without an id."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (
    labelled, mixing, ngram_join, packing, quality_classifier, quality_rules, sharding, substring_dedup, suffix_dedup, toxicity,
)
from shelfcast.llm.repeats import keyed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int"


def _rows():
    random.seed(4)
    vocabulary = ["".join(random.choices("abcdeéß", k=random.randint(2, 7))) for _ in range(900)]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    passage = text(60)
    texts = [text(random.randint(1, 250)) for _ in range(60)]
    texts += [t[:200] + " " + passage + "\n" + t[200:] for t in texts[:15]]
    texts += [t.replace(" ", "  ", 1) + " end" for t in texts[20:30]] + texts[30:36]
    texts += [None, "", " \n\t", "one", "One", "x " * 300, "A B\nA B\n A B\n", "É" * 150, text(4000), "| # $ %\n" * 40]
    rows = [(i, t, "en", random.choice(["a", "a", "a", "b", "c", None]), len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], None, "a", 1, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ordered(rows):
    """Distinct rows with ids first, then those without."""
    return sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows})


def _removed(items_of, size, rows):
    """By document: its items, and whether an equal window starts earlier."""
    seen, out = set(), {}
    for missing, doc_id, text in _ordered(rows):
        items = items_of(text)
        gone = [False] * len(items)
        for at in range(len(items) - size + 1):
            window = tuple(items[at:at + size])
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        out[None if missing else doc_id, text] = items, gone
    return out


def test_repeated_token_windows_go(docs, rows):
    want = {(len(items), sum(gone), hashlib.sha256(" ".join(w for w, g in zip(items, gone) if not g).encode()).hexdigest())
            for items, gone in _removed(WORD.findall, 20, rows).values()}
    found = substring_dedup.remove_repeated(docs).collect()
    assert len(found) == len(rows) and {(r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
    assert sum(r.n_removed for r in found) > 500


def test_repeated_bytes_go(docs, rows):
    want = {(d, len(items), sum(gone), len(re.findall("1+", "".join("01"[g] for g in gone))),
             hashlib.sha256(bytes(b for b, g in zip(items, gone) if not g)).hexdigest())
            for (d, _), (items, gone) in _removed(lambda t: list(t.encode()), 100, rows).items()}
    found = suffix_dedup.remove_repeated(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want
    cleaned = suffix_dedup.without_repeats(docs)
    assert cleaned.columns == docs.columns
    assert all(r.n_chars == len(r.text) for r in cleaned.collect())


@pytest.mark.parametrize("module", [substring_dedup, suffix_dedup])
def test_rows_repeated_in_full_keep_their_text(spark, module):
    text = " ".join(f"made{i}up" for i in range(60))
    rows = [(1, text), (1, text), (None, text[::-1]), (None, text[::-1]), (2, "more " + text)]
    found = module.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in found) == [(0, False), (0, False), (1, False), (1, False), (2, True)]


def test_a_common_phrase_does_not_gather_in_one_task(spark):
    random.seed(5)
    noise = lambda: "".join(random.choices("abcdefgh ", k=150))
    phrase, passage = noise()[:95], noise()
    rows = [(i, noise() + phrase + (passage if i % 10 == 0 else noise())) for i in range(200)]
    docs = keyed(spark.createDataFrame(rows, "doc_id long, text string"))
    meeting = lambda most: max(r["count"] for r in suffix_dedup.stretches(docs, most=most).groupBy("scout", "lane").count().collect())
    assert meeting(10_000) > 150 and meeting(50) < 75
    gone = defaultdict(set)
    for r in suffix_dedup.repeated_spans(docs, most=50).join(docs, "body").collect():
        gone[r.doc_id].update(range(r.start, r.end))
    want = {d: {i for i, g in enumerate(g) if g} for (d, _), (_, g) in _removed(lambda t: list(t.encode()), 100, rows).items()}
    assert gone == {d: g for d, g in want.items() if g} and len(gone) >= 19


def _shingles(text, size=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_documents_share_a_component(docs, rows):
    sets = {(r[0], r[1]): _shingles(r[1]) for r in rows if r[0] is not None}
    parent = {k: k for k in sets}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b if a[0] != b[0] else False:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    x, y = sorted((find(a), find(b)), key=lambda k: k[0])
                    parent[y] = x
    found = ngram_join.similar_documents(docs).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k[0], len(s), find(k)[0]) for k, s in sets.items()}
    kept = ngram_join.keep_one(docs, 4, 85)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where("doc_id is not null").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {find(k)[0] for k in sets}


def test_quality_counts(docs, rows):
    def counts(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))

    model = quality_rules.fit(quality_rules.Rows([], [], [0]), [])
    found = quality_rules.assess(docs, model).collect()
    assert sorted((r.doc_id or -1, *r[1:6]) for r in found) == sorted((r[0] or -1, *counts(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in found)


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    found = sharding.assign(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r["size"], r.text_crc32) for r in found) == sorted(
        (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    where = defaultdict(set)
    for r in found:
        where[r["size"], r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in where.values())


def test_shards_keep_equal_texts_together_if_all_have_copies(spark):
    sizes = [2 + i % 9 for i in range(300)]
    texts = [f"made up {i}" for i, n in enumerate(sizes) for _ in range(n)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where, rows = defaultdict(set), Counter()
    for r in sharding.assign(table, shards=8).collect():
        where[texts[r.doc_id]].add(r.shard)
        rows[r.shard] += 1
    assert sum(rows.values()) == len(texts) and max(rows.values()) - min(rows.values()) <= 1
    # Even shards may leave no room for the last group of each as a whole.
    assert sum(len(s) > 1 for s in where.values()) < 8


def test_a_text_with_a_third_of_all_rows_spreads_over_whole_shards(spark):
    texts = ["hot"] * 400 + [f"made up {i // 3}" for i in range(450)] + [f"alone {i}" for i in range(350)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.assign(table, shards=8).collect()
    rows, where = Counter(r.shard for r in found), defaultdict(set)
    for r in found:
        where[texts[r.doc_id]].add(r.shard)
    assert set(rows.values()) == {150}
    assert sum(len(s) > 1 for text, s in where.items() if text != "hot") == 0


def test_mix_comes_near_targets(docs, rows):
    found = mixing.taken(docs).collect()
    total = sum(len(WORD.findall(r[1] or "")) for r in rows)
    by = {r.source_size: r.target for r in found}
    assert len(found) == len(rows) and abs(sum(by.values()) - total) < 1e-6 * total
    assert all(0 <= r.taken <= 3 * r["size"] and r.taken == len(r.shards) * r["size"] for r in found)
    assert all(0 <= shard < mixing.SHARDS for r in found for shard in r.shards)
    for source_size, target in by.items():
        own = [r for r in found if r.source_size == source_size]
        # Rows with one id are taken together, so a step is at most their sum.
        steps = Counter()
        for r in own:
            steps[r.doc_id] += r["size"]
        assert abs(sum(r.taken for r in own) - target) <= max(steps.values())
    mixed = mixing.mixture(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(r.taken for r in found)
    assert [tuple(r) for r in mixing.taken(docs).orderBy("doc_id", "size").collect()] == sorted(
        map(tuple, found), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_mixture_keeps_columns_of_any_name(docs):
    odd = docs.withColumn("shards", F.lit("kept")).withColumn("plan", F.lit(1)).withColumn("document", F.lit(2))
    mixed = mixing.mixture(odd)
    assert mixed.columns == odd.columns
    assert {(r.shards, r.plan, r.document) for r in mixed.collect()} == {("kept", 1, 2)}


def test_splitting_tree_keeps_quotas():
    import numpy as np

    blocks = np.array([70, 0, 13, 1])
    out = mixing.splitting_tree(blocks, 5, 1)
    assert (out.sum(1) == blocks).all() and out.sum(0).max() - out.sum(0).min() <= 1 and (out >= 0).all()


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    found = packing.pack_documents(docs, packing.tokenizer_path(), capacity=256, with_ids=True).collect()
    bins = defaultdict(list)
    for r in found:
        bins[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
    for parts in bins.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 256
    text = {r[0]: r[1] for r in rows if r[0] is not None and r[0] != 3}
    ids = {d: b"".join(r.ids for r in sorted((r for r in found if r.doc_id == d), key=lambda r: r.piece)) for d in text}
    assert all(ids[d] == b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
               for d, t in text.items())
    assert len(bins) <= 1.05 * sum(r.length for r in found) / 256 + 1


def test_no_rows(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.assess(empty, quality_rules.train(empty, labels)).count() == 0
    assert quality_classifier.score(empty, quality_classifier.train(empty, labels)).count() == 0
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0
    for operator in (suffix_dedup.remove_repeated, substring_dedup.remove_repeated, ngram_join.similar_documents,
                     sharding.assign, mixing.taken, mixing.mixture):
        assert operator(empty).count() == 0
    assert packing.pack_documents(empty, packing.tokenizer_path()).count() == 0


@pytest.mark.parametrize("module, label, least", [(quality_classifier, "quality", 0.9), (toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, module, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = module.score(docs, module.train(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == r[label] for r in found) >= least * len(found)


def test_toxicity_scores_ignore_the_texts_around():
    """Against a plain convolution, alone and in a batch."""
    import numpy as np

    from shelfcast.llm.text_arrays import Texts

    random.seed(7)
    vocabulary = ["".join(random.choices("abcdefgh", k=5)) for _ in range(60)]
    texts = [" ".join(random.choices(vocabulary, k=random.choice([0, 1, 2, 3, 40]))) for _ in range(200)]
    as_texts = lambda some: Texts(np.frombuffer("".join(some).encode(), np.uint8), np.cumsum([0] + [len(t) for t in some]))
    hashed = [toxicity.word_ids(as_texts([t]))[0] for t in texts]
    label = np.array([float(vocabulary[0] in t or vocabulary[1] in t) for t in texts])
    model = toxicity.fit([*hashed, np.tile(hashed[-1], (2000, 1))[:50_000]], np.append(label, 0), ["en"] * 201, epochs=2)

    def plain(ids):
        words = [sum(model.embedding[model.place[i]] for i in row) for row in ids] + [np.zeros(toxicity.EMBEDDING)] * 3
        best = [np.max([sum(words[at + j] @ model.filters[w][j] for j in range(w)) for at in range(len(ids) + 1)], 0)
                for w in toxicity.WIDTHS]
        return np.maximum(np.concatenate(best) + model.filter_bias, 0) @ model.output + model.bias

    together = model.raw(*toxicity.word_ids(as_texts([t + "." for t in texts])))
    alone = [model.raw(ids, np.array([0, len(ids)]))[0] for ids in hashed]
    assert np.allclose(together, alone, atol=1e-4) and np.allclose(alone, [plain(ids) for ids in hashed], atol=1e-4)


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    """9,500 made-up texts, dealt to several tasks; none is left out for their number."""
    docs = spark.range(9500).selectExpr("id doc_id", "if(id % 4 = 0, 'plain words and vile words ', 'plain words only ') || id text")
    labels = docs.selectExpr("doc_id + 0 doc_id", "cast(doc_id % 4 = 0 as int) toxic").where(~labelled.held_out(F.col("doc_id")))
    labels = labels.unionByName(spark.range(9500, 15_000).selectExpr("id doc_id", "1 toxic").where(~labelled.held_out(F.col("doc_id"))))
    docs = docs.unionByName(spark.range(9500, 15_000).selectExpr("id doc_id", "'vile words ' || id text"))
    learned, fit = [], toxicity.fit_parts

    def counted(over_parts, n_texts, **settings):
        learned.append((n_texts, over_parts(lambda part: len(part[0]), int.__add__)))
        return fit(over_parts, n_texts, epochs=2)

    monkeypatch.setattr(toxicity, "fit_parts", counted)
    scored = toxicity.score(docs, toxicity.train(docs, labels, part_texts=3000))
    assert learned == [(labels.count(),) * 2] and learned[0][0] > 8000
    wrong = scored.where("held_out and (score >= 0.5) != (doc_id % 4 = 0 or doc_id >= 9500)")
    assert wrong.count() == 0


def test_toxicity_moves_little_in_each_epoch():
    """Two made-up parts: what is sent to them and back holds weights of known words alone."""
    import pickle

    import numpy as np

    texts = [np.full((3, toxicity.PARTS), 1 + i % 50, np.int32) for i in range(1000)]
    part, moved = (texts, np.arange(1000) % 50 < 10, ["en"] * 1000), []

    def over_parts(task, add):
        found = [task(part), task(part)]
        if getattr(task, "func", None) is toxicity._epoch:
            moved.append(len(pickle.dumps(task)) + sum(len(pickle.dumps(x)) for x in found))
        return add(*found)

    toxicity.fit_parts(over_parts, 2 * toxicity.PART_TEXTS, epochs=2)
    weights = 50 * toxicity.EMBEDDING + sum(toxicity.WIDTHS) * toxicity.EMBEDDING * toxicity.FILTERS
    assert len(moved) == 2 and max(moved) < 3 * (2 * 4 * weights + 4000)
