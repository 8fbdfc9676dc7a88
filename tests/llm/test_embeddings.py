"""Embedding links against brute force, on vectors made up for the test."""

import numpy as np

from shelfcast.llm import embedding_dedup


def test_links_and_components(spark):
    random = np.random.default_rng(0)
    base = random.normal(size=(300, 16))
    near = np.repeat(base[:20], 12, 0) + random.normal(scale=0.12, size=(240, 16))
    vectors = np.concatenate([base, near, base[:5]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, base[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, shards=3).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(vectors))
    for _ in range(50):
        component = np.array([component[row].min() for row in linked])
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == component.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_every_length_and_size_of_vectors_links(spark):
    random = np.random.default_rng(1)
    rows = []
    for length, scale in ((3, 1e-200), (8, 1e200), (8, 1.0), (5, 1e-310)):
        for pair in random.normal(size=(4, length)):
            first = len(rows)
            rows += [(first, (pair * scale).tolist()), (first + 1, (pair * scale * 0.5 * (1 + random.normal(scale=0.01, size=length))).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicates(table, shards=2).collect()
    unit = [np.array(v) / np.abs(v).max() for _, v in rows]
    unit = [v / np.linalg.norm(v) for v in unit]
    linked = [[len(a) == len(b) and a @ b >= 0.95 for b in unit] for a in unit]
    assert {r.vec_id: r.n_links for r in found} == {i: sum(row) - 1 for i, row in enumerate(linked)}
    assert all(linked[i][i + 1] for i in range(0, len(rows), 2))


def test_shards_where_the_graph_fails_are_compared_in_full(monkeypatch):
    vectors = np.repeat(np.eye(40), 3, 0) + np.random.default_rng(2).normal(scale=0.001, size=(120, 40))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nothing = lambda self, queries, beam: (np.full((len(queries), beam), -1), np.full((len(queries), beam), -2.0))
    monkeypatch.setattr(embedding_dedup.SmallWorld, "search", nothing)
    shard = embedding_dedup.Shard(np.arange(120), np.ones(120, int), unit, 0.95)
    assert shard.in_full and len(shard.links(unit)[0]) == 360
