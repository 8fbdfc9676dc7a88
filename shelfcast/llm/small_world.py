"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Each layer holds a random part of the one below.  A vector links to near but
diverse ones among those that came before it, so early vectors give long links.
A search walks down the layers with a beam of the best vectors found so far,
for many queries at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 12
CANDIDATES = 32
THINNING = 16
BLOCK = 1024


def _diverse(vectors: np.ndarray, near: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates (best first, -1: none): first
    those that are closer to the row than to any chosen before, then the best
    of the others."""
    n, width = near.shape
    chosen = np.zeros((n, most, vectors.shape[1]), np.float32)
    count, first = np.zeros(n, np.int64), np.zeros((n, width), bool)
    for c in range(width):
        vector = vectors[near[:, c]]
        closest = np.where(np.arange(most) < count[:, None], np.einsum("nd,nmd->nm", vector, chosen), -2).max(1)
        take = np.flatnonzero((near[:, c] >= 0) & (count < most) & (closest < likeness[:, c]))
        chosen[take, count[take]] = vector[take]
        first[take, c] = True
        count[take] += 1
    order = np.argsort(~first, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1)


def _layer(vectors: np.ndarray) -> np.ndarray:
    """Links of each vector of a layer, both ways, -1 where there are fewer."""
    found = []
    for lo in range(0, len(vectors), BLOCK):
        hi = min(lo + BLOCK, len(vectors))
        likeness = vectors[lo:hi] @ vectors[:hi].T
        likeness[np.arange(hi) >= np.arange(lo, hi)[:, None]] = -2
        width = min(CANDIDATES, hi)
        near = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        likeness = np.take_along_axis(likeness, near, 1)
        near[likeness < -1.5] = -1
        found.append(np.pad(_diverse(vectors, near, likeness, LINKS), ((0, 0), (0, max(0, LINKS - width))), constant_values=-1))
    ahead = np.concatenate(found)
    a, b = np.repeat(np.arange(len(vectors)), LINKS), ahead.ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    likeness = np.einsum("nd,nd->n", vectors[a], vectors[b])
    order = np.lexsort((-likeness, a))
    a, b, likeness = a[order], b[order], likeness[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    width = int(place.max(initial=0)) + 1
    near, score = np.full((len(vectors), width), -1), np.full((len(vectors), width), -2, np.float32)
    near[a, place], score[a, place] = b, likeness
    most = 3 * LINKS
    if width <= most:
        return near
    links = near[:, :most].copy()
    crowded = np.flatnonzero(near[:, most] >= 0)
    for lo in range(0, len(crowded), BLOCK):
        rows = crowded[lo:lo + BLOCK]
        links[rows] = _diverse(vectors, near[rows], score[rows], most)
    return links


class SmallWorld:
    def __init__(self, vectors: np.ndarray):
        """``vectors`` in random order; a layer is a prefix of the one below."""
        self.vectors = vectors.astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * THINNING:
            sizes.append(sizes[-1] // THINNING)
        self._layers = [_layer(self.vectors[:n]) for n in sizes]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors found for each query (-1: none), best
        first, and their cosines."""
        queries = queries.astype(np.float32)
        start = np.zeros((len(queries), 1), np.int64)
        for links in self._layers[:0:-1]:
            start = self._walk(links, queries, start, 4)[0][:, :2]
        return self._walk(self._layers[0], queries, start, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        n, q = len(links), len(queries)
        start = np.sort(start, 1)
        start[:, 1:][start[:, 1:] == start[:, :-1]] = -1
        seen = np.zeros((q, n + 1), bool)
        np.put_along_axis(seen, start, True, 1)
        seen[:, n] = True
        ids = np.full((q, beam), -1)
        ids[:, :start.shape[1]] = start[:, :beam]
        score = np.where(ids >= 0, np.einsum("qd,qbd->qb", queries, self.vectors[ids]) if beam <= 8 else -2, -2).astype(np.float32)
        if beam > 8:
            score[:, :start.shape[1]] = np.where(start >= 0, np.einsum("qd,qbd->qb", queries, self.vectors[start]), -2)
        done = ids < 0
        active = np.arange(q)
        while len(active):
            rows = np.arange(len(active))[:, None]
            at = np.argsort(done[active], axis=1, kind="stable")[:, :3]
            use = ~done[active[:, None], at]
            done[active[:, None], at] = True
            near = links[ids[active[:, None], at]]
            near[~use] = -1
            near = np.sort(near.reshape(len(active), -1), 1)
            near[near < 0] = n
            near[:, 1:][near[:, 1:] == near[:, :-1]] = n
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            row, column = np.nonzero(fresh)
            found = np.full(near.shape, -2, np.float32)
            found[row, column] = np.einsum("nd,nd->n", queries[active[row]], self.vectors[near[row, column]])
            score_all = np.concatenate([score[active], found], 1)
            best = np.argsort(-score_all, axis=1, kind="stable")[:, :beam]
            ids[active] = np.concatenate([ids[active], near], 1)[rows, best]
            score[active] = score_all[rows, best]
            done[active] = np.concatenate([done[active], ~fresh], 1)[rows, best]
            active = active[~done[active].all(1)]
        ids[score < -1.5] = -1
        return ids, score
