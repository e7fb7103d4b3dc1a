"""A flat, robust-pruned neighbour graph over unit vectors, and range search in it.

Points are inserted in batches that double in size. A batch searches the graph
built so far from its medoid, keeps neighbours that no closer neighbour
already covers, and is linked back from them.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
WIDTH = 32
#: A neighbour is left out when one already chosen is this much closer to it than the point itself.
STRETCH = 1.2


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(0)).argmax())


def search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray,
           least: float | None = None, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy search for all ``queries`` at once.

    Returns the nodes nearest to each query that the search met (-1 for none),
    their similarities, and, for each query, which nodes reach ``least``. Once
    the nearest nodes settle, the search goes on through the neighbours of all
    nodes within that range until it meets no new ones.
    """
    m, n = len(queries), len(vectors)
    seen, within, opened = (np.zeros((m, n), dtype=bool) for _ in range(3))
    ids, sims = np.full((m, WIDTH), -1), np.full((m, WIDTH), -np.inf, dtype=np.float32)
    ids[:, 0], sims[:, 0], seen[:, start] = start, queries @ vectors[start], True
    waiting = ids >= 0
    if least is not None:
        within[:, start] = sims[:, 0] >= least

    def meet(rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Similarities of the neighbours of ``nodes`` that their queries haven't seen."""
        near = graph[nodes]
        new = (near >= 0) & ~seen[rows[:, None], near]
        r, c = np.nonzero(new)
        found = np.full(near.shape, -np.inf, dtype=np.float32)
        found[r, c] = np.einsum("id,id->i", vectors[near[r, c]], queries[rows[r]])
        seen[rows[r], near[r, c]] = True
        if least is not None:
            hit = found[r, c] >= least
            within[rows[r[hit]], near[r[hit], c[hit]]] = True
        return near, found

    while True:
        rows = np.flatnonzero(waiting.any(1))
        if not len(rows):
            break
        at = np.where(waiting[rows], sims[rows], -np.inf).argmax(1)
        waiting[rows, at] = False
        nodes = ids[rows, at]
        opened[rows, nodes] = True
        near, found = meet(rows, nodes)
        all_ids, all_sims = np.hstack([ids[rows], near]), np.hstack([sims[rows], found])
        all_waiting = np.hstack([waiting[rows], found > -np.inf])
        best = np.argpartition(-all_sims, WIDTH - 1, axis=1)[:, :WIDTH]
        ids[rows], sims[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
        waiting[rows] = np.take_along_axis(all_waiting, best, 1)
    if own is not None:
        within[np.arange(m), own] = True
    while least is not None:
        rows, nodes = np.nonzero(within & ~opened)
        if not len(rows):
            break
        for k in range(0, len(rows), 50_000):
            some = slice(k, k + 50_000)
            opened[rows[some], nodes[some]] = True
            meet(rows[some], nodes[some])
    return np.where(sims > -np.inf, ids, -1), sims, within


def prune(vectors: np.ndarray, points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of the candidates ``near`` (-1 for none) for each of ``points``.

    Candidates that a chosen one covers fill the places that are left, the
    closest first; among nearly equal vectors most links are of that kind.
    """
    out = np.full((len(points), DEGREE), -1)
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == points[:, None]] = -1
    own = vectors[near]
    away = np.where(near >= 0, 2 - 2 * np.einsum("mcd,md->mc", own, vectors[points]), np.inf)
    between = 2 - 2 * own @ own.transpose(0, 2, 1)
    here = np.arange(len(points))
    covered = np.where(near >= 0, 0.0, np.inf)
    for k in range(DEGREE):
        pick = (away + covered).argmin(1)
        ok = covered[here, pick] < np.inf
        if not ok.any():
            break
        out[ok, k] = near[here[ok], pick[ok]]
        covered[(STRETCH ** 2 * between[here, pick] <= away) & (covered == 0)] = 8.0  # after all that aren't covered
        covered[here, pick] = np.inf
    return out


def build(vectors: np.ndarray) -> np.ndarray:
    """Adjacency (-1 for none) of a graph over ``vectors``; the same for the same input."""
    n = len(vectors)
    graph = np.full((n, DEGREE), -1)
    start = medoid(vectors)
    order = np.random.default_rng(n).permutation(n)
    order = np.r_[start, order[order != start]]
    done = 1
    while done < n:
        batch = order[done:done + max(done, DEGREE)]
        near, _, _ = search(vectors, graph, start, vectors[batch])
        if len(batch) <= 2 * DEGREE:  # the first points see each other at once
            near = np.hstack([near, np.broadcast_to(batch, (len(batch), len(batch)))])
        graph[batch] = prune(vectors, batch, near)
        # link back from the chosen neighbours, the closest first
        r, c = np.nonzero(graph[batch] >= 0)
        to, back = graph[batch[r], c], batch[r]
        close = np.einsum("id,id->i", vectors[to], vectors[back])
        by = np.lexsort((-close, to))
        to, back = to[by], back[by]
        heads, first = np.unique(to, return_index=True)
        place = np.arange(len(to)) - np.repeat(first, np.diff(np.r_[first, len(to)]))
        extra = np.full((len(heads), 2 * DEGREE), -1)
        fits = place < extra.shape[1]
        extra[np.searchsorted(heads, to[fits]), place[fits]] = back[fits]
        graph[heads] = prune(vectors, heads, np.hstack([graph[heads], extra]))
        done += len(batch)
    return graph
