"""Hierarchical navigable small-world graphs in numpy, searched for many queries at once."""

from __future__ import annotations

import numpy as np

#: Neighbours per node, beam width while building, and nodes added at a time.
NEIGHBOURS, BUILD_BEAM, BATCH = 24, 32, 1024
#: One node in so many also belongs to the next layer.
LAYER_FACTOR = 16
AUDITED, FIRST_BEAM, WIDEST_BEAM = 256, 8, 512
#: Share of the audited nodes' links that a beam must find, and of nodes that are only just similar to a vector.
AUDIT_RECALL, PROBE_RECALL = 0.99, 0.95


def stars(u: np.ndarray, v: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node that the edges touch, with the smallest node of its component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        for end in (u, v):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if np.array_equal(new, label):
            touched = np.unique(np.concatenate([u, v]))
            return touched, label[touched]
        label = new


class Graph:
    """A graph over unit vectors. `layers` holds neighbour numbers (-1: none), sparsest layer first.

    `beam` is the width that finds nearly all links; 0 if none does, and vectors must be compared in full.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], beam: int = FIRST_BEAM):
        self.vectors, self.layers, self.beam = vectors, layers, beam

    def _select(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Neighbours for each node: close candidates that are not closer to one already chosen."""
        near = np.einsum("qcd,qd->qc", self.vectors[candidates], self.vectors[nodes])
        near[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-near, axis=1)
        near, candidates = np.take_along_axis(near, order, 1), np.take_along_axis(candidates, order, 1)
        vectors = self.vectors[candidates]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            closest = np.where(chosen[:, :i], between[:, i, :i], -np.inf).max(axis=1, initial=-np.inf)
            repeated = (candidates[:, :i] == candidates[:, i:i + 1]).any(axis=1)
            near[repeated, i] = -np.inf
            chosen[:, i] = (near[:, i] > closest) & (chosen.sum(axis=1) < NEIGHBOURS)
        # Free places go to the closest of the rest, so that groups of copies stay connected.
        rank = np.where(np.isinf(near), 2, np.where(chosen, 0, 1))
        first = np.argsort(rank, axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.full((len(nodes), NEIGHBOURS), -1, np.int32)
        out[:, :first.shape[1]] = np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(candidates, first, 1), -1)
        return out

    def _beam(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best `width` nodes found from `entry`, and their cosines; -1 and -inf where there are fewer."""
        n = len(queries)
        found = np.full((n, width), -1, np.int64)
        near = np.full((n, width), -np.inf, np.float32)
        open_ = np.zeros((n, width), bool)
        found[:, 0], open_[:, 0] = entry, True
        near[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[entry])
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[np.arange(n), entry] = seen[:, -1] = True
        active = np.arange(n)
        while len(active):
            best = np.where(open_[active], near[active], -np.inf).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            more = layer[found[active, best]].astype(np.int64)
            new = ~seen[active[:, None], more]
            seen[active[:, None], more] = True
            cosines = np.where(new, np.einsum("qcd,qd->qc", self.vectors[more], queries[active]), -np.inf)
            all_near = np.concatenate([near[active], cosines], axis=1)
            top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, top, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.where(new, more, -1)], axis=1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], new], axis=1), top, 1)
        return found, near

    def search(self, queries: np.ndarray, width: int, layers: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Beam search from the sparsest layer down."""
        used = self.layers[:layers]
        entry = np.full(len(queries), self.first)
        for layer in used[:-1]:
            found, near = self._beam(layer, queries, entry, 4)
            entry = found[np.arange(len(queries)), near.argmax(axis=1)]
        return self._beam(used[-1], queries, entry, width)

    @property
    def first(self) -> int:
        return int(np.flatnonzero((self.layers[0] >= 0).any(axis=1))[0]) if (self.layers[0] >= 0).any() else 0

    def _add_layer(self, members: np.ndarray) -> None:
        layer = np.full((len(self.vectors), NEIGHBOURS), -1, np.int32)
        self.layers.append(layer)
        start = members[0]
        for at in range(0, len(members), BATCH):
            new = members[at:at + BATCH]
            own = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(own, -np.inf)
            close = np.argsort(-own, axis=1)[:, :NEIGHBOURS]
            candidates = np.where(np.take_along_axis(own, close, 1) > -np.inf, new[close], -1)
            if at:
                entry = np.full(len(new), start)
                if len(self.layers) > 1:
                    found, near = self.search(self.vectors[new], 4, len(self.layers) - 1)
                    entry = found[np.arange(len(new)), near.argmax(axis=1)]
                    entry = np.where(np.isin(entry, members[:at]), entry, start)
                candidates = np.concatenate([self._beam(layer, self.vectors[new], entry, BUILD_BEAM)[0], candidates], axis=1)
            layer[new] = self._select(new, candidates)
            # Neighbours link back, and keep the best of their old and new links.
            source, target = np.repeat(new, NEIGHBOURS), layer[new].reshape(-1)
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            nodes, begin, size = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(begin, size)
            back = np.full((len(nodes), NEIGHBOURS), -1, np.int64)
            few = place < NEIGHBOURS
            back[np.repeat(np.arange(len(nodes)), size)[few], place[few]] = source[few]
            layer[nodes] = self._select(nodes, np.concatenate([layer[nodes], back], axis=1))


def beside(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, another at the given cosine to it, in a random direction."""
    away = np.random.default_rng(6).normal(size=vectors.shape).astype(np.float32)
    away -= np.einsum("ij,ij->i", away, vectors)[:, None] * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-6)
    return (cosine * vectors + np.sqrt(1 - cosine**2) * away).astype(np.float32)


def build_graph(vectors: np.ndarray, threshold: float) -> Graph:
    """Build a graph and widen its beam until an audit finds nearly all links above `threshold`.

    The audit compares 256 nodes' links to others with a full scan. It also searches for a made-up
    vector beside each of them, whose cosine to the node is just `threshold`, so that it measures
    something where nodes have no links. If the widest beam misses too many as well, the graph's
    beam is 0.
    """
    graph = Graph(vectors, [])
    order = np.random.default_rng(5).permutation(len(vectors))
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_FACTOR**2:
        sizes.append(sizes[-1] // LAYER_FACTOR)
    for size in sizes[::-1]:
        graph._add_layer(order[:size])
    nodes = order[:AUDITED, None]
    audited = vectors[nodes[:, 0]]
    near = audited @ vectors.T >= threshold
    np.put_along_axis(near, nodes, False, 1)
    true = near.sum(axis=1)
    probes = beside(audited, threshold)
    while graph.beam <= WIDEST_BEAM:
        found, cosines = graph.search(audited, min(graph.beam, len(vectors)))
        narrow = (cosines >= threshold).all(axis=1)  # these get a full scan later
        links = ((cosines >= threshold) & (found != nodes)).sum(axis=1)
        reached = graph.search(probes, min(graph.beam, len(vectors)))[1].max(axis=1) >= threshold - 1e-4
        if links[~narrow].sum() >= AUDIT_RECALL * true[~narrow].sum() and reached.mean() >= PROBE_RECALL:
            return graph
        graph.beam *= 2
    graph.beam = 0
    return graph
