"""Hierarchical navigable small-world (HNSW) index over unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are batched so that they can be vectorized with NumPy.
"""

import math

import numpy as np

from pricepanel.llm.arrays import run_bounds

NO_NODE = -1

_BATCH_SIZE = 256
# Each beam slot is packed into one integer: distance, node ID and expanded flag, high bits first.
_EMPTY_SLOT = np.iinfo(np.int64).max


class HNSWIndex:
    """An HNSW graph. ``layers`` holds each layer's adjacency lists, from the base layer upwards.

    The vectors must be in random order: each layer takes the first ``1 / degree`` of the layer
    below, which is then equivalent to assigning each node a random level.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, build_beam: int = 48):
        self._vectors = vectors.astype(np.float32)
        self._degree = degree
        self._build_beam = max(build_beam, 3 * degree)
        self.layers = [np.full((len(vectors), 2 * degree), NO_NODE)]
        while (layer_size := len(self.layers[-1])) > degree:
            self.layers.append(
                np.full((math.ceil(layer_size / degree), degree), NO_NODE)
            )
        num_inserted = 1
        while num_inserted < len(vectors):
            new_nodes = np.arange(
                num_inserted,
                min(len(vectors), num_inserted + min(num_inserted, _BATCH_SIZE)),
            )
            self._insert(new_nodes)
            num_inserted += len(new_nodes)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest nodes and cosine similarities.

        Similarities are single precision. The search is exact if the beam can hold every node.
        """
        queries = queries.astype(np.float32)
        num_nodes = len(self._vectors)
        if beam_width >= num_nodes:
            return np.indices((len(queries), num_nodes))[1], queries @ self._vectors.T
        entry_points = np.zeros((len(queries), 1), np.int64)
        for adjacency in self.layers[:0:-1]:
            entry_points, _ = self._walk(adjacency, queries, entry_points, 1)
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search a layer, expanding each query's nearest unexpanded node until none remain."""
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        while len(active):
            is_unvisited = ~visited[active[:, None], candidates]
            query_idx = active[is_unvisited.nonzero()[0]]
            nodes = candidates[is_unvisited]
            visited[query_idx, nodes] = True
            cosines = np.vecdot(
                queries.take(query_idx, axis=0), self._vectors.take(nodes, axis=0)
            )
            slots = np.full(candidates.shape, _EMPTY_SLOT)
            slots[is_unvisited] = (2 - cosines).view(np.int32).astype(
                np.int64
            ) << 32 | nodes << 1
            best_slots = np.sort(np.hstack([beams[active], slots]))[:, :beam_width]
            nearest_idx = np.arange(len(active)), (best_slots & 1).argmin(axis=1)
            selected = best_slots[nearest_idx]
            best_slots[nearest_idx] |= 1
            beams[active] = best_slots
            was_unexpanded = selected & 1 == 0
            active = active[was_unexpanded]
            candidates = adjacency[_decode_node_ids(selected[was_unexpanded])]
        is_filled = beams != _EMPTY_SLOT
        cosines = 2 - (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(is_filled, _decode_node_ids(beams), NO_NODE), np.where(
            is_filled, cosines, -np.inf
        )

    def _insert(self, new_nodes: np.ndarray) -> None:
        queries = self._vectors[new_nodes]
        nearest = np.zeros((len(new_nodes), 1), np.int64)
        for adjacency in reversed(self.layers):
            num_in_layer = np.count_nonzero(new_nodes < len(adjacency))
            nearest, _ = self._walk(
                adjacency, queries, nearest, self._build_beam if num_in_layer else 1
            )
            if num_in_layer:
                # Nodes inserted in the same batch cannot yet reach each other through the graph.
                peers = np.argsort(
                    -(queries[:num_in_layer] @ queries[:num_in_layer].T)
                )[:, : self._degree]
                candidates = np.hstack([nearest[:num_in_layer], new_nodes[peers]])
                neighbours = self._select(
                    new_nodes[:num_in_layer], candidates, self._degree
                )
                adjacency[new_nodes[:num_in_layer], : self._degree] = neighbours
                self._link_back(
                    adjacency,
                    np.repeat(new_nodes[:num_in_layer], self._degree),
                    neighbours.ravel(),
                )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning any closer to a selected one than to the node.

        Pruned candidates backfill each list up to the degree. Otherwise, duplicates of a vector
        would all link only to that vector, and most would have no incoming edge.
        """
        cosines = np.vecdot(self._vectors[candidates], self._vectors[nodes, None])
        cosines[(candidates == NO_NODE) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-cosines)[:, : self._build_beam]
        candidates, cosines = (
            np.take_along_axis(x, order, 1) for x in (candidates, cosines)
        )
        vectors = self._vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        keep_mask = np.isfinite(cosines)
        for i in range(candidates.shape[1] - 1):
            keep_mask[:, i + 1 :] &= ~(keep_mask[:, i, None] & occludes[:, i, i + 1 :])
        selected_idx = np.argsort(~keep_mask, kind="stable")[:, :max_neighbours]
        neighbours = np.take_along_axis(
            np.where(np.isfinite(cosines), candidates, NO_NODE), selected_idx, 1
        )
        num_neighbours = np.maximum(keep_mask.sum(axis=1, keepdims=True), self._degree)
        return np.where(np.arange(max_neighbours) < num_neighbours, neighbours, NO_NODE)

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, and reselect neighbours for any adjacency list that overflows."""
        is_missing = (targets != NO_NODE) & (
            adjacency[targets] != sources[:, None]
        ).all(axis=1)
        order = np.argsort(targets[is_missing], kind="stable")
        sources = sources[is_missing][order]
        targets = targets[is_missing][order]
        bounds = run_bounds(targets)
        row_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        nodes = targets[bounds[:-1]]
        max_neighbours = adjacency.shape[1]
        incoming = np.full((len(nodes), self._degree), NO_NODE)
        incoming[
            row_idx, (np.arange(len(targets)) - bounds[row_idx]) % self._degree
        ] = sources
        merged = np.sort(np.hstack([adjacency[nodes], incoming]))[:, ::-1]
        adjacency[nodes] = merged[:, :max_neighbours]
        overflow_rows = np.flatnonzero(merged[:, max_neighbours] != NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            chunk = overflow_rows[start : start + _BATCH_SIZE]
            adjacency[nodes[chunk]] = self._select(
                nodes[chunk], merged[chunk], max_neighbours
            )


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1
