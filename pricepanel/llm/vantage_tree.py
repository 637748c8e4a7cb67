"""Vantage-point trees over 64-bit fingerprints, under Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1


class HammingMetric(NamedTuple):
    """Hamming distance over the bit mask ``bits``, with ``reach`` as the maximum match distance."""

    bits: int
    reach: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        """Return the distance from each point to the vantage point."""
        return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(self.bits))


class _Split(NamedTuple):
    metric: HammingMetric
    vantage: int
    radius: int
    inner: int


class VantageTree:
    """An index that recursively partitions distinct points by distance from a vantage point.

    Each node uses the first of ``metrics`` that separates its points. ``leaves`` holds the
    indices of the points in each leaf.
    """

    def __init__(
        self, points: np.ndarray, metrics: list[HammingMetric], leaf_size: int
    ):
        self.leaves: list[np.ndarray] = []
        self._nodes: list[_Split | int] = [0]
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            split = (
                self._split(points[indices], metrics)
                if len(indices) > leaf_size
                else None
            )
            if split is None:
                self._nodes[node] = len(self.leaves)
                self.leaves.append(indices)
                continue
            self._nodes[node] = split
            self._nodes += [0, 0]
            inside = (
                split.metric.distances(points[indices], split.vantage) <= split.radius
            )
            stack += [
                (split.inner + 1, indices[~inside]),
                (split.inner, indices[inside]),
            ]

    def _split(self, points: np.ndarray, metrics: list[HammingMetric]) -> _Split | None:
        vantage = int(points[len(points) // 2])
        for metric in metrics:
            cumulative_counts = np.bincount(metric.distances(points, vantage)).cumsum()[
                :-1
            ]
            if len(cumulative_counts):
                radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
                return _Split(metric, vantage, radius, len(self._nodes))
        return None

    def descend(
        self, queries: np.ndarray, *, overlap: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each visited leaf and the indices of the queries routed to it.

        With ``overlap``, a query is also routed to every leaf that may contain a match. By the
        triangle inequality, the distances of a query and its match from a vantage point differ
        by at most the metric's ``reach``, which prunes one branch of most splits.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            split = self._nodes[node]
            if isinstance(split, int):
                yield split, query_indices
                continue
            distances = split.metric.distances(queries[query_indices], split.vantage)
            margin = split.metric.reach if overlap else 0
            stack.append(
                (split.inner + 1, query_indices[distances > split.radius - margin])
            )
            stack.append(
                (split.inner, query_indices[distances <= split.radius + margin])
            )
