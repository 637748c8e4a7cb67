"""Connected components, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricepanel.llm.shards import settle
from pricepanel.operators.joins import lookup_join


class Forest:
    """Union-find over the integers below ``size``, with edges added in batches.

    Buffered edges are merged whenever they outnumber the nodes, which bounds memory use for
    dense components.
    """

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._waiting: list[np.ndarray] = []
        self._waiting_links = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each ``left`` node and the corresponding ``right`` node."""
        if len(left):
            self._waiting.append(np.stack([left, right]))
            self._waiting_links += len(left)
        if self._waiting_links > len(self._roots):
            self._fold()

    def roots(self) -> np.ndarray:
        """Return each node's root, the smallest node in its component."""
        if self._waiting:
            self._fold()
        return self._roots

    def _fold(self) -> None:
        roots = self._roots.copy()
        edges = roots[np.concatenate(self._waiting, axis=1)]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            edges = roots[edges]
        self._roots, self._waiting, self._waiting_links = roots, [], 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each node's smallest reachable node as ``root``.

    Nodes that are their own root are omitted. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until only stars remain, so the number of iterations grows with the logarithm
    of the component size. No step collects a node's adjacency list.
    """
    oriented_edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = settle(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its smallest neighbour, if that is smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "root"), ["root"]
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
