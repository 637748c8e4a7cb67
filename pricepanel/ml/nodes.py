"""Serialization of trees to and from a node table, the format for storing and exchanging models.

A numeric value goes left if it is at most ``threshold``. A category goes to the side that lists
it. Nulls and unlisted categories follow ``missing_left``. A model's prediction is the sum of the
``leaf_value`` reached in each of its trees.
"""

import heapq
import sys
from collections.abc import Iterable, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricepanel.ml.trees import MAX_LEAVES, MISSING_BIN, Binning, Tree

MAX_NODES = 500_000
_MAX_FLOAT = sys.float_info.max


class Node(NamedTuple):
    """One row of a node table."""

    node_id: int
    model_name: str
    tree_no: int
    is_root: bool
    is_leaf: bool
    feature: str
    threshold: float
    left_values: list[str]
    right_values: list[str]
    missing_left: bool
    left_id: int
    right_id: int
    leaf_value: float


def collect_nodes(nodes_df: DataFrame, max_nodes: int = MAX_NODES) -> list[Node]:
    """Collect a node table to the driver, raising if it is too large to send to every task."""
    arrow_table = nodes_df.select(*Node._fields).limit(max_nodes + 1).toArrow()
    if arrow_table.num_rows > max_nodes:
        raise ValueError(f"the models have more than {max_nodes} nodes")
    columns = {name: arrow_table[name].to_numpy().tolist() for name in Node._fields}
    for array_col in "left_values", "right_values":
        columns[array_col] = [values.tolist() for values in columns[array_col]]
    return list(map(Node, *columns.values()))


def binning_from_nodes(
    nodes: Iterable[Node], categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> Binning:
    """Build a binning from exactly the categories and thresholds that the nodes split on."""
    vocabularies = {feature: set() for feature in categorical_cols}
    edges = {feature: set() for feature in numeric_cols}
    for node in nodes:
        if node.is_leaf:
            continue
        if node.feature in vocabularies:
            vocabularies[node.feature].update(node.left_values, node.right_values)
        elif node.feature in edges:
            edges[node.feature].add(node.threshold)
        else:
            raise ValueError(
                f"node {node.node_id} splits on unknown feature {node.feature!r}"
            )
    return Binning(
        {feature: sorted(values - {None}) for feature, values in vocabularies.items()},
        {feature: sorted(values) for feature, values in edges.items()},
    )


def trees_from_nodes(nodes: Sequence[Node], binning: Binning) -> dict[int, Tree]:
    """Build one model's trees, in ascending order of ``tree_no``."""
    nodes_by_id = {node.node_id: node for node in nodes}
    upper_bounds = {
        feature: np.array([*edges, _MAX_FLOAT])
        for feature, edges in binning.edges.items()
    }

    def build_left_mask(node: Node) -> np.ndarray:
        if node.feature in upper_bounds:
            return np.append(
                node.missing_left, upper_bounds[node.feature] <= node.threshold
            )
        goes_left = dict.fromkeys(node.right_values, False) | dict.fromkeys(
            node.left_values, True
        )
        vocabulary = binning.vocabularies[node.feature]
        return np.array(
            [
                node.missing_left,
                *(goes_left.get(c, node.missing_left) for c in vocabulary),
            ]
        )

    def build_tree(root: Node) -> Tree:
        # Visiting nodes in order of child ID replays the splits in their original order.
        tree = Tree(binning)
        leaf_values = {}
        heap = [(root.left_id, 0, root)]
        while heap:
            _, leaf, node = heapq.heappop(heap)
            if node.is_leaf:
                leaf_values[leaf] = node.leaf_value
                continue
            right = tree.split(leaf, node.feature, build_left_mask(node))
            for child_leaf, child in (leaf, nodes_by_id[node.left_id]), (
                right,
                nodes_by_id[node.right_id],
            ):
                heapq.heappush(heap, (child.left_id, child_leaf, child))
        tree.values = [leaf_values[leaf] for leaf in range(tree.n_leaves)]
        return tree

    roots = sorted(
        (node for node in nodes if node.is_root), key=lambda node: node.tree_no
    )
    return {root.tree_no: build_tree(root) for root in roots}


def nodes_from_trees(models: dict[str, dict[int, Tree]]) -> list[Node]:
    """Flatten the given trees into node rows. A tree's IDs depend only on its model and number."""
    nodes = []
    for model_index, (name, trees) in enumerate(models.items()):
        for tree_no, tree in trees.items():
            root_id = (tree_no * len(models) + model_index) * 2 * MAX_LEAVES
            nodes += _flatten_tree(tree, name, tree_no, root_id)
    return nodes


def _flatten_tree(
    tree: Tree, model_name: str, tree_no: int, root_id: int
) -> Iterable[Node]:
    leaf_ids = [root_id]
    for split_index, (leaf, feature, goes_left) in enumerate(tree.splits):
        node_id = leaf_ids[leaf]
        left_id = root_id + 2 * split_index + 1
        base_fields = (node_id, model_name, tree_no, node_id == root_id, False, feature)
        yield Node(
            *base_fields,
            *_build_split_rule(tree.binning, feature, goes_left),
            left_id,
            left_id + 1,
            0.0,
        )
        leaf_ids[leaf] = left_id
        leaf_ids.append(left_id + 1)
    for node_id, value in zip(leaf_ids, tree.values or [0.0] * tree.n_leaves):
        base_fields = (node_id, model_name, tree_no, node_id == root_id, True, "")
        yield Node(*base_fields, 0.0, [], [], False, node_id, node_id, value)


def _build_split_rule(
    binning: Binning, feature: str, goes_left: np.ndarray
) -> tuple[float, list, list, bool]:
    missing_left = bool(goes_left[MISSING_BIN])
    non_missing_left = goes_left[1:]
    if feature in binning.edges:
        thresholds = [-_MAX_FLOAT, *binning.edges[feature], _MAX_FLOAT]
        return thresholds[np.count_nonzero(non_missing_left)], [], [], missing_left
    vocabulary = binning.vocabularies[feature]
    left, right = (
        list(compress(vocabulary, mask.tolist()))
        for mask in (non_missing_left, ~non_missing_left)
    )
    return 0.0, left, right, missing_left
