"""Decision trees over binned features, represented for vectorized batch scoring on executors.

A tree has at most 31 leaves, so the leaves reachable for a feature value fit into one 32-bit
mask. The bitwise AND of a row's masks has exactly one bit set, which identifies its leaf. This
is branch-free and scores hundreds of trees at once. The approach follows Lucchese et al.,
"QuickScorer" (SIGIR 2015).
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

MAX_LEAVES = 31
MISSING_BIN = 0

# Rows are scored in batches of about this many row-tree pairs, to fit in the CPU cache.
_PAIRS_PER_BATCH = 2**15


class Binning:
    """Maps feature values to bins. Bin indices are numbered consecutively across all features.

    A feature's first bin holds nulls and unknown categories. It is followed by one bin per
    category, or one per interval between ``edges``, with the upper edge inclusive.
    """

    def __init__(
        self, vocabularies: Mapping[str, list[str]], edges: Mapping[str, list[float]]
    ):
        self.vocabularies = dict(vocabularies)
        self.edges = dict(edges)
        self.features = [*vocabularies, *edges]
        sizes = [len(v) + 1 for v in vocabularies.values()] + [
            len(e) + 2 for e in edges.values()
        ]
        offsets = [0, *accumulate(sizes)]
        self.spans = dict(zip(self.features, map(slice, offsets, offsets[1:])))
        self.n_bins = offsets[-1]

    def encode(self, columns) -> np.ndarray:
        """Bin Arrow columns, keyed by feature name, into an array of shape (features, rows)."""
        binned = [
            self._category_bins(name, columns[name]) for name in self.vocabularies
        ]
        binned += [self._number_bins(name, columns[name]) for name in self.edges]
        offsets = np.array([[span.start] for span in self.spans.values()])
        return (np.stack(binned) + offsets).astype(np.min_scalar_type(self.n_bins))

    def _category_bins(self, feature: str, column) -> np.ndarray:
        category_to_bin = {
            category: index
            for index, category in enumerate(self.vocabularies[feature], 1)
        }
        encoded = column.dictionary_encode(null_encoding="encode")
        bins = [
            category_to_bin.get(category, MISSING_BIN)
            for category in encoded.dictionary.to_pylist()
        ]
        return np.array(bins, np.intp)[encoded.indices.to_numpy()]

    def _number_bins(self, feature: str, column) -> np.ndarray:
        values = column.to_numpy(zero_copy_only=False)
        bins = np.searchsorted(self.edges[feature], values) + 1
        return np.where(np.isnan(values), MISSING_BIN, bins)


class Tree:
    """A decision tree built by splitting leaves. It is finished once its leaf ``values`` are set."""

    def __init__(self, binning: Binning):
        self.binning = binning
        self.masks = np.ones(binning.n_bins, np.uint32)
        self.splits: list[tuple[int, str, np.ndarray]] = []
        self.values: Sequence[float] = ()

    @property
    def n_leaves(self) -> int:
        """The current number of leaves."""
        return len(self.splits) + 1

    def split(self, leaf: int, feature: str, goes_left: np.ndarray) -> int:
        """Split ``leaf``, keeping the ``goes_left`` bins in it, and return the new right leaf's index."""
        right = self.n_leaves
        if right == MAX_LEAVES:
            raise ValueError(f"a tree may have at most {MAX_LEAVES} leaves")
        self.masks |= (self.masks >> leaf & 1) << right
        bits_to_clear = np.where(goes_left, np.uint32(1 << right), np.uint32(1 << leaf))
        self.masks[self.binning.spans[feature]] &= ~bits_to_clear
        self.splits.append((leaf, feature, goes_left))
        return right


class Forest(NamedTuple):
    """Trees that share a binning, packed into arrays that are sent to the executors."""

    masks: np.ndarray
    values: np.ndarray
    n_leaves: list[int]

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> "Forest":
        """Pack one or more trees. Unfinished trees get leaf values of 0."""
        values = np.zeros((len(trees), MAX_LEAVES))
        for tree_values, tree in zip(values, trees):
            tree_values[: len(tree.values)] = tree.values
        masks = np.stack([tree.masks for tree in trees], axis=1)
        return cls(masks, values, [tree.n_leaves for tree in trees])

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index in each tree, in batches of shape (rows, trees)."""
        batch_size = max(_PAIRS_PER_BATCH // len(self.n_leaves), 1)
        for start in range(0, max(bins.shape[1], 1), batch_size):
            first_bins, *remaining_bins = bins[:, start : start + batch_size]
            leaf_masks = self.masks.take(first_bins, axis=0)
            for feature_bins in remaining_bins:
                leaf_masks &= self.masks.take(feature_bins, axis=0)
            yield np.bitwise_count(leaf_masks - 1)

    def outputs(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf values for each batch from :meth:`leaves`."""
        tree_offsets = np.arange(len(self.n_leaves)) * MAX_LEAVES
        return (self.values.take(leaves + tree_offsets) for leaves in self.leaves(bins))

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row."""
        return np.concatenate([outputs.sum(axis=1) for outputs in self.outputs(bins)])
