"""A trie over character frequency vectors, for finding word pairs at edit distance 1.

Code points are bucketed into 16 groups, and a word's *frequency vector* holds its count per group,
modulo 8. Each trie level corresponds to one group. An edit decrements at most one count and
increments at most one other, so a search may deviate from the query's path twice: once for a
*surplus* (the query's count is one higher) and once for a *deficit* (one lower). The surplus always
comes first, since a pair that needs the opposite order is found when its other word is the query.

Anagrams share a leaf, so leaves can be very large. An edit leaves one half of the shorter word
unchanged, so a leaf indexes each word by the hashes of both halves, and a search verifies only
candidates that match on one. An *index key* is a frequency vector followed by such a hash slot.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricepanel.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)

LEVELS = 16

_COUNT_BITS, _SLOT_BITS = 3, 15
_COUNT_MASK = 2**_COUNT_BITS - 1
# Deviations used by a search. Using only the surplus leads to words one character shorter.
_NOTHING, _SURPLUS, _BOTH = range(3)
_HEAD, _TAIL = range(2)
_ITEMS_PER_BATCH = 2**17


class EncodedWords:
    """Code points and frequency vectors for an array of non-empty words."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_numpy(zero_copy_only=False))
        self.points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        bins = (
            np.arange(len(words)).repeat(self.lengths) * LEVELS + self.points % LEVELS
        )
        counts = np.bincount(bins, minlength=len(words) * LEVELS).reshape(-1, LEVELS)
        self.vectors = (counts & _COUNT_MASK) @ (
            1 << _COUNT_BITS * np.arange(LEVELS)[::-1]
        )
        hashes = SpanHashes(self.points)
        self._slots = np.stack(
            [self._half_slots(hashes, self.lengths - trim) for trim in (0, 1)]
        )

    def homes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's row index twice, with the two index keys it is stored under."""
        rows = np.arange(len(self.vectors))
        return self.places(rows, self.vectors, np.full(len(rows), _NOTHING))

    def places(
        self, rows: np.ndarray, leaves: np.ndarray, deviations: np.ndarray
    ) -> tuple:
        """Return each row that reached a leaf twice, with the two index keys to probe."""
        slots = self._slots[(deviations == _SURPLUS).view(np.int8), rows]
        return rows.repeat(2), (leaves[:, None] << _SLOT_BITS | slots).ravel()

    def _half_slots(self, hashes: SpanHashes, lengths: np.ndarray) -> np.ndarray:
        stops = self.starts + self.lengths
        heads = hashes.between(self.starts, self.starts + lengths // 2)
        tails = hashes.between(stops - (lengths + 1) // 2, stops)
        slots = (np.stack([heads, tails], axis=1) >> 65 - _SLOT_BITS).astype(np.int64)
        return 2 * slots + [_HEAD, _TAIL]


class _Paths(NamedTuple):
    """Active search paths: the query vector index, current node and deviations used for each."""

    seekers: np.ndarray
    nodes: np.ndarray
    spent: np.ndarray

    def take(self, indices) -> "_Paths":
        return _Paths(*(values[indices] for values in self))

    def children(self, counts: np.ndarray) -> "_Paths":
        """Descend one level along the exact counts, and along adjacent ones if deviations remain."""
        branching = np.flatnonzero(self.spent != _BOTH)
        adjacent = counts[branching] + np.where(
            self.spent[branching] == _NOTHING, -1, 1
        )
        edges = np.concatenate([counts, adjacent]) & _COUNT_MASK
        return _Paths(
            np.concatenate([self.seekers, self.seekers[branching]]),
            np.concatenate([self.nodes, self.nodes[branching]]) << _COUNT_BITS | edges,
            np.concatenate([self.spent, self.spent[branching] + 1]),
        )


class _TrieSearch:
    """Batched depth-first search. Query words with equal vectors share one traversal."""

    def __init__(self, words: EncodedWords):
        self._rows = words.vectors.argsort()
        self._vectors, self._firsts, self._sizes = np.unique(
            words.vectors[self._rows], return_index=True, return_counts=True
        )

    def leaves(
        self, should_visit: Callable[[int, _Paths], np.ndarray]
    ) -> Iterator[tuple]:
        """Yield query rows, the leaves they reach and the deviations used, pruning nodes that
        ``should_visit`` rejects at each depth. Paths are expanded in batches, deepest first.
        """
        query_ids = np.arange(len(self._vectors))
        stack = [
            (
                0,
                _Paths(
                    query_ids,
                    np.zeros_like(query_ids),
                    np.zeros(len(query_ids), np.int8),
                ),
            )
        ]
        while stack:
            depth, paths = stack.pop()
            if depth == LEVELS:
                for batch in slice_by_weight(
                    self._sizes[paths.seekers], _ITEMS_PER_BATCH
                ):
                    yield self.by_word(*paths.take(batch))
                continue
            shift = _COUNT_BITS * (LEVELS - depth - 1)
            paths = paths.children(self._vectors[paths.seekers] >> shift)
            accepted = should_visit(depth + 1, paths).nonzero()[0]
            for start in range(0, len(accepted), _ITEMS_PER_BATCH):
                stack.append(
                    (depth + 1, paths.take(accepted[start : start + _ITEMS_PER_BATCH]))
                )

    def by_word(
        self, query_ids: np.ndarray, *columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand query vector indices to word rows, repeating ``columns`` to match."""
        sizes = self._sizes[query_ids]
        rows = self._rows[concat_ranges(self._firsts[query_ids], sizes)]
        return rows, *(column.repeat(sizes) for column in columns)


def find_candidate_shards(
    words: EncodedWords, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, shard) pairs for the shards that each word's search visits.

    Shards are ranges of index keys, with ``bounds`` as their inclusive upper bounds. Traversal
    stops as soon as it reaches a subtree contained in a single shard.
    """
    search = _TrieSearch(words)
    n_shards = len(bounds) + 1
    visits = []

    def spans_shards(depth: int, paths: _Paths) -> np.ndarray:
        shift = _COUNT_BITS * (LEVELS - depth) + _SLOT_BITS
        first_shard = bounds.searchsorted(paths.nodes << shift)
        in_one_shard = first_shard == bounds.searchsorted(
            paths.nodes << shift | 2**shift - 1
        )
        resolved = np.unique((paths.seekers * n_shards + first_shard)[in_one_shard])
        rows, shards = search.by_word(*np.divmod(resolved, n_shards))
        visits.append(rows * n_shards + shards)
        return ~in_one_shard

    for leaf_batch in search.leaves(spans_shards):
        rows, keys = words.places(*leaf_batch)
        visits.append(np.unique(rows * n_shards + bounds.searchsorted(keys)))
    return np.divmod(np.unique(np.concatenate(visits)), n_shards)


class FrequencyTrie:
    """An index of words stored under ``keys``. Each node is a prefix of some word's vector."""

    def __init__(self, words: EncodedWords, keys: np.ndarray):
        self._words, self._rows = words, keys.argsort()
        self._places, self._firsts, self._sizes = np.unique(
            keys[self._rows], return_index=True, return_counts=True
        )
        self._nodes = [np.unique(self._places >> _SLOT_BITS)]
        for _ in range(LEVELS):
            self._nodes.insert(0, np.unique(self._nodes[0] >> _COUNT_BITS))

    def search(self, queries: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query row, indexed row) pairs at edit distance 1.

        If every word is both indexed and queried, each such pair is yielded exactly once.
        """

        def node_exists(depth: int, paths: _Paths) -> np.ndarray:
            nodes = self._nodes[depth]
            return (
                nodes.take(nodes.searchsorted(paths.nodes), mode="clip") == paths.nodes
            )

        for leaf_batch in _TrieSearch(queries).leaves(node_exists):
            rows, keys = queries.places(*leaf_batch)
            slots = self._places.searchsorted(keys)
            found = self._places.take(slots, mode="clip") == keys
            rows, slots = rows[found], slots[found]
            for batch in slice_by_weight(
                self._sizes[slots] * queries.lengths[rows], _ITEMS_PER_BATCH
            ):
                yield self._verified(queries, rows[batch], slots[batch])

    def _verified(
        self, queries: EncodedWords, rows: np.ndarray, slots: np.ndarray
    ) -> tuple:
        indexed, sizes = self._words, self._sizes[slots]
        rows, candidates = (
            rows.repeat(sizes),
            self._rows[concat_ranges(self._firsts[slots], sizes)],
        )
        by_head = (self._places[slots] & 1 == _HEAD).repeat(sizes)
        len_diff = queries.lengths[rows] - indexed.lengths[candidates]
        valid = (len_diff == 0) | (len_diff == 1)
        rows, candidates, by_head, len_diff = (
            arr[valid] for arr in (rows, candidates, by_head, len_diff)
        )

        lengths = indexed.lengths[candidates]
        bounds = lengths_to_offsets(lengths)
        query_pos = concat_ranges(queries.starts[rows], lengths)
        chars = indexed.points[concat_ranges(indexed.starts[candidates], lengths)]
        mismatches = np.append(
            np.flatnonzero(queries.points[query_pos] != chars), len(chars)
        )
        prefix_len = np.minimum(
            mismatches[mismatches.searchsorted(bounds[:-1])] - bounds[:-1], lengths
        )
        cum_mismatches = lengths_to_offsets(
            queries.points[query_pos + len_diff.repeat(lengths)] != chars
        )
        suffix_start = np.minimum(bounds[:-1] + prefix_len + 1 - len_diff, bounds[1:])
        is_match = (cum_mismatches[bounds[1:]] == cum_mismatches[suffix_start]) & (
            by_head == (prefix_len >= lengths // 2)
        )
        # Words in the same leaf match each other and themselves, so emit a pair only when the
        # query sorts first.
        edit_pos = bounds[:-1] + np.minimum(prefix_len, lengths - 1)
        same_leaf = queries.vectors[rows] == indexed.vectors[candidates]
        is_match &= ~same_leaf | (queries.points[query_pos[edit_pos]] < chars[edit_pos])
        return rows[is_match], candidates[is_match]
