"""Compact windows, interval joins and candidate verification for passage search within a task.

A text is a sequence of *tokens*, the hashes of its word shingles. In the Cartesian tree of the
tokens under one hash function, the node at position ``centre`` covers ``[start, stop)``. Every
span in that range that includes the centre has the centre's value as its min-hash, so a single
node represents all of them (Feng and Deng, 2021; Peng, Wang and Deng, 2023).
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash

from pricepanel.llm.arrays import mix64, lengths_to_offsets
from pricepanel.llm.documents import iter_lowercase_words

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Ties are broken by scrambled position, which keeps the tree of a repetitive text shallow.
_SCRAMBLE_MULTIPLIER = 0x9E3779B1
_UNSCRAMBLE_MULTIPLIER = pow(_SCRAMBLE_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = 2**32 - 1
_CELLS_AT_ONCE = 2**18
_EPSILON = 1e-9
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


class CompactWindows(NamedTuple):
    """Cartesian tree nodes, stored as parallel arrays."""

    starts: np.ndarray
    centres: np.ndarray
    stops: np.ndarray

    def beginnings(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's half-open range of start positions for spans of ``width`` tokens."""
        return (
            np.maximum(self.starts, self.centres - width + 1),
            np.minimum(self.centres, self.stops - width) + 1,
        )


def word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    is_space = np.frombuffer((b" " + text).translate(_IS_SPACE), bool)
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word after lowercasing its ASCII letters."""
    words = chain.from_iterable(iter_lowercase_words(text))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_text_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash the words of a text and apply :func:`hash_shingles` to them."""
    return hash_shingles(word_hashes(text), shingle_words)


def hash_shingles(hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle of ``shingle_words`` consecutive words."""
    n_shingles = max(len(hashes) - shingle_words + 1, 0)
    tokens = hashes[:n_shingles].copy()
    for offset in range(1, shingle_words):
        tokens *= _HASH_MULTIPLIER
        tokens += hashes[offset : offset + n_shingles]
    return tokens


def rehash_tokens(tokens: np.ndarray, hash_index: int) -> np.ndarray:
    """Rehash tokens with the independent hash function selected by ``hash_index``."""
    return mix64(tokens + np.uint64(_HASH_MULTIPLIER * (hash_index + 1) % 2**64))


def compact_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Return the Cartesian tree nodes that span at least ``width`` values.

    ``offsets`` delimits the texts, each of which has its own tree. All trees are built together,
    top-down. A text of ``n`` tokens has about ``2 n / width`` such nodes.
    """
    positions = np.arange(len(values), dtype=np.uint64)
    sort_keys = np.append(
        values >> 32 << 32 | positions * _SCRAMBLE_MULTIPLIER & _LOW_32_MASK,
        np.uint64(0),
    )
    spans = np.stack([offsets[:-1], offsets[1:]], axis=1)
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        starts, stops = spans.T
        min_keys = np.minimum.reduceat(sort_keys[: stops[-1] + 1], spans.ravel())[::2]
        centres = (min_keys * _UNSCRAMBLE_MULTIPLIER & _LOW_32_MASK).view(np.int64)
        nodes.append(np.stack([starts, centres, stops]))
        spans = np.stack([starts, centres, centres + 1, stops], axis=1).reshape(-1, 2)
    return CompactWindows(*np.hstack(nodes))


def find_covered_intervals(
    starts: np.ndarray, stops: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted maximal intervals covered by at least ``depth`` input intervals."""
    starts = np.sort(starts)[depth - 1 :]
    stops = np.sort(stops)[: len(starts)]
    starts, stops = starts[starts < stops], stops[starts < stops]
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(stops[gaps], stops[-1:])


def find_similar_spans(
    own: np.ndarray,
    other: np.ndarray,
    width: int,
    similarity: float,
    target_mask: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the maximal spans of ``own`` similar to a span of ``other``, with their Jaccard index.

    Both spans have at least ``width`` tokens and start and end with a shared token, so the words
    surrounding a passage are excluded. The search is exhaustive, and spans may overlap. If
    ``target_mask`` is given, yield only enough spans to cover every target token that the full
    result would cover.
    """
    vocabulary, codes = np.unique(np.concatenate([own, other]), return_inverse=True)
    own, other = codes[: len(own)], codes[len(own) :]
    in_own, in_other = (
        np.bincount(side, minlength=len(vocabulary)) > 0 for side in (own, other)
    )
    left = in_other[own].nonzero()[0]
    right = in_own[other].nonzero()[0]
    if not len(left) or min(left[-1] - left[0], right[-1] - right[0]) + 1 < width:
        return
    offset, own, other = (
        int(left[0]),
        own[left[0] : left[-1] + 1],
        other[right[0] : right[-1] + 1],
    )
    union = np.count_nonzero(np.bincount(np.concatenate([own, other])))
    if (jaccard := np.count_nonzero(in_own & in_other) / union) >= similarity:
        yield offset, offset + len(own), jaccard
        return
    search = _SimilarSpanSearch(own, other, len(vocabulary), width, similarity)
    if target_mask is None:
        spans = search.parts(np.ones(len(own), bool), leaping=False)
    else:
        spans = search.cover(target_mask[offset : offset + len(own)].copy())
    for start, stop, jaccard in spans:
        yield offset + start, offset + stop, jaccard


def previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    order = tokens.argsort(kind="stable")
    previous = np.full(len(tokens), -1)
    is_repeat = tokens[order[1:]] == tokens[order[:-1]]
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def count_distinct_in_ranges(
    previous: np.ndarray, mask: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Count the distinct tokens in ``mask`` between each start (row) and later stop (column).

    ``starts`` and ``stops`` must be sorted. ``previous`` comes from :func:`previous_occurrences`.
    """
    prefix_sums = lengths_to_offsets(mask)
    counts = prefix_sums[stops] - prefix_sums[starts, None]
    if len(repeats := (mask & (previous >= 0)).nonzero()[0]):
        repeat_counts = np.zeros((len(starts) + 1, len(stops) + 1), np.int64)
        cells = starts.searchsorted(previous[repeats], "right"), stops.searchsorted(
            repeats, "right"
        )
        np.add.at(repeat_counts, cells, 1)
        counts -= repeat_counts[:0:-1, :-1].cumsum(0)[::-1].cumsum(1)
    return counts


def _blocks(starts: np.ndarray, stops: np.ndarray) -> Iterator[np.ndarray]:
    """Split ``starts`` into blocks to bound the memory of their cross product with ``stops``."""
    block_size = _CELLS_AT_ONCE // (len(stops) + 1) + 1
    return (
        starts[offset : offset + block_size]
        for offset in range(0, len(starts), block_size)
    )


class _SimilarSpanSearch:
    """Search for similar spans in two texts whose tokens are encoded as integers below ``size``.

    Adding the same token to two spans never lowers their similarity, so a maximal span starts
    and ends at the boundaries of token runs common to both texts.
    """

    def __init__(
        self,
        own: np.ndarray,
        other: np.ndarray,
        size: int,
        width: int,
        similarity: float,
    ):
        self.own, self.other, self.size = own, other, size
        self.width, self.similarity = width, similarity
        self.previous = previous_occurrences(other)
        first = np.full(size, len(other))
        last = np.full(size, -1)
        np.minimum.at(first, other, np.arange(len(other)))
        np.maximum.at(last, other, np.arange(len(other)))
        self.first, self.last = first[own], last[own]

    def cover(self, uncovered: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield similar spans with little overlap, then spans for any tokens still uncovered."""
        for leaping in True, False:
            n_uncovered = np.count_nonzero(uncovered)
            for start, stop, jaccard in self.parts(uncovered, leaping=leaping):
                if uncovered[start:stop].any():
                    uncovered[start:stop] = False
                    yield start, stop, jaccard
            if np.count_nonzero(uncovered) in (0, n_uncovered):
                return

    def parts(
        self, target_mask: np.ndarray, *, leaping: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each start's longest similar span with a target token, if it extends past earlier
        results. With ``leaping``, skip ahead to the last start inside the yielded span.
        """
        shared, previous, last_stop, min_start = (
            self.last >= 0,
            previous_occurrences(self.own),
            0,
            0,
        )
        other_only_counts = lengths_to_offsets(
            ~self._holds(self.own)[self.other] & (self.previous < 0)
        )
        all_starts = (shared & self._begins_run(self.own, self.other)).nonzero()[0]
        stops = (
            shared & self._begins_run(self.own[::-1], self.other[::-1])[::-1]
        ).nonzero()[0] + 1

        def is_eligible(starts: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(target_mask)
            row_starts = starts[:, None]
            return (
                (prefix_sums[stops] > prefix_sums[row_starts])
                & (stops > last_stop)
                & (row_starts >= min_start)
            )

        for starts in _blocks(all_starts, stops):
            if starts[-1] < min_start or not target_mask[starts[0] :].any():
                continue
            intersection = count_distinct_in_ranges(previous, shared, starts, stops)
            core_starts, core_stops = self._core(starts[:, None], stops)
            sizes = intersection + count_distinct_in_ranges(
                previous, ~shared, starts, stops
            )
            union = sizes + np.maximum(
                other_only_counts[core_stops] - other_only_counts[core_starts], 0
            )
            candidates = intersection / np.maximum(union, 1) >= self.similarity
            candidates &= (stops - starts[:, None] >= self.width) & is_eligible(starts)
            for row in candidates.any(axis=1).nonzero()[0]:
                while len(columns := candidates[row].nonzero()[0]):
                    start = int(starts[row])
                    stop = int(stops[columns[-1]])
                    jaccard, min_changes = self._closest(start, stop)
                    if jaccard >= self.similarity:
                        yield start, stop, jaccard
                        last_stop, min_start = (
                            stop,
                            leaping * all_starts[all_starts < stop][-1],
                        )
                        candidates &= is_eligible(starts)
                    else:
                        remaining = starts[row:], stops, sizes[row:]
                        candidates[row:] &= self._may_do_better(
                            *remaining, columns[-1], min_changes
                        )

    def _may_do_better(
        self, starts, stops, sizes, failed_column: int, min_changes: float
    ) -> np.ndarray:
        """Return a mask of the spans that differ enough from a rejected span to remain candidates.

        The rejected span runs from ``starts[0]`` to ``stops[failed_column]``. Spans are compared
        by their distinct token counts (``sizes``), so in a repetitive text one rejection prunes
        all the spans that only repeat it.
        """
        changes = (
            2 * np.maximum(sizes[0], sizes[0, failed_column])
            - sizes[0, failed_column]
            - sizes
        )
        same_start = self.own[starts, None] == self.own[starts[0]]
        same_ends = same_start & (
            self.own[stops - 1] == self.own[stops[failed_column] - 1]
        )
        return (changes >= min_changes - _EPSILON) & ~(same_ends & (changes == 0))

    def _holds(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(tokens, minlength=self.size) > 0

    def _begins_run(self, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Flag each token of ``own`` unless it always has that same predecessor in ``other``."""
        predecessors = np.append(-1, other[:-1])
        unique_predecessor = np.full(self.size, -1)
        unique_predecessor[other] = predecessors
        unique_predecessor[other[unique_predecessor[other] != predecessors]] = -1
        return unique_predecessor[own] != np.append(-2, own[:-1])

    def _core(self, start, stop) -> tuple:
        """Return the latest start and earliest stop of a match with both end tokens of a span."""
        return (
            np.minimum(self.last[start], self.last[stop - 1]),
            np.maximum(self.first[start], self.first[stop - 1]) + 1,
        )

    def _closest(self, start: int, stop: int) -> tuple[float, float]:
        """Return the similarity of a span of ``own`` to its best match, and a lower bound on the
        number of distinct tokens it must gain or lose to reach the similarity threshold.
        """
        in_span = self._holds(self.own[start:stop])
        shared = in_span[self.other]
        padded = np.concatenate([[False], shared, [False]])
        starts, stops = (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).T
        head_counts, tail_counts = (
            lengths_to_offsets(self.other == self.own[end]) for end in (start, stop - 1)
        )
        best_jaccard, min_changes = 0.0, np.inf
        for block in _blocks(starts, stops):
            intersection = count_distinct_in_ranges(self.previous, shared, block, stops)
            other_only = count_distinct_in_ranges(self.previous, ~shared, block, stops)
            union = np.count_nonzero(in_span) + np.maximum(other_only, 0)
            row_starts = block[:, None]
            has_ends = (head_counts[stops] > head_counts[row_starts]) & (
                tail_counts[stops] > tail_counts[row_starts]
            )
            best_jaccard = (intersection / union)[
                has_ends & (stops - row_starts >= self.width)
            ].max(initial=best_jaccard)
            min_changes = min(
                min_changes, (self.similarity * union - intersection).min()
            )
        return float(best_jaccard), float(min_changes)
