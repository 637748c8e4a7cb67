"""Configuration and per-segment matching logic for passage deduplication."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pricepanel.llm.arrays import lengths_to_offsets
from pricepanel.llm.compact_windows import (
    previous_occurrences,
    hash_shingles,
    find_similar_spans,
)

_TOLERANCE = 1e-4


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search settings for detecting repeated passages.

    A repeated passage has at least ``min_words`` words, and its shingle set has a Jaccard
    similarity of at least ``similarity`` with a passage in another document. It becomes a candidate
    when ``votes`` of its ``hashes`` min-hashes are shared; the defaults miss about 1% of the
    shortest, least similar passages. The search for sources then continues until the remaining
    text contains no such passage.

    With ``exact``, all text is searched and every source that could extend a removed span is
    compared. This requires counting all shingles and is quadratic in the size of a near-duplicate
    cluster.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    votes: int = 4
    exact: bool = False

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.min_words and 0 < self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage needs several shingles, and no more votes than hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """The number of tokens (shingles) in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def tokens_in(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``tokens`` that also occur in ``other_tokens``."""
    if not len(sorted_tokens := np.sort(other_tokens)):
        return np.zeros(len(tokens), bool)
    return sorted_tokens.take(sorted_tokens.searchsorted(tokens), mode="clip") == tokens


class QuerySegment:
    """Hashed words to match against sources. ``whole`` marks intact tokens, with no word removed.

    A passage is resolved once none of the tokens it shares with its source are intact.
    """

    def __init__(
        self,
        passages: PassageConfig,
        words: np.ndarray | bytes,
        whole: bytes | None = None,
    ):
        self.passages = passages
        self.words = np.frombuffer(words, np.uint64)
        self.tokens = hash_shingles(self.words, passages.shingle_words)
        self.whole = np.frombuffer(bytearray(whole or b"\1" * len(self.tokens)), bool)

    def cut(self, start: int, stop: int) -> None:
        """Mark a range of words as removed."""
        self.whole[max(start - self.passages.shingle_words + 1, 0) : stop] = False

    def cut_like(
        self, source_tokens: np.ndarray, first: int = 0, last: int | None = None
    ) -> Iterator[tuple[int, int, float]]:
        """Remove unresolved spans in a token range that are similar to part of ``source_tokens``.
        Yields the word range and Jaccard similarity of each removed span."""
        query_tokens = self.tokens[first:last]
        whole = self.whole[first:last]
        passages = self.passages
        if (
            not whole.any()
            or not (unresolved := whole & tokens_in(query_tokens, source_tokens)).any()
        ):
            return
        similar_spans = find_similar_spans(
            query_tokens, source_tokens, passages.width, passages.similarity, unresolved
        )
        for start, stop, jaccard in similar_spans:
            span = first + start, first + stop + passages.shingle_words - 1
            self.cut(*span)
            yield *span, jaccard

    def hopeful(self, shared: np.ndarray) -> np.ndarray:
        """Return a mask of the ``shared`` tokens that could be part of an unresolved passage.

        A viable span starts and ends with shared tokens and has a non-negative score,
        ``intersection - similarity * union``. Where a run of shared tokens ends, the source
        diverges, adding its :meth:`_departures` to the union; only the source's final run is exempt.
        Uncertain cases, such as repeated tokens or a source with fewer of the shared tokens, are
        scored optimistically, so the filter has no false negatives.

        ``shared`` may be two-dimensional, with one row per source.
        """
        viable = np.zeros_like(np.atleast_2d(shared))
        viable_rows = self._balanced(np.atleast_2d(shared), 0, 0).any(axis=1)
        if len(shared_rows := np.atleast_2d(shared)[viable_rows]):
            positions = np.arange(len(self.tokens))
            divergence_counts = self._departures
            union_penalty = (
                np.minimum.accumulate(
                    divergence_counts * shared_rows - positions, axis=1
                )
                + positions
            )
            union_penalty[:, :-1] *= ~shared_rows[:, 1:]
            end_credit = self.passages.shingle_words - 1 - divergence_counts
            viable[viable_rows] = self._balanced(shared_rows, union_penalty, end_credit)
        return viable.reshape(shared.shape)

    def _balanced(self, shared: np.ndarray, union_penalty, end_credit) -> np.ndarray:
        """Mask viable spans, adding ``union_penalty`` per token, less ``end_credit`` at the end."""
        passages = self.passages
        positions = np.arange(shared.size)
        flat_shared = shared.ravel()
        scores = shared - passages.similarity * (
            (shared | self._is_new) + union_penalty
        )
        # Offset each row far enough below the previous one that no span can cross a row boundary.
        row_gap = 2 * (passages.shingle_words + 1) * (len(self.tokens) + 1)
        prefix_scores = (
            scores.cumsum(axis=1) - row_gap * np.arange(len(shared))[:, None]
        )
        end_scores = np.where(
            shared,
            prefix_scores + passages.similarity * (union_penalty + end_credit),
            -np.inf,
        )
        suffix_max = np.maximum.accumulate(end_scores.ravel()[::-1])
        stops = shared.size - suffix_max.searchsorted(
            (prefix_scores - scores).ravel() - _TOLERANCE
        )
        unresolved_counts = lengths_to_offsets((shared & self.whole).ravel())
        is_start = (
            flat_shared
            & (stops - positions >= passages.width)
            & (unresolved_counts[stops] > unresolved_counts[:-1])
        )
        return (
            flat_shared & (np.maximum.accumulate(stops * is_start) > positions)
        ).reshape(shared.shape)

    @cached_property
    def _is_new(self) -> np.ndarray:
        return previous_occurrences(self.tokens) < 0

    @cached_property
    def _departures(self) -> np.ndarray:
        """For each token, the number of non-matching tokens that must follow if a source diverges.

        Each following token starts with a suffix of this token's words. If that suffix occurs
        nowhere else in this segment, the following token cannot match any of the segment's tokens.
        """
        divergence_counts = np.zeros(len(self.tokens), np.int64)
        for n_words in range(1, self.passages.shingle_words):
            ngrams = hash_shingles(self.words, n_words)
            _, inverse, counts = np.unique(
                ngrams, return_inverse=True, return_counts=True
            )
            divergence_counts += (
                counts[inverse[self.passages.shingle_words - n_words :]] == 1
            )
        return divergence_counts
