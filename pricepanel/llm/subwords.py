"""Word tokenization and hashed character n-gram features for the classifiers.

Texts are processed in blocks, and features are computed once per distinct word in a block.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricepanel.llm.arrays import SpanHashes, lengths_to_offsets, concat_ranges

BLOCK_BYTES = 2**21

_BOUNDARY_PATTERNS = tuple(map(re.compile, (rb"\n", rb"\s", rb"[^\x80-\xbf]")))


class TokenizedWords(NamedTuple):
    """Tokens in order: ``codes`` index into ``vocabulary`` and ``owners`` into the source texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


class Bags(NamedTuple):
    """A non-empty bag of feature ``ids`` per word, flattened and delimited by ``offsets``."""

    offsets: np.ndarray
    ids: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of features per word."""
        return np.diff(self.offsets)

    def take(self, word_indices: np.ndarray) -> "Bags":
        """Return the bags of the words at the given indices."""
        starts = self.offsets[word_indices]
        sizes = self.offsets[word_indices + 1] - starts
        return Bags(lengths_to_offsets(sizes), self.ids[concat_ranges(starts, sizes)])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` of shape (classes, features) over each bag, giving (words, classes)."""
        starts = self.offsets[:-1]
        return np.stack(
            [np.add.reduceat(row.take(self.ids), starts) for row in weights], axis=1
        )


def iter_text_blocks(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the texts in bounded-size blocks of (source row indices, text chunks)."""
    row_indices, chunks, block_size = [], [], 0
    for row_idx, text in enumerate(texts):
        for chunk in _parts(text):
            row_indices.append(row_idx)
            chunks.append(chunk.decode(errors="replace"))
            block_size += len(chunk)
            if block_size >= BLOCK_BYTES:
                yield np.array(row_indices), pa.array(chunks)
                row_indices, chunks, block_size = [], [], 0
    if chunks:
        yield np.array(row_indices), pa.array(chunks)


def _parts(text: bytes) -> Iterator[bytes]:
    """Split an oversized text at line boundaries, falling back to word or character boundaries."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        limit = start + BLOCK_BYTES
        matches = (
            pattern.search(text, limit - BLOCK_BYTES // 2, limit)
            for pattern in _BOUNDARY_PATTERNS
        )
        stop = next((match.start() for match in matches if match), limit)
        yield text[start:stop]
        start = stop
    yield text[start:]


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        text_indices.to_numpy(),
    )


class SubwordHasher:
    """Hashes character spans of words padded with boundary markers."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        num_bytes = pc.sum(pc.binary_length(padded), min_count=0).as_py()
        data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, num_bytes)
        self._hashes = SpanHashes(data)
        self._places = np.append(np.flatnonzero(data & 0xC0 != 0x80), num_bytes)
        self._lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
        self._firsts = lengths_to_offsets(self._lengths)[:-1]

    def whole(self) -> np.ndarray:
        """Return the hash of each whole word."""
        return self._hash(self._firsts, self._lengths)

    def features(
        self, ngram_sizes: Sequence[int], affix_sizes: Sequence[int], num_buckets: int
    ) -> Bags:
        """Hash each word, its prefixes, its suffixes and its n-grams into feature buckets."""
        per_word_hashes = [self.whole()]
        for size in affix_sizes:
            affix_lengths = np.minimum(size + 1, self._lengths)
            # Invert the hash to distinguish an affix from the n-gram with the same characters.
            per_word_hashes.append(~self._hash(self._firsts, affix_lengths))
            per_word_hashes.append(
                ~self._hash(self._firsts + self._lengths - affix_lengths, affix_lengths)
            )
        ngram_counts = [np.maximum(self._lengths - size + 1, 0) for size in ngram_sizes]
        offsets = lengths_to_offsets(len(per_word_hashes) + sum(ngram_counts))
        feature_ids = np.empty(offsets[-1], np.intp)
        for slot, hashes in enumerate(per_word_hashes):
            feature_ids[offsets[:-1] + slot] = hash_to_bucket(hashes, num_buckets)
        write_offsets = offsets[:-1] + len(per_word_hashes)
        for size, count in zip(ngram_sizes, ngram_counts):
            starts = concat_ranges(self._firsts, count)
            slots = starts + np.repeat(write_offsets - self._firsts, count)
            feature_ids[slots] = hash_to_bucket(self._hash(starts, size), num_buckets)
            write_offsets = write_offsets + count
        return Bags(offsets, feature_ids)

    def _hash(self, starts: np.ndarray, lengths) -> np.ndarray:
        return self._hashes.between(
            self._places[starts], self._places[starts + lengths]
        )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to bucket indices in ``[0, num_buckets)``."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)
