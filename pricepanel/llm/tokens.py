"""Encode texts as token ids using a pretrained byte-level BPE vocabulary."""

import base64
import os
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from pricepanel.functions.text import WHITE_SPACE
from pricepanel.llm.arrays import to_binary_array, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The published pre-tokenisation regex, which splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Text is always split between a letter and punctuation, so no word can contain this separator.
_SEPARATOR = "a!"
_MAX_WORD_LENGTH = 10_000


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a ``.tiktoken`` rank file, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_bytes()


class Tokenizer:
    """Encodes text to ids packed as ``dtype``: two bytes each, or four for a large vocabulary.

    Each distinct word in a batch is encoded only once, which is much faster and gives the same ids.
    Runs of more than 10,000 characters without a word boundary are encoded in slices.
    """

    def __init__(self, vocabulary: bytes):
        pairs = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._separator_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._separator_id},
        )
        self.dtype = np.dtype("<u2" if self._separator_id <= 2**16 else "<u4")
        self._breaks = build_split_boundary_table()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        if not len(data):
            return [b""] * len(texts)
        word_offsets = self._cuts(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        _, offsets_buffer, packed_ids = (
            self._spell(words.dictionary).take(words.indices).buffers()
        )
        bounds = np.frombuffer(offsets_buffer, np.int32, len(word_offsets))[
            word_offsets.searchsorted(offsets)
        ]
        return [
            packed_ids[start:stop].to_pybytes()
            for start, stop in pairwise(bounds.tolist())
        ]

    def decode(self, ids: bytes) -> str:
        """Decode packed token ids to text."""
        return self._encoding.decode(np.frombuffer(ids, self.dtype).tolist())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._breaks[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = is_boundary.nonzero()[0]
        for word_idx in np.flatnonzero(np.diff(word_offsets) > _MAX_WORD_LENGTH):
            char_starts = np.flatnonzero(
                data[word_offsets[word_idx] : word_offsets[word_idx + 1]] & 0xC0 != 0x80
            )
            is_boundary[word_offsets[word_idx] + char_starts[::_MAX_WORD_LENGTH]] = True
        return is_boundary.nonzero()[0]

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word, using a single encoder call."""
        joined = _SEPARATOR.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        ids = self._encoding.encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        )
        is_separator = ids == self._separator_id
        ends = is_separator.nonzero()[0] - np.arange(len(words))
        return to_binary_array(
            ids[~is_separator].astype(self.dtype), np.append(0, ends)
        )


@lru_cache(maxsize=1)
def shared_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Return a cached tokenizer, shared by all tasks on a Python worker."""
    return Tokenizer(vocabulary)


def build_split_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that ``SPLIT_PATTERN`` is guaranteed to split."""

    def byte_mask(characters: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters))

    is_letter = byte_mask(string.ascii_letters.encode())
    is_punctuation = byte_mask(string.punctuation.encode())
    is_space = byte_mask(string.whitespace.encode())
    may_end_space = byte_mask(bytes(space.encode()[-1] for space in WHITE_SPACE))
    return (
        np.outer(~may_end_space, is_space) | np.outer(is_letter, is_punctuation)
    ).ravel()
