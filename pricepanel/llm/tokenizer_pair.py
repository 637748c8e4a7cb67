"""Two published tokenizers side by side, and the alignment of their tokens within a task.

Tokenizer *A* is a byte-level BPE in the ``tokenizers`` format and *B* a SentencePiece model.
Texts are cut into *words* wherever both are sure to end a token, so each distinct word of a
block is tokenised and aligned once. That changes no token.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from pricepanel.llm.arrays import (
    to_binary_array,
    concat_binary_values,
    lengths_to_offsets,
)
from pricepanel.llm.tokens import build_split_boundary_table

DEFAULT_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_WORD_BATCH_SIZE = 4096


class TokenizerFiles(NamedTuple):
    """The contents of the two tokenizers' files."""

    a: bytes
    b: bytes

    @classmethod
    def read(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> "TokenizerFiles":
        """Read both files; by default those in ``TOKENIZER_DIR``."""
        if not (a_path and b_path) and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the paths of both tokenizers, or set TOKENIZER_DIR")
        paths = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], name)
            for path, name in zip((a_path, b_path), DEFAULT_FILES)
        )
        return cls(*(path.read_bytes() for path in paths))


class TokenAlignment(NamedTuple):
    """For each of some texts: whether its tokens spell it, their numbers, and how they line up.

    ``links`` has a pair code for each group, and ``groups`` reads ``a1,a2|b1;a3|b2,b3;``.
    """

    faithful: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    links: pa.Array
    groups: pa.Array


class _TokenizerAdapter:
    """One tokenizer: how it encodes words, and the bytes of each token."""

    def __init__(
        self, encode: Callable[[list[str]], list], tokens: list[bytes], closer: str
    ):
        self._encode = encode
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = np.array([len(token) for token in tokens])
        labels = (
            f"{number}{mark}" for number in range(len(tokens)) for mark in (",", closer)
        )
        self.labels = pa.array(labels, pa.binary())

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, how many each has, and whether they spell it."""
        ids, counts = [], []
        for first in range(0, len(words), _WORD_BATCH_SIZE):
            some = words[first : first + _WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            lists = self._encode([word.decode(errors="replace") for word in some])
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64))
            counts.append(np.fromiter(map(len, lists), np.int64))
        ids = np.concatenate(ids)
        counts = np.concatenate(counts)
        spelt = concat_binary_values(self.tokens.take(ids), lengths_to_offsets(counts))
        return ids, counts, pc.equal(spelt, words).to_numpy(zero_copy_only=False)


class TokenizerPair:
    """Aligns the tokens of A and B. The *code* of a pair of ids is ``a * b_size + b``."""

    def __init__(self, files: TokenizerFiles):
        self.a = _load_byte_level_tokenizer(files.a)
        self.b = _load_sentencepiece_tokenizer(files.b)
        self.b_size = len(self.b.tokens)
        self.code_type = np.min_scalar_type(len(self.a.tokens) * self.b_size)
        self._breaks = build_split_boundary_table()
        for token in self.b.tokens.to_pylist():
            for left, right in zip(token, token[1:]):
                self._breaks[left << 8 | right] = False
        self._labels = pa.concat_arrays([self.a.labels, self.b.labels])

    def parts(self, text: bytes, size: int) -> Iterator[bytes]:
        """Cut a text between words into parts of about ``size`` bytes."""
        start = 0
        for ahead in range(size, len(text), size):
            breaks = self._is_break(np.frombuffer(text[ahead : ahead + size], np.uint8))
            if breaks.any():
                stop = ahead + 1 + int(breaks.argmax())
                yield text[start:stop]
                start = stop
        yield text[start:]

    def align(self, texts: Sequence[bytes]) -> TokenAlignment:
        """Align non-empty texts just as they are given, without adding a space."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_cut = np.pad(self._is_break(data), 1)
        is_cut[offsets] = True
        cuts = is_cut.nonzero()[0]
        words = to_binary_array(data, cuts).dictionary_encode()
        each = self._align_words(words.dictionary)
        order = words.indices.to_numpy()
        bounds = cuts.searchsorted(offsets)
        return TokenAlignment(
            np.logical_and.reduceat(each.faithful[order], bounds[:-1]),
            np.add.reduceat(each.n_a[order], bounds[:-1]),
            np.add.reduceat(each.n_b[order], bounds[:-1]),
            concat_binary_values(each.links.take(order), bounds),
            concat_binary_values(each.groups.take(order), bounds),
        )

    def _is_break(self, data: np.ndarray) -> np.ndarray:
        return self._breaks[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _align_words(self, words: pa.Array) -> TokenAlignment:
        (a, n_a, a_spells), (b, n_b, b_spells) = self.a.encode(words), self.b.encode(
            words
        )
        faithful = a_spells & b_spells
        a = a[faithful.repeat(n_a)]
        b = b[faithful.repeat(n_b)]
        n_a, n_b = n_a * faithful, n_b * faithful
        a_ends = self.a.lengths[a].cumsum()
        b_ends = self.b.lengths[b].cumsum()
        a_closes = np.isin(a_ends, b_ends, kind="table")
        b_closes = np.isin(b_ends, a_ends, kind="table")
        codes = (a[a_closes] * self.b_size + b[b_closes]).astype(self.code_type)

        a_groups = lengths_to_offsets(a_closes)
        b_groups = lengths_to_offsets(b_closes)
        labels = np.concatenate(
            [2 * a + a_closes, len(self.a.labels) + 2 * b + b_closes]
        )
        by_group = np.concatenate([a_groups[:-1], b_groups[:-1]]).argsort(kind="stable")
        groups = concat_binary_values(
            self._labels.take(labels[by_group]), lengths_to_offsets(n_a + n_b)
        )
        return TokenAlignment(
            faithful,
            n_a,
            n_b,
            to_binary_array(codes, a_groups[lengths_to_offsets(n_a)]),
            groups,
        )


@lru_cache(maxsize=1)
def shared_pair(files: TokenizerFiles) -> TokenizerPair:
    """One pair for all tasks of a Python worker."""
    return TokenizerPair(files)


def _load_byte_level_tokenizer(content: bytes) -> _TokenizerAdapter:
    described = json.loads(content)
    splitter = described["pre_tokenizer"] or {}
    splits_plainly = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    changes_text = described["normalizer"] or splitter.get("add_prefix_space")
    adds_words = not all(token["special"] for token in described["added_tokens"])
    if not splits_plainly or changes_text or adds_words:
        raise ValueError("tokenizer A must be a plain byte-level one")
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    # Visible Latin-1 characters stand for themselves, and the other bytes count on from 256.
    visible = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    hidden = dict(enumerate(sorted(set(range(256)) - set(visible)), 256))
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    tokens = [entry.translate(hidden).encode("latin-1", "replace") for entry in entries]

    def encode(words: list[str]) -> list[list[int]]:
        return [
            one.ids
            for one in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return _TokenizerAdapter(encode, tokens, "|")


def _load_sentencepiece_tokenizer(content: bytes) -> _TokenizerAdapter:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    if model.normalize(" a  b") != "▁▁a▁▁b":
        raise ValueError(
            "tokenizer B must add one space to a text, and keep those it has"
        )
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    tokens = [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(number)
            else piece.replace("▁", " ").encode()
        )
        for number, piece in enumerate(pieces)
    ]
    if any(b"\n" in token and len(token) > 1 for token in tokens):
        raise ValueError("tokenizer B must keep a line break apart from its neighbours")

    def encode(words: list[str]) -> list[list[int]]:
        # A line break keeps the added space from joining the word, and both are then left out.
        return [
            ids[2:]
            for ids in model.encode([f"\n{word}" for word in words], num_threads=1)
        ]

    return _TokenizerAdapter(encode, tokens, ";")
