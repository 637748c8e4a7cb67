"""A linear-chain conditional random field (CRF) for word-level language identification.

Emission scores come from learned weights for a word's affixes, character n-grams and lexicon
membership. Learned transition scores couple adjacent words in a line (Lafferty et al., 2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricepanel.llm.arrays import lengths_to_offsets, concat_ranges, run_bounds
from pricepanel.llm.subwords import Bags, SubwordHasher, split_words

NGRAM_SIZES = (1, 2, 3)
AFFIX_LENGTHS = (2, 3, 4)
LEXICON_WORDS = 2000
LEXICON_MIN_COUNT = 3

_CHAINS_PER_STEP = 192
_PHRASES_PER_CHAIN = 3
_MAX_PHRASE_WORDS = 12
_SWITCH_PROBABILITY = 0.3
_LEARNING_RATE = 0.15


class WordChains(NamedTuple):
    """Dictionary-encoded word sequences, one per line.

    ``codes`` holds each word's index in ``vocabulary``, ``owners`` the index of its source text,
    and ``lengths`` the number of words in each line.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def build_word_chains(texts: pa.Array) -> WordChains:
    """Tokenize each line, reducing words to lowercase letters and dropping those with none."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    letters = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    letters = pc.if_else(pc.match_substring_regex(letters, r"\pL"), letters, "")
    encoded = pc.replace_with_mask(
        lowercased, has_non_alpha, letters
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)[words.codes]
    has_letter = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    line_ids = words.owners[has_letter]
    text_ids = pc.list_parent_indices(lines).to_numpy()[line_ids]
    return WordChains(
        encoded.dictionary, codes[has_letter], text_ids, np.diff(run_bounds(line_ids))
    )


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    ``potentials`` holds the exponentiated scores of the concatenated chains, with shape
    (words, labels). Chains are packed longest first, so each time step is one contiguous slice.
    """
    exp_transitions = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    ones = np.ones_like(exp_transitions)
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    pack_order = starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    bounds = lengths_to_offsets(batch_sizes).tolist()
    batch_sizes = batch_sizes.tolist()

    emissions = potentials.take(pack_order, axis=0)
    forward = emissions.copy()
    for t, batch_size in enumerate(batch_sizes):
        current = forward[bounds[t] : bounds[t + 1]]
        if t:
            current *= (
                forward[bounds[t - 1] : bounds[t - 1] + batch_size] @ exp_transitions
            )
        current /= current @ ones
    backward = np.ones_like(emissions)
    pair_sums = np.zeros_like(exp_transitions)
    for t in range(len(batch_sizes) - 1, 0, -1):
        current = slice(bounds[t], bounds[t + 1])
        previous = slice(bounds[t - 1], bounds[t - 1] + batch_sizes[t])
        weighted_backward = emissions[current] * backward[current]
        message = weighted_backward @ exp_transitions.T
        normalizer = (forward[previous] * message) @ ones
        backward[previous] = message / normalizer
        pair_sums += (forward[previous] / normalizer).T @ weighted_backward
    unpack_order = np.empty_like(pack_order)
    unpack_order[pack_order] = np.arange(len(pack_order))
    return (forward * backward).take(unpack_order, axis=0), pair_sums * exp_transitions


@dataclass
class LanguageCRF:
    """CRF parameters. ``listed`` is the word-by-language membership matrix for ``lexicon``."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def describe(self, vocabulary: pa.Array) -> tuple[Bags, np.ndarray]:
        """Return each word's hashed subword features and its membership in each lexicon."""
        bags = SubwordHasher(vocabulary).features(
            NGRAM_SIZES, AFFIX_LENGTHS, self.feature_weights.shape[1]
        )
        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(
            len(self.lexicon)
        )
        return bags, self.listed[lexicon_indices.to_numpy()]

    def potentials(self, bags: Bags, in_lexicon: np.ndarray) -> np.ndarray:
        """Return exponentiated scores of shape (words, languages), scaled to a row maximum of 1."""
        scores = bags.sums(self.feature_weights) + in_lexicon @ self.lexicon_weights
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def marginals(self, chains: WordChains) -> np.ndarray:
        """Return probabilities of shape (words, languages), conditioned on each word's line."""
        potentials = self.potentials(*self.describe(chains.vocabulary)).take(
            chains.codes, axis=0
        )
        return forward_backward(potentials, chains.lengths, self.transitions)[0]


def train_crf(
    texts: Sequence[bytes],
    labels: Sequence[str],
    *,
    buckets: int,
    steps: int,
    seed: int
) -> LanguageCRF | None:
    """Fit a CRF with Adagrad on the conditional likelihood, or return None if there are no words.

    Only whole texts are labelled, so each step splices their phrases into synthetic
    code-switched chains in which the language of every word is known.
    """
    chains = build_word_chains(
        pa.array([text.decode(errors="replace") for text in texts], pa.string())
    )
    if not len(chains.codes):
        return None
    label_names, text_labels = np.unique(np.array(labels, object), return_inverse=True)
    present_labels, word_labels = np.unique(
        text_labels[chains.owners], return_inverse=True
    )
    streams = [
        chains.codes[word_labels == label] for label in range(len(present_labels))
    ]
    model = _init_crf(
        label_names[present_labels].tolist(), chains.vocabulary, streams, buckets
    )
    bags, in_lexicon = model.describe(chains.vocabulary)
    stream = np.concatenate(streams)
    stream_offsets = lengths_to_offsets([len(s) for s in streams])

    params = (model.feature_weights, model.lexicon_weights, model.transitions)
    accumulators = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        positions, true_labels, lengths = _sample_mixed_chains(stream_offsets, rng)
        words, codes = np.unique(stream[positions], return_inverse=True)
        gradients = _compute_gradients(
            model, bags.take(words), in_lexicon[words], codes, true_labels, lengths
        )
        for param, accumulator, (columns, gradient) in zip(
            params, accumulators, gradients
        ):
            accumulator[:, columns] += gradient**2
            param[:, columns] += (
                _LEARNING_RATE * gradient / np.sqrt(accumulator[:, columns])
            )
    return model


def _init_crf(
    languages: list[str], vocabulary: pa.Array, streams: list[np.ndarray], buckets: int
) -> LanguageCRF:
    """Create a CRF with zero weights and a lexicon of each language's most frequent words."""
    lexicons = []
    for stream in streams:
        counts = np.bincount(stream)
        top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicons.append(top_words[counts[top_words] >= LEXICON_MIN_COUNT])
    lexicon_codes = np.unique(np.concatenate(lexicons))
    n_languages = len(languages)
    in_lexicon = np.zeros((len(lexicon_codes) + 1, n_languages), np.float32)
    for language, words in enumerate(lexicons):
        in_lexicon[np.searchsorted(lexicon_codes, words), language] = 1
    params = (
        np.zeros((n_languages, n_columns), np.float32)
        for n_columns in (buckets, n_languages, n_languages)
    )
    return LanguageCRF(languages, vocabulary.take(lexicon_codes), in_lexicon, *params)


def _sample_mixed_chains(
    stream_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample code-switched chains as word positions in the streams, labels and chain lengths."""
    shape = (_CHAINS_PER_STEP, _PHRASES_PER_CHAIN)
    languages = rng.integers(len(stream_offsets) - 1, size=shape)
    for phrase in range(1, _PHRASES_PER_CHAIN):
        keep_language = rng.random(_CHAINS_PER_STEP) >= _SWITCH_PROBABILITY
        languages[keep_language, phrase] = languages[keep_language, phrase - 1]
    stream_lengths = np.diff(stream_offsets)[languages]
    phrase_lengths = np.minimum(
        rng.integers(1, _MAX_PHRASE_WORDS + 1, size=shape), stream_lengths
    )
    starts = stream_offsets[languages] + rng.integers(
        stream_lengths - phrase_lengths + 1
    )
    true_labels = np.repeat(languages.ravel(), phrase_lengths.ravel())
    return (
        concat_ranges(starts.ravel(), phrase_lengths.ravel()),
        true_labels,
        phrase_lengths.sum(axis=1),
    )


def _compute_gradients(
    model: LanguageCRF,
    bags: Bags,
    in_lexicon: np.ndarray,
    codes: np.ndarray,
    true_labels: np.ndarray,
    lengths: np.ndarray,
) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Return each weight matrix's active columns and gradient (observed minus expected counts)."""
    potentials = model.potentials(bags, in_lexicon)[codes]
    marginals, expected_pairs = forward_backward(potentials, lengths, model.transitions)
    residuals = np.eye(len(model.languages))[true_labels] - marginals
    word_grads = np.stack([np.bincount(codes, column) for column in residuals.T])
    features, feature_indices = np.unique(bags.ids, return_inverse=True)
    feature_grads = np.stack(
        [np.bincount(feature_indices, np.repeat(row, bags.sizes)) for row in word_grads]
    )
    non_initial = np.delete(
        np.arange(len(true_labels)), lengths_to_offsets(lengths)[:-1]
    )
    observed_pairs = np.zeros_like(expected_pairs)
    np.add.at(
        observed_pairs, (true_labels[non_initial - 1], true_labels[non_initial]), 1
    )
    all_columns = slice(None)
    return [
        (features, feature_grads),
        (all_columns, (word_grads @ in_lexicon).T),
        (all_columns, observed_pairs - expected_pairs),
    ]
