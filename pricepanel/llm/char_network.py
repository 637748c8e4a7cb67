"""A character-level CNN that scores a string together with its surrounding context.

Each character has a separate embedding for each segment: before, inside and after the string. A
convolution of width five is max-pooled over the whole snippet and mean-pooled over the string
itself, and a hidden layer maps the result to logits (Kim, 2014; Zhang, Zhao and LeCun, 2015).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricepanel.llm.arrays import run_bounds

# (left context, target string, right context)
Snippet = tuple[bytes, bytes, bytes]

KERNEL_SIZE = 5

# All non-ASCII bytes map to a single symbol.
_NUM_SYMBOLS = 129
_PADDING_ID = 3 * _NUM_SYMBOLS
_POSITIONS_AT_ONCE = 2**13


class EncodedSnippets:
    """Snippets encoded as one symbol sequence, padded so no convolution window spans two."""

    def __init__(self, snippets: Sequence[Snippet]):
        padding = bytes(KERNEL_SIZE // 2)
        segments = [segment for snippet in snippets for segment in (*snippet, padding)]
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        segment_ids = np.tile(np.arange(4, dtype=np.int16), len(snippets)).repeat(
            lengths
        )
        char_ids = np.minimum(
            np.frombuffer(b"".join(segments), np.uint8), _NUM_SYMBOLS - 1
        )
        symbols = np.pad(
            segment_ids * _NUM_SYMBOLS + char_ids,
            len(padding),
            constant_values=_PADDING_ID,
        )
        self.count = len(snippets)
        self.sizes = np.maximum(lengths[1::4], 1)
        self._windows = sliding_window_view(symbols, KERNEL_SIZE)
        self._zones = segment_ids
        self._stops = lengths.cumsum()[3::4]

    def blocks(self, size: int | None = None) -> Iterator[tuple]:
        """Yield windows, snippet ids and mean-pooling weights, ``size`` positions at a time."""
        size = size or len(self._zones)
        for start in range(0, len(self._zones), size):
            positions = start + np.flatnonzero(self._zones[start : start + size] < 3)
            if len(positions):
                snippet_ids = self._stops.searchsorted(positions, "right")
                mean_weights = (self._zones[positions] == 1) / self.sizes[snippet_ids]
                yield self._windows[positions], snippet_ids, mean_weights.astype(
                    np.float32
                )[:, None]


class CharNetwork(NamedTuple):
    """The network weights. The same structure is also used to hold their gradients."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, rng: np.random.Generator, depth: int = 12, width: int = 32
    ) -> "CharNetwork":
        """Initialise random weights, with similar embeddings within each character class
        (digits, uppercase letters and lowercase letters)."""
        characters = [bytes([symbol]) for symbol in range(_NUM_SYMBOLS)]
        char_classes = np.array(
            [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in characters]
        )
        char_classes = np.append(
            np.concatenate([char_classes + 4 * segment_id for segment_id in range(3)]),
            12,
        )
        class_embeddings = rng.normal(size=(13, depth))
        noise = rng.normal(size=(len(char_classes), depth))

        def he_normal(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *shape))

        weights = [
            0.7 * class_embeddings[char_classes] + 0.3 * noise,
            he_normal(KERNEL_SIZE * depth, width),
            np.zeros(width),
        ]
        weights += [
            he_normal(2 * width, width),
            np.zeros(width),
            he_normal(width) / 4,
            np.zeros(1),
        ]
        return cls(*(array.astype(np.float32) for array in weights))

    def log_odds(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the logit of each snippet. Long snippets are not truncated."""
        if not snippets:
            return np.empty(0)
        encoded = EncodedSnippets(snippets)
        pooled = np.zeros((encoded.count, len(self.hidden)), self.hidden.dtype)
        for windows, snippet_ids, mean_weights in encoded.blocks(_POSITIONS_AT_ONCE):
            _accumulate_pooling(
                self._convolve(windows)[1], snippet_ids, mean_weights, pooled
            )
        return self._decide(pooled)[1].astype(float)

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> "CharNetwork":
        """Compute the gradients of the mean logistic loss on a batch of labelled snippets."""
        ((windows, snippet_ids, mean_weights),) = EncodedSnippets(snippets).blocks()
        inputs, activations = self._convolve(windows)
        pooled = np.zeros((len(snippets), len(self.hidden)), self.hidden.dtype)
        _accumulate_pooling(activations, snippet_ids, mean_weights, pooled)
        hidden, logits = self._decide(pooled)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(hidden.dtype)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_max, d_mean = np.hsplit(d_hidden @ self.hidden.T, 2)
        is_max = activations == np.hsplit(pooled, 2)[0][snippet_ids]
        tie_counts = np.ones_like(d_max)
        starts = run_bounds(snippet_ids)[:-1]
        tie_counts[snippet_ids[starts]] = np.add.reduceat(
            is_max, starts, dtype=tie_counts.dtype
        )
        d_activations = (
            is_max * (d_max / tie_counts)[snippet_ids]
            + mean_weights * d_mean[snippet_ids]
        )
        d_activations *= activations > 0
        d_inputs = (d_activations @ self.filters.T).reshape(windows.size, -1)
        symbols = windows.ravel().astype(np.intp)
        d_embeddings = [
            np.bincount(symbols, d_channel, len(self.embeddings))
            for d_channel in d_inputs.T
        ]
        return CharNetwork(
            np.stack(d_embeddings, axis=1),
            inputs.T @ d_activations,
            d_activations.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.maximum(inputs @ self.filters + self.filter_bias, 0)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def train_network(
    snippets: Sequence[Snippet],
    labels: np.ndarray,
    *,
    steps: int,
    seed: int,
    batch_size: int = 64
) -> CharNetwork:
    """Train the network with Adam (Kingma and Ba, 2015) on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    network = CharNetwork.initial(rng)
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        gradients = network.gradients(
            [snippets[i] for i in batch_indices], labels[batch_indices]
        )
        learning_rate = (
            0.01 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _accumulate_pooling(
    activations: np.ndarray,
    snippet_ids: np.ndarray,
    mean_weights: np.ndarray,
    pooled: np.ndarray,
) -> None:
    starts = run_bounds(snippet_ids)[:-1]
    rows, (max_pooled, mean_pooled) = snippet_ids[starts], np.hsplit(pooled, 2)
    max_pooled[rows] = np.maximum(
        max_pooled[rows], np.maximum.reduceat(activations, starts)
    )
    mean_pooled[rows] += np.add.reduceat(activations * mean_weights, starts)
