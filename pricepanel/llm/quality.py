"""Score document quality with supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. Each document is
represented by its mean embedding, which a softmax layer maps to label probabilities. Case and
punctuation are preserved because they are strong signals for separating junk from prose.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pricepanel.llm.arrays import mix64
from pricepanel.llm.documents import text_bytes
from pricepanel.llm.model_files import load_arrays, save_arrays
from pricepanel.llm.sampling import sample_labelled_texts
from pricepanel.llm.shipping import ship_library
from pricepanel.llm.subwords import (
    Bags,
    SubwordHasher,
    TokenizedWords,
    hash_to_bucket,
    split_words,
    iter_text_blocks,
)

NGRAM_SIZES = (2, 3, 4)


class _BlockFeatures(NamedTuple):
    """A text block's words, a feature bag per distinct word, and a bigram bucket per occurrence."""

    words: TokenizedWords
    bags: Bags
    pairs: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text-only classifier with one embedding per hash bucket and an output layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        sample_rows: int = 5000,
        sample_bytes: int = 2**24,
        buckets: int = 2**18,
        dimensions: int = 16,
        updates: int = 30_000,
        learning_rate: float = 0.1,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on documents labeled 0 or 1 in ``labels``, ignoring other label values.

        Samples complete texts, up to ``sample_rows`` rows and ``sample_bytes`` bytes, then runs
        ``updates`` steps of stochastic gradient descent with one text per step and a linearly
        decaying learning rate. With no training data, every score is 0.5.
        """
        int_labels = labels.select("doc_id", col(label).cast("int").alias("label"))
        texts, sampled_labels = sample_labelled_texts(
            docs,
            int_labels.filter("label IN (0, 1)"),
            max_rows=sample_rows,
            max_bytes=sample_bytes,
            seed=seed,
            balanced=False,
        )
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros((buckets, dimensions), np.float32),
            rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32),
            np.zeros(2, np.float32),
        )
        if texts:
            examples = list(feature_frequencies(texts, buckets))
            model._descend(examples, sampled_labels, updates, learning_rate, rng)
        return model

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the latest version in ``folder``."""
        save_arrays(spark, folder, "quality", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityClassifier":
        """Load the latest model version from ``folder``."""
        arrays, _ = load_arrays(spark, folder, "quality")
        return cls(**arrays)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``score`` column with the probability of label 1.

        Texts are not truncated, and no shuffle is needed. A null or blank text maps to the zero
        vector, so its score depends only on the bias. Rows are scored independently of their ids,
        and empty input returns no rows.
        """
        ship_library(docs.sparkSession)
        # The layers are linear, so each bucket's logits can be precomputed from its embedding.
        logits = np.ascontiguousarray((self.vectors @ self.output).T)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (logits, self.bias)
        )

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(_score_texts(*broadcast_weights.value, texts))

        return docs.withColumn("score", score_quality(text_bytes()))

    def _descend(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: Sequence[int],
        updates: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        # Scale up embedding updates; otherwise a mean over thousands of embeddings barely changes.
        embedding_lr_scale = 1 / max(
            np.mean([frequencies @ frequencies for _, frequencies in examples]), 1e-6
        )
        epochs = [
            rng.permutation(len(labels)) for _ in range(updates // len(labels) + 1)
        ]
        targets = np.eye(2, dtype=np.float32)
        for step, example_index in enumerate(np.concatenate(epochs)[:updates]):
            ids, frequencies = examples[example_index]
            vectors = self.vectors.take(ids, axis=0)
            hidden = frequencies @ vectors
            error = targets[labels[example_index]] - _softmax(
                hidden @ self.output + self.bias
            )
            error *= learning_rate * (1 - step / updates)
            vectors += np.outer(frequencies, embedding_lr_scale * self.output @ error)
            self.vectors[ids] = vectors
            self.output[:] += np.outer(hidden, error)
            self.bias[:] += error


def feature_frequencies(
    texts: Sequence[bytes], buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature bucket ids and their relative frequencies."""
    for text in texts:
        feature_ids, occurrences = [], []
        for _, block in iter_text_blocks([text]):
            words, bags, bigrams = _extract_features(block, buckets)
            feature_ids += [bags.ids, bigrams]
            occurrences += [
                np.repeat(np.bincount(words.codes), bags.sizes),
                np.ones(len(bigrams)),
            ]
        ids, inverse = np.unique(np.concatenate(feature_ids), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate(occurrences))
        yield ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _extract_features(texts: pa.Array, buckets: int) -> _BlockFeatures:
    words = split_words(texts)
    hasher = SubwordHasher(words.vocabulary)
    hashes = hasher.whole()[words.codes]
    previous_hashes = np.zeros_like(hashes)
    previous_hashes[1:] = hashes[:-1] * (words.owners[1:] == words.owners[:-1])
    # Hashing the difference maps all repeated-word bigrams (e.g. "the the") to the same feature.
    bigrams = hash_to_bucket(mix64(hashes - previous_hashes), buckets)
    return _BlockFeatures(words, hasher.features(NGRAM_SIZES, (), buckets), bigrams)


def _score_texts(logits: np.ndarray, bias: np.ndarray, texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(logits), len(texts)))
    counts = np.zeros(len(texts))
    for rows, block in iter_text_blocks(text.as_py() for text in texts):
        words, bags, bigrams = _extract_features(block, logits.shape[1])
        text_indices = rows[words.owners]
        counts += np.bincount(text_indices, bags.sizes[words.codes] + 1, len(texts))
        for total, bucket_logits, word_logits in zip(sums, logits, bags.sums(logits).T):
            total += np.bincount(
                text_indices,
                word_logits[words.codes] + bucket_logits[bigrams],
                len(texts),
            )
    return _softmax((sums / np.maximum(counts, 1)).T + bias)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
