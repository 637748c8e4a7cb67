"""Identify the language of documents, and of each word in code-switched text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from pricepanel.llm.crf import LanguageCRF, train_crf, build_word_chains
from pricepanel.llm.documents import wrap_rows_with_key, text_bytes, unwrap_rows
from pricepanel.llm.model_files import load_arrays, save_arrays
from pricepanel.llm.sampling import sample_labelled_texts
from pricepanel.llm.shards import Batches
from pricepanel.llm.shipping import ship_library
from pricepanel.llm.subwords import iter_text_blocks

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted text-only model whose size is fixed by its number of buckets and languages."""

    field: LanguageCRF | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        sample_rows: int = 1000,
        sample_bytes: int = 2**23,
        buckets: int = 2**17,
        steps: int = 200,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` of rows with a non-null ``lang``.

        Training uses a language-balanced sample of whole texts, capped at ``sample_rows`` rows and
        ``sample_bytes`` bytes. Without training data, the model labels every text undetermined.
        """
        labels_df = examples.select("doc_id", col("lang").cast("string").alias("label"))
        texts, labels = sample_labelled_texts(
            examples,
            labels_df,
            max_rows=sample_rows,
            max_bytes=sample_bytes,
            seed=seed,
            balanced=True,
        )
        return cls(train_crf(texts, labels, buckets=buckets, steps=steps, seed=seed))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the latest version in ``folder``."""
        arrays, metadata = {}, {}
        if self.field:
            arrays = dict(vars(self.field))
            metadata["languages"] = arrays.pop("languages")
            metadata["lexicon"] = arrays.pop("lexicon").to_pylist()
        save_arrays(spark, folder, "language", arrays, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        """Load the latest model version from ``folder``."""
        arrays, metadata = load_arrays(spark, folder, "language")
        if not arrays:
            return cls(None)
        lexicon = pa.array(metadata["lexicon"], pa.string())
        return cls(LanguageCRF(metadata["languages"], lexicon, **arrays))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the expected fraction of words in that language.

        Uses every word of the text and needs no shuffle. A text that is null or has no letters
        gets ``und`` with score 0, and ties are broken by language name. Rows are scored
        independently, regardless of their ids. Existing columns with the output names are
        overwritten, and empty input returns no rows.
        """
        wrapped_df = wrap_rows_with_key(docs, self._guess(docs).alias("guess"))
        return unwrap_rows(
            wrapped_df, lang_pred=col("guess.lang_pred"), score=col("guess.score")
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows where one language accounts for at least ``min_score`` of the words."""
        score = self._guess(docs)["score"]
        return docs.filter(score >= max(min_score, np.finfo(float).tiny))

    def label_words(self, docs: DataFrame) -> DataFrame:
        """Return one row per word containing a letter, with ``doc_id``, ``position``, ``word``,
        ``lang_pred`` and that language's probability as ``score``."""
        texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        return texts_df.filter(lit(self.field is not None)).mapInArrow(
            partial(_label_words, self._shared(docs)),
            "doc_id long, position long, word string, lang_pred string, score double",
        )

    def _shared(self, docs: DataFrame) -> Broadcast:
        ship_library(docs.sparkSession)
        return docs.sparkSession.sparkContext.broadcast(self.field)

    def _guess(self, docs: DataFrame) -> Column:
        broadcast_crf = self._shared(docs)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return _guess(broadcast_crf.value, texts)

        return predict_language(text_bytes())


def _guess(field: LanguageCRF | None, texts: pa.Array) -> pa.StructArray:
    languages = [UNDETERMINED, *(field.languages if field else [])]
    word_counts = np.zeros((len(languages), len(texts)))
    if field:
        for rows, chunks in iter_text_blocks(text.as_py() for text in texts):
            chains = build_word_chains(chunks)
            word_rows = rows[chains.owners]
            for lang_counts, probs in zip(word_counts[1:], field.marginals(chains).T):
                lang_counts += np.bincount(word_rows, probs, len(texts))
    scores = word_counts.max(axis=0) / np.maximum(word_counts.sum(axis=0), 0.5)
    columns = [pa.array(languages).take(word_counts.argmax(axis=0)), scores.round(6)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _label_words(field: Broadcast, batches: Batches) -> Batches:
    languages = pa.array(field.value.languages)
    for batch in batches:
        offsets = np.zeros(len(batch), np.int64)
        for rows, chunks in iter_text_blocks(text.as_py() for text in batch["text"]):
            chains = build_word_chains(chunks)
            marginals = field.value.marginals(chains)
            word_rows = rows[chains.owners]
            columns = {
                "doc_id": batch["doc_id"].take(word_rows),
                "position": offsets[word_rows]
                + np.arange(len(word_rows))
                - np.searchsorted(word_rows, word_rows),
                "word": chains.vocabulary.take(chains.codes),
                "lang_pred": languages.take(marginals.argmax(axis=1)),
                "score": marginals.max(axis=1).astype(float).clip(0, 1),
            }
            offsets += np.bincount(word_rows, minlength=len(batch))
            yield pa.record_batch(columns)
