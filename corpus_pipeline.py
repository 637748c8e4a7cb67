"""Pipeline from raw documents to training batches: filter, deduplicate twice, mix and pack.

Each stage consumes the output of the previous one. All stages except the last preserve their
input columns, regardless of name. Every stage processes texts in full, without truncation, and
returns an empty result for empty input.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from pricepanel.llm import mixing, packing, queries, simhash, suffix_dedup
from pricepanel.llm.documents import WORD_PATTERN
from pricepanel.llm.language import LanguageIdentifier
from pricepanel.llm.shards import settle_step
from pricepanel.llm.staging import run_stages

log = logging.getLogger(__name__)

# Config key for the directory of a saved language ID model, used for unlabelled documents.
LANGUAGE_MODEL_SETTING = "spark.pricepanel.languageModel"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    A text split evenly between two languages is kept. Duplicate rows and rows with a null id get
    no special handling. The model is loaded from ``LANGUAGE_MODEL_SETTING`` if set, and otherwise
    fitted on ``lang``. With no model or labels, log a warning and keep every text with a letter.
    """
    if model_dir := spark.conf.get(LANGUAGE_MODEL_SETTING, None):
        model = LanguageIdentifier.load(spark, model_dir)
    else:
        model = LanguageIdentifier.fit(docs)
    if model.field is None:
        log.warning(
            "no language is known, so none is rejected; set %s", LANGUAGE_MODEL_SETTING
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    return model.keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the document with the lowest id in each group.

    Null and blank texts form one group, and rows with a null id are dropped. Duplicate rows are
    reduced to one, and ties on id are broken by row content.
    """
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicate spans of 50 words or 400 bytes, keeping each first occurrence.

    Documents left with no words are dropped, including null and blank ones. Null ids sort last,
    ties on id are broken by text, and duplicate rows are trimmed as if they were a single row.
    """
    deduped_df = suffix_dedup.strip_repeated_text(
        docs,
        queries.MIN_REPEAT_BYTES,
        min_words=queries.MIN_REPEAT_WORDS,
        keep_first=True,
    )
    non_empty_df = deduped_df.filter(col("text").rlike(WORD_PATTERN))
    return non_empty_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words.

    Null is treated as a separate source, and null or blank texts count as zero words. Sampling is
    deterministic, with no special handling for duplicate rows, ties on id or size, or null ids.
    """
    return mixing.mix_sources(docs, **queries.MIX_PARAMS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into token-budget batches, splitting long ones.

    A null or empty text produces a row with no batch. Duplicate rows, rows of equal length and
    rows with a null id each get a separate slot. Other columns are ignored.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("mix_sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle_step(partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``out_dir`` so that a run can be resumed."""
    return run_stages(spark, STAGES, sf_dir, out_dir)
