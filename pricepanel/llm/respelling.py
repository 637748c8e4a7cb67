"""Normalize spelling in texts using the variant groups from :mod:`~pricepanel.llm.spelling`.

The variants table grows with the corpus, so no task loads it in full. Each document's distinct
words are joined to their roots, and the document is then joined to only its own corrections.
Texts that need no corrections are not shuffled.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    collect_set,
    explode,
    lit,
    map_from_entries,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from pricepanel.llm.documents import (
    wrap_rows_with_key,
    row_key,
    split_by_owner,
    unwrap_rows,
)
from pricepanel.llm.shards import settle
from pricepanel.llm.shipping import ship_library
from pricepanel.llm.spelling import LATIN_WORD_PATTERN, ascii_lower
from pricepanel.operators.joins import lookup_join, adaptive_lookup_join

_NORMALIZED_TEXT_TYPE = pa.struct({"text": pa.string(), "n": pa.int64()})


def normalize_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace every word that matches a ``word`` in ``variants`` with its ``root``.

    Uppercase and capitalized words keep their case, and all other characters are preserved.
    ``n_respelled`` counts the changed words and overwrites any column of that name. If a word has
    several roots, the first in code point order is used. Null words and roots are ignored.

    Null and empty texts are unchanged, and long texts are not truncated. Each input row is returned
    once with all its columns, including duplicate rows and rows without an id. Empty input returns
    no rows.
    """
    ship_library(docs.sparkSession)
    corrections = settle(_build_correction_maps(docs, variants))
    rows = wrap_rows_with_key(docs, row_key())
    matched, unmatched = split_by_owner(
        rows, "key.owner", corrections.select("key.owner")
    )
    matched = lookup_join(matched, corrections, ["key"]).select(
        "row", _normalized_text_column().alias("result")
    )
    rows = matched.unionByName(unmatched.select("row"), allowMissingColumns=True)
    return unwrap_rows(
        rows,
        text=coalesce("result.text", "row.text"),
        n_respelled=zeroifnull("result.n"),
    )


def _build_correction_maps(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Build a word-to-root map, ``roots``, for each document that contains a variant.

    The size of each map is bounded by the length of the document's text.
    """
    roots = (
        variants.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    distinct_words = array_distinct(
        regexp_extract_all("text", lit(LATIN_WORD_PATTERN), 0)
    )
    words = docs.select(row_key(), "text").select(
        "key", explode(distinct_words).alias("word")
    )
    words = words.withColumn("word", ascii_lower("word"))
    words_with_roots = adaptive_lookup_join(
        words, settle(roots), ["word"], spread_by=["key"]
    )
    root_map = map_from_entries(collect_set(struct("word", "root")))
    return (
        words_with_roots.filter("root IS NOT NULL")
        .groupBy("key")
        .agg(root_map.alias("roots"))
    )


def _normalized_text_column() -> Column:
    @arrow_udf("struct<text: string, n: bigint>")
    def normalize_texts(texts: pa.Array, root_maps: pa.Array) -> pa.Array:
        results = [
            (
                _replace_variants(text.as_py(), dict(root_map.as_py()))
                if root_map.is_valid
                else None
            )
            for text, root_map in zip(texts, root_maps)
        ]
        return pa.array(results, _NORMALIZED_TEXT_TYPE)

    return normalize_texts("row.text", "roots")


def _replace_variants(text: str, roots: dict[str, str]) -> tuple[str, int]:
    n_changed = 0

    def replace_word(match: re.Match) -> str:
        nonlocal n_changed
        word = match[0]
        root = roots.get(word.encode().lower().decode())
        if root is None:
            return word
        if word[0].isupper():
            root = root.upper() if word.isupper() else root[:1].upper() + root[1:]
        n_changed += root != word
        return root

    normalized = re.sub(LATIN_WORD_PATTERN, replace_word, text)
    return normalized, n_changed
