"""Group spelling variants by mapping rare words to much more frequent ones at edit distance 1.

Neighbours are found in a :mod:`~pricepanel.llm.frequency_trie` partitioned into equal-sized
shards. Each word is routed only to the few shards its search reaches, and tasks emit only verified
pairs. A word's neighbour count is bounded by its length times the alphabet size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from pricepanel.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    find_candidate_shards,
)
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    group_batches_by,
    settle,
    shard_count,
    whole,
)
from pricepanel.llm.shipping import ship_library
from pricepanel.operators.joins import lookup_join

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Sampling only affects shard balance, not which pairs are found.
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 2**21

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return one row per word occurrence, with ``doc_id`` and the ASCII-lowercased ``word``.

    Text that is null or has no letters produces no rows, and long texts are not truncated.
    Duplicate rows and rows with a null ID are processed like any other. Other columns are ignored.
    """
    word_col = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    return docs.select("doc_id", word_col).withColumn("word", ascii_lower("word"))


def ascii_lower(column: str) -> Column:
    """Lowercase A-Z in the named column, leaving all other characters unchanged."""
    return when(octet_length(column) == length(column), lower(column)).otherwise(
        translate(column, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def find_spelling_variants(
    occurrences_df: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    shard_words: int = 100_000,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    ``n`` is the word's count and ``n_near`` is the number of included words at edit distance 1.
    ``form`` is the most frequent of these neighbours, with ties broken by code point order, and
    ``form_n`` is its count. Both are null unless that count is at least ``min_ratio`` times ``n``.
    ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are excluded, and long words are compared in full. Other columns are
    ignored, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    word_counts_df = (
        occurrences_df.select("word")
        .filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words_df = settle(word_counts_df.filter(col("n") >= min_count))
    symmetric_pairs_df = find_one_edit_pairs(words_df, shard_words).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    best_neighbour = F.min(
        when(isnotnull("other"), struct((-col("other_n")).alias("rank"), "other"))
    )
    ranked_df = (
        symmetric_pairs_df.unionByName(words_df, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(count("other").alias("n_near"), best_neighbour.alias("best"))
    )
    meets_min_ratio = -col("best.rank") >= col("n") * min_ratio
    forms_df = settle(
        ranked_df.withColumn("form", when(meets_min_ratio, col("best.other")))
        .withColumn("form_n", when(meets_min_ratio, -col("best.rank")))
        .drop("best")
    )
    return forms_df.join(_roots(forms_df), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words_df: DataFrame, shard_words: int = 100_000) -> DataFrame:
    """Return the unique word pairs that differ by one inserted, deleted or substituted code point.

    ``words_df`` has one row per distinct non-empty ``word``, with its count ``n``. The output adds
    the matching word as ``other`` and its count as ``other_n``.
    """
    ship_library(words_df.sparkSession)
    words_df = words_df.select("word", col("n").cast("long"))
    bounds = _compute_shard_bounds(words_df, shard_words)
    routed_df = words_df.mapInArrow(
        partial(_route_to_shards, words_df.sparkSession.sparkContext.broadcast(bounds)),
        "word string, n long, shard long, visitor boolean, place long",
    )
    schema = "word string, n long, other string, other_n long"
    return map_shards(
        routed_df,
        _search_shard,
        schema,
        shards=len(bounds) + 1,
        order=["visitor", "place"],
    )


def _roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the root of each word that has a form, doubling the hops covered on each pass."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots_df.filter("moved").isEmpty():
        next_hop_df = lookup_join(
            roots_df, roots_df.selectExpr("word AS root", "root AS further"), ["root"]
        )
        roots_df = settle(
            next_hop_df.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots_df.drop("moved")


def _compute_shard_bounds(words_df: DataFrame, shard_words: int) -> np.ndarray:
    def compute_trie_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"place": EncodedWords(batch["word"]).homes()[1]})

    num_words = words_df.count()
    num_shards = shard_count(words_df, num_words, shard_words)
    if num_shards == 1:
        return np.empty(0, np.int64)
    sample_size = min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
    sample_df = words_df.filter(pmod(xxhash64("word"), lit(num_words)) < sample_size)
    sample = np.sort(
        sample_df.mapInArrow(compute_trie_keys, "place long")
        .toArrow()["place"]
        .to_numpy()
    )
    return np.unique(sample[np.arange(1, num_shards) * len(sample) // num_shards])


def _route_to_shards(bounds: Broadcast, batches: Batches) -> Batches:
    """Route each word to be indexed under its two trie keys and to query its candidate shards."""

    def build_routed_batch(
        batch: pa.RecordBatch, shard_ids, is_query: bool, trie_keys
    ) -> pa.RecordBatch:
        columns = [*batch.columns, shard_ids, np.full(len(batch), is_query), trie_keys]
        return pa.record_batch(columns, ["word", "n", "shard", "visitor", "place"])

    for batch in batches:
        words = EncodedWords(batch["word"])
        row_indices, trie_keys = words.homes()
        yield build_routed_batch(
            batch.take(row_indices),
            bounds.value.searchsorted(trie_keys),
            False,
            trie_keys,
        )
        row_indices, shard_ids = find_candidate_shards(words, bounds.value)
        yield build_routed_batch(
            batch.take(row_indices), shard_ids, True, words.vectors[row_indices]
        )


def _search_shard(batches: Batches) -> Batches:
    groups = group_batches_by(batches, "visitor")
    (has_only_queries,), index_batches = next(groups)
    if has_only_queries:
        return
    index_batch = whole(index_batches)
    trie = FrequencyTrie(
        EncodedWords(index_batch["word"]), numbers(index_batch, "place")
    )
    for _, query_batches in groups:
        for query_batch in query_batches:
            for query_idx, match_idx in trie.search(EncodedWords(query_batch["word"])):
                left = query_batch.select([0, 1]).take(query_idx)
                right = index_batch.select([0, 1]).take(match_idx)
                yield pa.record_batch(
                    [*left.columns, *right.columns], ["word", "n", "other", "other_n"]
                )
