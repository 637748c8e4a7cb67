"""Align the tokens of two tokenizers over a corpus, for cross-tokenizer model distillation.

Both tokenizers encode the text with a leading space. Their shared token boundaries (byte offsets)
split the tokens into *groups*, and the last A token and last B token of a group form a *link*.
Corpus-wide link counts determine the best A token for each B token.

The corpus is deduplicated by shuffling on the full text, with map-side aggregation of duplicate
counts. Each distinct text is tokenised and aligned once, and its links are weighted by that count.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from pricepanel.llm.documents import text_bytes
from pricepanel.llm.shards import Batches, numbers, chunk_by_size, settle
from pricepanel.llm.shipping import ship_library
from pricepanel.llm.tokenizer_pair import (
    TokenAlignment,
    TokenizerFiles,
    TokenizerPair,
    shared_pair,
)
from pricepanel.operators.joins import find_hot_keys, lookup_join

BLOCK_BYTES = 2**23

_ALIGNMENT_SCHEMA = pa.schema(
    {"digest": pa.binary()}
    | dict.fromkeys(["copies", "n_a", "n_b", "n_links"], pa.int64())
    | {"links": pa.binary(), "groups_sha256": pa.string(), "groups": pa.string()}
)
_PARSE_GROUPS_SQL = """transform(filter(split(groups, ';'), one -> one != ''), one -> named_struct(
    'a', CAST(split(split_part(one, '|', 1), ',') AS array<int>),
    'b', CAST(split(split_part(one, '|', 2), ',') AS array<int>)))"""


@dataclass(frozen=True)
class Alignment:
    """Corpus alignment results. ``pairs`` has one row per linked token pair: ``a_id``, ``b_id``,
    the token bytes ``a_token`` and ``b_token``, the link ``count``, and a ``best`` flag for the
    highest count per B id. All tied pairs are flagged as best."""

    pairs: DataFrame
    _members: DataFrame
    _texts: DataFrame
    _files: Broadcast

    def token_map(self) -> DataFrame:
        """Map each linked B token to its most frequently linked A token, with that token's
        ``share`` of the links. Ties are broken by the smallest A id."""
        best_match = min_by(
            struct("a_id", "a_token", "count"), struct(-col("count"), "a_id")
        )
        best_df = self.pairs.groupBy("b_id", "b_token").agg(
            best_match.alias("best"), (F.max("count") / F.sum("count")).alias("share")
        )
        return best_df.select("b_id", "b_token", "best.*", "share")

    def measures(self) -> DataFrame:
        """Return per-document metrics: token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
        ``n_best`` (links flagged best), ``count_sum`` (summed link counts) and ``groups_sha256``.

        The pair counts are broadcast. In a linked pair one token is a suffix of the other, so
        there are at most two pairs per vocabulary byte, regardless of corpus size.
        """
        pair_counts = self.pairs.select("a_id", "b_id", "count", "best").toArrow()
        pair_counts = pair_counts.sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        )
        broadcast_pairs = self.pairs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in pair_counts.columns]
        )
        stats_df = self._texts.drop("copies", "groups").mapInArrow(
            partial(_compute_link_stats, self._files, broadcast_pairs),
            "digest binary, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, "
            "count_sum long",
        )
        return self._by_document(stats_df).select(
            "doc_id",
            "n_a",
            "n_b",
            col("n_links").alias("n_groups"),
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )

    def groups(self) -> DataFrame:
        """Return each document's ``groups`` in order, as structs of token ids ``a`` and ``b``."""
        if "groups" not in self._texts.columns:
            raise ValueError("align the corpus with keep_groups=True")
        return self._by_document(
            self._texts.selectExpr("digest", f"{_PARSE_GROUPS_SQL} AS groups")
        )

    def _by_document(self, per_text_df: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(self._members, ["digest"])
        joined_df = lookup_join(
            self._members, per_text_df, ["digest"], spread_by=["doc_id"], hot=hot_keys
        )
        return joined_df.drop("digest")


def align_tokenizers(
    docs: DataFrame, files: TokenizerFiles | None = None, *, keep_groups: bool = False
) -> Alignment:
    """Align two tokenizers on every text, defaulting to the tokenizers in ``TOKENIZER_DIR``.

    Special token names are encoded as plain text. A text that is null, empty or fails to
    round-trip through either tokenizer gets zero counts and an empty digest. Long texts are
    aligned block by block, without truncation. Every row is counted and gets a result, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_files = spark.sparkContext.broadcast(files or TokenizerFiles.read())
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    distinct_df = texts_df.groupBy("text").agg(count("*").alias("copies"))
    aligned_df = distinct_df.select(_text_digest(), "copies", "text").mapInArrow(
        partial(_align_batches, broadcast_files, keep_groups, BLOCK_BYTES),
        from_arrow_schema(_ALIGNMENT_SCHEMA),
    )
    aligned_df = settle(aligned_df if keep_groups else aligned_df.drop("groups"))
    pair_cols = ["a_id", "b_id", "a_token", "b_token"]
    counts_df = aligned_df.select("copies", "links").mapInArrow(
        partial(_count_links, broadcast_files),
        "a_id long, b_id long, a_token binary, b_token binary, count long",
    )
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    pairs_df = (
        counts_df.groupBy(*pair_cols)
        .agg(F.sum("count").alias("count"))
        .withColumn("best", is_best)
    )
    return Alignment(
        settle(pairs_df),
        settle(texts_df.select("doc_id", _text_digest())),
        aligned_df,
        broadcast_files,
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _align_batches(
    files: Broadcast, keep_groups: bool, block_bytes: int, batches: Batches
) -> Batches:
    tokenizers = shared_pair(files.value)
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        results = [_empty_alignment()] * len(batch)
        for row_idx, parts in groupby(
            _iter_aligned_parts(tokenizers, texts, block_bytes), itemgetter(0)
        ):
            results[row_idx] = _summarize_alignment(tokenizers, parts, keep_groups)
        yield pa.record_batch(
            [batch["digest"], batch["copies"], *zip(*results)], _ALIGNMENT_SCHEMA
        )


def _iter_aligned_parts(
    tokenizers: TokenizerPair, texts: Iterable[bytes], block_bytes: int
) -> Iterator[tuple[int, TokenAlignment, int]]:
    """Yield ``(row index, block alignment, index within the block)`` for each part of each text."""
    parts = (
        (row_idx, part)
        for row_idx, text in enumerate(texts)
        if text
        for part in tokenizers.parts(b" " + text, block_bytes // 4)
    )
    for block in chunk_by_size(parts, block_bytes, lambda item: len(item[1])):
        alignment = tokenizers.align([part for _, part in block])
        yield from (
            (row_idx, alignment, part_idx)
            for part_idx, (row_idx, _) in enumerate(block)
        )


def _summarize_alignment(
    tokenizers: TokenizerPair, parts: Iterable[tuple], keep_groups: bool
) -> tuple:
    n_a = 0
    n_b = 0
    links = []
    groups = []
    digest = hashlib.sha256()
    for _, block, part_idx in parts:
        if not block.faithful[part_idx]:
            return _empty_alignment()
        serialized_groups = b";" * bool(links) + block.groups[part_idx].as_py()[:-1]
        digest.update(serialized_groups)
        if keep_groups:
            groups.append(serialized_groups.decode())
        n_a = n_a + block.n_a[part_idx]
        n_b = n_b + block.n_b[part_idx]
        links.append(block.links[part_idx].as_py())
    codes = np.frombuffer(b"".join(links), tokenizers.code_type)
    return (
        n_a,
        n_b,
        len(codes),
        _compress_link_counts(codes),
        digest.hexdigest(),
        "".join(groups),
    )


def _empty_alignment() -> tuple:
    return 0, 0, 0, zstandard.compress(b""), "", ""


def _compress_link_counts(codes: np.ndarray) -> bytes:
    """Compress the distinct codes and their counts. Codes are delta-encoded to compress better."""
    unique_codes, counts = np.unique(codes, return_counts=True)
    unique_codes[1:] = np.diff(unique_codes)
    return zstandard.compress(
        unique_codes.tobytes() + counts.astype(codes.dtype).tobytes(), 1
    )


def _decompress_link_counts(
    tokenizers: TokenizerPair, links: pa.Scalar
) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(
        zstandard.decompress(links.as_py()), tokenizers.code_type
    ).astype(np.int64)
    return values[: len(values) // 2].cumsum(), values[len(values) // 2 :]


def _count_links(files: Broadcast, batches: Batches) -> Batches:
    tokenizers = shared_pair(files.value)
    link_counts = (
        (*_decompress_link_counts(tokenizers, links), copies)
        for batch in batches
        for copies, links in zip(numbers(batch, "copies"), batch["links"])
    )
    for chunk in chunk_by_size(link_counts, 2**21, lambda item: len(item[0]) + 1):
        codes = np.concatenate([codes for codes, _, _ in chunk])
        weights = np.concatenate([counts * copies for _, counts, copies in chunk])
        by_code = pa.table({"code": codes, "n": weights}).group_by(
            "code", use_threads=False
        )
        totals = by_code.aggregate([("n", "sum")])
        a_ids, b_ids = np.divmod(totals["code"].to_numpy(), tokenizers.b_size)
        tokens = {
            "a_token": tokenizers.a.tokens.take(a_ids),
            "b_token": tokenizers.b.tokens.take(b_ids),
        }
        yield pa.record_batch(
            {
                "a_id": a_ids,
                "b_id": b_ids,
                **tokens,
                "count": totals["n_sum"].to_numpy(),
            }
        )


def _compute_link_stats(
    files: Broadcast, pairs: Broadcast, batches: Batches
) -> Batches:
    tokenizers, (a_ids, b_ids, totals, is_best) = shared_pair(files.value), pairs.value
    pair_codes = a_ids * tokenizers.b_size + b_ids
    for batch in batches:
        n_best, count_sum = np.zeros((2, len(batch)), np.int64)
        for row_idx, links in enumerate(batch["links"]):
            codes, counts = _decompress_link_counts(tokenizers, links)
            indices = pair_codes.searchsorted(codes)
            n_best[row_idx], count_sum[row_idx] = (
                counts @ is_best[indices],
                counts @ totals[indices],
            )
        stats_batch = batch.drop_columns("links").append_column(
            "n_best", pa.array(n_best)
        )
        yield stats_batch.append_column("count_sum", pa.array(count_sum))
