"""Near-duplicate detection with SimHash, using vantage-point trees for the Hamming search.

Two fingerprints within ``d`` bits differ by at most ``d // 2`` bits in one of their halves. Each
half therefore gets its own tree, which prunes with that tighter bound: at ``d = 3`` about a
quarter of the queries cross a split, compared with over half in a single 64-bit tree.

The top levels of each tree are built from a sample, and their leaves define the shards. Each
fingerprint is indexed in one home shard and also queries shards whose boundary it is near. Each
shard builds its own subtree and emits a spanning forest of its edges, so a large cluster of
near-duplicates is never output as all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, pmod, struct, xxhash64

from pricepanel.llm.components import Forest, connected_components
from pricepanel.llm.documents import (
    wrap_rows_with_key,
    iter_lowercase_words,
    split_by_owner,
    text_bytes,
    whole_row_key,
)
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    group_batches_by,
    settle,
    settle_step,
    shard_count,
    whole,
)
from pricepanel.llm.shipping import ship_library
from pricepanel.llm.vantage_tree import ALL_BITS, HammingMetric, VantageTree
from pricepanel.operators.joins import find_hot_keys, lookup_join

SEED = 42
HALF_MASKS = (0xFFFFFFFF_00000000, 0x00000000_FFFFFFFF)

# Sampling only affects shard balance, not which documents are connected.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 2**21

_LEAF_SIZE = 96
_QUERIES_PER_BATCH = 8192


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest ID in the connected component, including the document's own.

    Null or blank text has fingerprint zero and is matched like any other. Long texts are not
    truncated. Duplicate rows get identical results. A row with a null ID adds no edges: it takes
    the component of an identical fingerprint, or null if there is none. Other columns are ignored,
    and empty input returns no rows.
    """
    fingerprints_df = settle(compute_fingerprints(docs, shingle_words))
    with_id_df = fingerprints_df.filter("doc_id IS NOT NULL")
    nodes_df = settle(
        with_id_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots_df = connected_components(
        link_near_duplicates(nodes_df, max_distance, shard_rows)
    )
    components_df = nodes_df.join(roots_df, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    hot_keys = find_hot_keys(fingerprints_df, ["fingerprint"])
    labelled_df = lookup_join(
        fingerprints_df,
        components_df,
        ["fingerprint"],
        spread_by=["doc_id"],
        hot=hot_keys,
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the row with the smallest ID in each component from :func:`simhash_components`.

    Ties on ID are broken by text, then by a hash of the other columns. Rows with a null ID are
    dropped. Only rows that have duplicates are shuffled.
    """

    def find_duplicate_ids() -> DataFrame:
        grouped_by_id = simhash_components(docs, **settings).groupBy(
            col("doc_id").alias("owner")
        )
        id_stats_df = grouped_by_id.agg(
            expr("bool_or(doc_id = component_id) AS stays"), count("*")
        )
        return id_stats_df.toDF("owner", "stays", "n_rows").filter(
            "NOT stays OR n_rows > 1"
        )

    duplicate_ids_df = settle_step(find_duplicate_ids)
    keyed_df = wrap_rows_with_key(
        docs.filter("doc_id IS NOT NULL"), whole_row_key(docs)
    ).select("row", "key.*")
    duplicates_df, unique_df = split_by_owner(
        keyed_df, "owner", duplicate_ids_df.select("owner")
    )
    first_row = min_by("row", struct("row.text", "digest")).alias("row")
    deduplicated_df = (
        duplicates_df.groupBy("owner")
        .agg(first_row)
        .join(duplicate_ids_df.filter("NOT stays"), "owner", "anti")
    )
    return deduplicated_df.select("row.*").union(unique_df.select("row.*"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and :func:`fingerprint` of each row."""

    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            signed = np.array(fingerprints, np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": signed})

    ship_library(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts_df.mapInArrow(hash_texts, "doc_id long, fingerprint long")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bitwise strict majority of shingle XXH64s, including repeats."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield chunks of space-joined shingles. Fewer than ``width`` words form a single shingle."""
    words, num_words = [], 0
    for word_chunk in iter_lowercase_words(text):
        words = words[max(len(words) - width + 1, 0) :] + word_chunk
        num_words += len(word_chunk)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if 0 < num_words < width:
        yield iter([b" ".join(words)])


def link_near_duplicates(
    nodes_df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as all near-duplicate pairs.

    ``nodes_df`` has one row per distinct ``fingerprint``, with its representative ``node``.
    """
    ship_library(nodes_df.sparkSession)
    num_nodes = nodes_df.count()
    num_shards = shard_count(nodes_df, num_nodes, shard_rows)
    sample_size = (
        min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE) if num_shards > 1 else 0
    )
    sample_df = nodes_df.filter(
        pmod(xxhash64("fingerprint"), lit(max(num_nodes, 1))) < sample_size
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    leaf_size = max(3 * len(sample) // (2 * num_shards), 1)
    routing_trees = [
        VantageTree(sample, _build_metrics(half_mask, max_distance), leaf_size)
        for half_mask in HALF_MASKS
    ]
    routed_df = nodes_df.mapInArrow(
        partial(
            _route_to_shards,
            nodes_df.sparkSession.sparkContext.broadcast(routing_trees),
        ),
        "shard long, visitor boolean, fingerprint long, node long",
    )
    return map_shards(
        routed_df,
        partial(_link_shard, max_distance),
        "node long, other long",
        shards=sum(len(tree.leaves) for tree in routing_trees),
        order=["visitor", "fingerprint"],
    )


def _build_metrics(half_mask: int, max_distance: int) -> list[HammingMetric]:
    return [
        HammingMetric(half_mask, max_distance // len(HALF_MASKS)),
        HammingMetric(ALL_BITS, max_distance),
    ]


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return numbers(batch, "fingerprint").view(np.uint64)


def _route_to_shards(tops: Broadcast, batches: Batches) -> Batches:
    """Route each fingerprint to its home shard, and as a query to nearby higher-numbered shards.

    Pairs with a lower-numbered shard are found when that shard's fingerprints query this one.
    """
    for batch in batches:
        fingerprints = _get_fingerprints(batch)
        for half_idx, tree in enumerate(tops.value):
            home_leaves = np.empty(len(fingerprints), np.int64)
            for leaf, row_indices in tree.descend(fingerprints, overlap=False):
                home_leaves[row_indices] = leaf
            leaves, rows_per_leaf = zip(*tree.descend(fingerprints, overlap=True))
            row_indices = np.concatenate(rows_per_leaf)
            leaves = np.repeat(leaves, [len(leaf_rows) for leaf_rows in rows_per_leaf])
            routes = {
                "shard": leaves * len(HALF_MASKS) + half_idx,
                "visitor": leaves != home_leaves[row_indices],
                "fingerprint": batch["fingerprint"].take(row_indices),
                "node": batch["node"].take(row_indices),
            }
            yield pa.record_batch(routes).filter(leaves >= home_leaves[row_indices])


def _link_shard(max_distance: int, batches: Batches) -> Batches:
    groups = group_batches_by(batches, "visitor")
    (has_only_queries,), index_batches = next(groups)
    if has_only_queries:
        return
    index_batch = whole(index_batches)
    fingerprints = _get_fingerprints(index_batch)
    nodes = numbers(index_batch, "node")
    half_mask = HALF_MASKS[index_batch["shard"][0].as_py() % len(HALF_MASKS)]
    tree = VantageTree(
        fingerprints, _build_metrics(half_mask, max_distance), _LEAF_SIZE
    )

    def iter_matches(queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for leaf, leaf_queries in tree.descend(queries, overlap=True):
            candidates = tree.leaves[leaf]
            for start in range(0, len(leaf_queries), _QUERIES_PER_BATCH):
                query_chunk = leaf_queries[start : start + _QUERIES_PER_BATCH]
                is_match = (
                    np.bitwise_count(
                        queries[query_chunk, None] ^ fingerprints[candidates]
                    )
                    <= max_distance
                )
                query_idx, match_idx = np.divmod(
                    np.flatnonzero(is_match), len(candidates)
                )
                yield query_chunk[query_idx], candidates[match_idx]

    forest = Forest(len(fingerprints))
    for left, right in iter_matches(fingerprints):
        forest.link(left[left > right], right[left > right])
    roots = forest.roots()
    yield pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
    for _, query_batches in groups:
        for query_batch in query_batches:
            encoded_edges = [np.empty(0, np.int64)]
            for query_idx, match_idx in iter_matches(_get_fingerprints(query_batch)):
                encoded_edges.append(
                    np.unique(query_idx * len(fingerprints) + roots[match_idx])
                )
            query_idx, root_idx = np.divmod(
                np.unique(np.concatenate(encoded_edges)), len(fingerprints)
            )
            yield pa.record_batch(
                {"node": query_batch["node"].take(query_idx), "other": nodes[root_idx]}
            )
