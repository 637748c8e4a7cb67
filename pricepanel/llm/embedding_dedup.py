"""Near-duplicate detection for embeddings by cosine similarity, with one HNSW index per shard.

Identical vectors are deduplicated first. Each label's vectors are then hash-partitioned into
shards of bounded size, and each vector queries its own shard and every later one, so every pair
is considered once. A hit is verified in double precision against its entire component in the
shard. A cluster of near-duplicates is therefore counted in full even if it exceeds the beam
width, and the task emits counts and a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pricepanel.llm.arrays import run_bounds
from pricepanel.llm.components import Forest, connected_components
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    group_batches_by,
    settle,
    whole,
)
from pricepanel.llm.small_world import HNSWIndex
from pricepanel.operators.joins import find_hot_keys, lookup_join, adaptive_lookup_join

INITIAL_BEAM_WIDTH = 16
# Above this width, beam search is slower than a brute-force scan of the shard, so use that instead.
MAX_BEAM_WIDTH = 256
RECALL_CHECK_QUERIES = 256

# Upper bound on the error of a single-precision cosine similarity.
_COSINE_TOLERANCE = 1e-4
_BEAM_SLOTS_PER_BATCH = 2**15
_COSINES_PER_BATCH = 2**21
_IS_COMPARABLE_SQL = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def embedding_components(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    label: str | None = "label",
    min_recall: float = 0.98,
    shard_rows: int = 50_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Vectors with the same length and non-null ``label`` (ignored if ``label`` is ``None``) are
    linked when the cosine similarity of their ``embedding`` is at least ``threshold``. There are
    no false positives, and each shard widens its beam until sampled recall against brute force
    reaches ``min_recall``. ``component_id`` is the smallest id in the vector's connected
    component, and ``kept`` is true for the vector with that id.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links.
    Rows are deduplicated by id, keeping the one that sorts last by label and vector, and rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = settle(_add_vector_digest(vectors, label))
    distinct_vectors = settle(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "scope", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    scopes = distinct_vectors.groupBy("scope").agg(
        F.min("node").alias("scope_id"), ceil(count("*") / shard_rows).alias("shards")
    )
    sharded = (
        adaptive_lookup_join(distinct_vectors, scopes, ["scope"], spread_by=["node"])
        .withColumn("home", pmod(xxhash64("node"), "shards"))
        .withColumn("shard", explode(sequence("home", col("shards") - 1)))
        .selectExpr(
            "scope_id",
            "shard",
            "shard != home AS visitor",
            "node",
            "copies",
            "embedding",
        )
    )
    links = map_shards(
        sharded,
        partial(_link_shard, threshold, min_recall),
        "node long, other long, n_links long",
        shards=scopes.agg(F.sum("shards")).first()[0] or 1,
        within=["scope_id"],
        order=["visitor", F.hash("node"), "node"],
    )
    links = settle(links)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = (
        distinct_vectors.join(degrees, "node", "left")
        .join(connected_components(links), "node", "left")
        .selectExpr(
            "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "root", "node"
        )
    )
    hot_keys = find_hot_keys(rows, ["digest"])
    return lookup_join(
        rows, results, ["digest"], spread_by=["vec_id"], hot=hot_keys
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "vec_id = coalesce(root, node, vec_id) AS kept",
    )


def _add_vector_digest(vectors: DataFrame, label: str | None) -> DataFrame:
    """Deduplicate by id and add a 128-bit ``digest`` of each valid vector's scope and values."""
    content = struct(
        (col(label) if label else lit(0)).alias("label"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    deduplicated = vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(content).alias("content")
    )
    digest_sql = "struct(xxhash64(0, label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
    return (
        deduplicated.filter("vec_id IS NOT NULL")
        .select("vec_id", "content.*")
        .selectExpr(
            "vec_id",
            "embedding",
            "struct(label, size(embedding) AS length) AS scope",
            f"if({_IS_COMPARABLE_SQL}, {digest_sql}, NULL) AS digest",
        )
    )


class ShardIndex:
    """HNSW index over a shard's unit vectors, with their connected components at ``threshold``."""

    def __init__(
        self, vectors: np.ndarray, copies: np.ndarray, threshold: float, recall: float
    ):
        self._vectors, self._copies = vectors, copies
        self._threshold = threshold
        self._min_recall = recall
        self._graph = HNSWIndex(vectors)
        self._random = np.random.default_rng(len(vectors))
        self._forest = Forest(len(vectors))
        self.beam = INITIAL_BEAM_WIDTH
        # Real links may be too rare to estimate recall, so also use synthetic worst-case queries.
        probes = self._probes()
        all_ids = np.arange(len(vectors))
        while True:
            previous_beam = self.beam
            hits = self._hits(vectors)
            self._forest.link(*hits)
            self._forest.link(*self._beyond_full_beams(vectors, *hits))
            while self._widened(probes, *self._hits(probes)):
                continue
            if self.beam == previous_beam and not self._widened(
                vectors, all_ids, all_ids
            ):
                break

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (member, component root) pairs, sorted by root."""
        by_root = np.argsort(self._forest.roots(), kind="stable")
        return by_root, self._forest.roots()[by_root]

    def touched(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (query, root) pair for each component that a query links to, sorted by root."""
        while True:
            hits = self._hits(queries)
            query_ids, member_ids = np.hstack(
                [hits, self._beyond_full_beams(queries, *hits)]
            )
            if not self._widened(queries, query_ids, member_ids):
                pair_keys = np.unique(
                    self._forest.roots()[member_ids] * len(queries) + query_ids
                )
                return pair_keys % len(queries), pair_keys // len(queries)

    def count_links(
        self,
        queries: np.ndarray,
        query_copies: np.ndarray,
        query_ids: np.ndarray,
        root_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count links per (query, root) pair and per member, including exact duplicates."""
        by_root, roots = self.members()
        offsets = np.searchsorted(roots, np.arange(len(by_root) + 1))
        pair_counts = np.empty(len(query_ids), np.int64)
        member_counts = np.zeros(len(by_root), np.int64)
        for start, stop in pairwise(run_bounds(root_ids)):
            members = by_root[offsets[root_ids[start]] : offsets[root_ids[start] + 1]]
            for is_match in self._close(
                queries[query_ids[start:stop]], self._vectors[members]
            ):
                batch = slice(start, start + len(is_match))
                pair_counts[batch] = is_match @ self._copies[members]
                member_counts[members] += query_copies[query_ids[batch]] @ is_match
                start = batch.stop
        return pair_counts, member_counts

    def _close(self, queries: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = max(_COSINES_PER_BATCH // len(members), 1)
        for start in range(0, len(queries), batch_size):
            yield queries[start : start + batch_size] @ members.T >= self._threshold

    def _hits(self, queries: np.ndarray) -> np.ndarray:
        """Return the (query, member) pairs found by the index and verified by exact cosine."""
        hits = []
        batch_size = max(_BEAM_SLOTS_PER_BATCH // max(self.beam, 64), 1)
        for start in range(0, len(queries), batch_size):
            nodes, cosines = self._graph.search(
                queries[start : start + batch_size], self.beam
            )
            is_candidate = cosines >= self._threshold - _COSINE_TOLERANCE
            query_ids = is_candidate.nonzero()[0] + start
            member_ids = nodes[is_candidate]
            is_match = (
                np.vecdot(queries[query_ids], self._vectors[member_ids])
                >= self._threshold
            )
            hits.append(np.stack([query_ids, member_ids])[:, is_match])
        return np.hstack(hits)

    def _beyond_full_beams(
        self, queries: np.ndarray, query_ids: np.ndarray, member_ids: np.ndarray
    ) -> np.ndarray:
        """Scan the whole shard for queries whose beam is full of hits, as they may have more.

        Return a (query, root) pair for each additional component that such a query links to.
        """
        bounds = run_bounds(query_ids)
        roots = self._forest.roots()
        saturated = bounds[:-1][np.diff(bounds) >= self.beam]
        pair_keys = [np.empty(0, np.int64)]
        for is_match in self._close(queries[query_ids[saturated]], self._vectors):
            batch = saturated[: len(is_match)]
            saturated = saturated[len(is_match) :]
            rows, columns = (
                is_match & (roots != roots[member_ids[batch], None])
            ).nonzero()
            pair_keys.append(
                np.unique(query_ids[batch][rows] * len(roots) + roots[columns])
            )
        return np.stack(np.divmod(np.concatenate(pair_keys), len(roots)))

    def _widened(
        self, queries: np.ndarray, query_ids: np.ndarray, member_ids: np.ndarray
    ) -> bool:
        """Widen the beam and return True if sampled recall against brute force is too low."""
        if self.beam >= len(self._vectors):
            return False
        roots, recalls = self._forest.roots(), []
        sample_ids = self._random.permutation(len(queries))[:RECALL_CHECK_QUERIES]
        ground_truth = chain.from_iterable(
            self._close(queries[sample_ids], self._vectors)
        )
        for query_id, is_match in zip(sample_ids, ground_truth):
            if queries is self._vectors:
                is_match[query_id] = False
            if is_match.any():
                recalls.append(
                    np.isin(
                        roots[is_match], roots[member_ids[query_ids == query_id]]
                    ).mean()
                )
        recall_too_low = bool(recalls) and np.mean(recalls) < self._min_recall
        if recall_too_low:
            self.beam = (
                2 * self.beam if self.beam < MAX_BEAM_WIDTH else len(self._vectors)
            )
        return recall_too_low

    def _probes(self) -> np.ndarray:
        """Generate queries by rotating random members to just within the similarity threshold."""
        members = self._vectors[
            self._random.integers(len(self._vectors), size=RECALL_CHECK_QUERIES)
        ]
        orthogonal = self._random.normal(size=members.shape)
        orthogonal -= members * np.vecdot(orthogonal, members)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.999 * np.arccos(self._threshold)
        return _l2_normalize(np.cos(angle) * members + np.sin(angle) * orthogonal)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _get_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return _l2_normalize(
        batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    )


def _link_shard(threshold: float, min_recall: float, batches: Batches) -> Batches:
    """Emit an edge from each vector to the root of each component it matches, with link counts."""
    groups = group_batches_by(batches, "visitor")
    (has_no_members,), member_batches = next(groups)
    if has_no_members:
        return
    members = whole(member_batches)
    vectors = _get_unit_vectors(members)
    nodes = members["node"]
    copies = numbers(members, "copies")
    index = ShardIndex(vectors, copies, threshold, min_recall)
    member_ids, root_ids = index.members()
    n_links = index.count_links(vectors, copies, member_ids, root_ids)[1] - copies
    for _, query_batches in groups:
        for query_batch in query_batches:
            queries = _get_unit_vectors(query_batch)
            pairs = index.touched(queries)
            pair_counts, member_counts = index.count_links(
                queries, numbers(query_batch, "copies"), *pairs
            )
            n_links += member_counts
            query_edges = {
                "node": query_batch["node"].take(pairs[0]),
                "other": nodes.take(pairs[1]),
            }
            yield pa.record_batch(query_edges | {"n_links": pair_counts})
    member_edges = {
        "node": nodes.take(member_ids),
        "other": nodes.take(root_ids),
        "n_links": n_links[member_ids],
    }
    yield pa.record_batch(member_edges).filter(n_links[member_ids] > 0)
