"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

Rows are hash-partitioned into shards and queries into blocks. Each task searches one shard's
inverted index for one block. Only each shard's top ``k`` per query are shuffled for the merge.
"""

import math
from bisect import bisect_right
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    struct,
    transform,
    when,
)

from pricepanel.llm.arrays import run_bounds
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    group_batches_by,
    settle,
    whole,
)

# A search scores k rows first to get an initial threshold, then grows its range by this factor.
_GROWTH_FACTOR = 16
_MIN_QUERIES_PER_TASK = 100


def quantise_vector(vector: Column, scale: float) -> Column:
    """Convert a dense vector to term weights, mapping each position to ``floor(scale * x)``.

    A component that is null, non-finite or overflows a long gets a null weight.
    """

    def to_map_entry(x: Column, position: Column) -> Column:
        scaled = x.cast("double") * scale
        return struct(
            position.cast("long"), when(F.abs(scaled) < 2.0**63, floor(scaled))
        )

    return map_from_entries(transform(vector, to_map_entry))


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    shard_postings: int = 2_000_000,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs have an ``id`` and ``weights``, a map from integer terms to signed integers;
    a missing term has weight 0. Ties are broken by the smaller id. With ``skip_own``, the row with
    the query's own id is excluded from its results.

    A row is dropped if its id, its map or any weight is null, or if its squared norm is at least
    2**63, where scores would overflow. Rows are deduplicated by id, keeping the first when sorted by
    terms and weights. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = settle(
        _filter_valid_vectors(corpus, is_query=False).union(
            _filter_valid_vectors(queries, is_query=True)
        )
    )
    sizes = (
        vectors.groupBy("is_query")
        .agg(count("*"), F.sum(F.size("terms") + 1))
        .collect()
    )
    sizes = {is_query: size for is_query, *size in sizes}
    (_, n_postings), (n_queries, n_query_terms) = (
        sizes.get(is_query, (1, 1)) for is_query in (False, True)
    )
    n_shards = math.ceil(n_postings / shard_postings)
    blocks_to_fill_cores = math.ceil(
        corpus.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_blocks = max(
        math.ceil(n_query_terms / shard_postings),
        min(blocks_to_fill_cores, n_queries // _MIN_QUERIES_PER_TASK),
    )
    partition_ids_expr = f"""if(is_query,
        transform(sequence(0L, {n_shards - 1}L), s -> s * {n_blocks} + pmod(xxhash64(id), {n_blocks})),
        transform(sequence(0L, {n_blocks - 1}L), b -> pmod(xxhash64(id), {n_shards}) * {n_blocks} + b))"""
    candidates = map_shards(
        vectors.withColumn("shard", explode(expr(partition_ids_expr))),
        partial(_search_shard, k, skip_own),
        "query_id long, id long, score long",
        shards=n_shards * n_blocks,
        order=["is_query", "id", "terms", "weights"],
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


class Postings:
    """A term's posting list of rows and weights. Frequent terms are stored as a dense array."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.lowest = min(int(weights.min()), 0)
        self.highest = max(int(weights.max()), 0)
        self._rows, self._weights = rows, weights
        if 4 * len(rows) >= n_rows:
            self._rows = None
            self._weights = np.zeros(n_rows, np.int64)
            self._weights[rows] = weights

    def traverse(self, scores: np.ndarray, start: int, query_weight: int) -> None:
        """Add the term's contribution in place to ``scores``, which begins at row ``start``."""
        if self._rows is None:
            scores += query_weight * self._weights[start : start + len(scores)]
        else:
            in_range = slice(*self._rows.searchsorted((start, start + len(scores))))
            scores[self._rows[in_range] - start] += (
                query_weight * self._weights[in_range]
            )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of the given rows, or 0 where it is absent."""
        if self._rows is None:
            return self._weights.take(rows)
        positions = np.minimum(self._rows.searchsorted(rows), len(self._rows) - 1)
        return self._weights[positions] * (self._rows[positions] == rows)


class InvertedIndex:
    """An inverted index built from rows in CSR layout (``offsets``, ``terms``, ``weights``)."""

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self._size = len(offsets) - 1
        rows = np.repeat(np.arange(self._size), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        self._postings = {}
        for start, stop in pairwise(run_bounds(terms[order])):
            indices = order[start:stop]
            self._postings[int(terms[indices[0]])] = Postings(
                rows[indices], weights[indices], self._size
            )

    def search(
        self, terms: list[int], query_weights: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their scores, best first, breaking ties by row order.

        The lowest-impact terms, whose combined upper bounds cannot beat the current k-th best
        score, are non-essential: they are looked up only for rows that can still beat it.
        """
        query = [
            (max(weight * postings.lowest, weight * postings.highest), weight, postings)
            for term, weight in zip(terms, query_weights)
            if weight and (postings := self._postings.get(term))
        ]
        query.sort(key=lambda term: term[0])
        upper_bounds = list(accumulate(bound for bound, _, _ in query))
        best_rows = best_scores = np.empty(0, np.int64)
        start, stop = 0, k
        while start < self._size:
            threshold = int(best_scores[-1]) if start else -(2**63)
            n_non_essential = bisect_right(upper_bounds, threshold)
            rows = np.arange(start, min(stop, self._size))
            scores = np.zeros(len(rows), np.int64)
            for _, weight, postings in query[n_non_essential:]:
                postings.traverse(scores, start, weight)
            for term_idx in reversed(range(n_non_essential)):
                competitive = (scores > threshold - upper_bounds[term_idx]).nonzero()[0]
                rows = rows.take(competitive)
                scores = scores.take(competitive)
                if not len(rows):
                    break
                _, weight, postings = query[term_idx]
                scores += weight * postings.probe(rows)
            above_threshold = scores > threshold
            best_rows, best_scores = _select_top_k(
                np.append(best_rows, rows[above_threshold]),
                np.append(best_scores, scores[above_threshold]),
                k,
            )
            start, stop = stop, stop * _GROWTH_FACTOR
        return best_rows, best_scores


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _filter_valid_vectors(df: DataFrame, *, is_query: bool) -> DataFrame:
    vectors = df.select(
        lit(is_query).alias("is_query"),
        col("id").cast("long"),
        map_keys("weights").cast("array<long>").alias("terms"),
        map_values("weights").cast("array<long>").alias("weights"),
    )
    squared_norm = expr("aggregate(weights, 0D, (total, w) -> total + double(w) * w)")
    return vectors.filter(col("id").isNotNull() & (squared_norm < 2.0**63))


def _unpack_vectors(
    batches: Batches,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, offsets, terms and weights of sorted rows, keeping the first row per id."""
    rows = whole(batches)
    rows = rows.take(run_bounds(numbers(rows, "id"))[:-1])
    terms, weights = (rows[name].flatten().to_numpy() for name in ("terms", "weights"))
    return numbers(rows, "id"), rows["terms"].offsets.to_numpy(), terms, weights


def _search_shard(k: int, skip_own: bool, batches: Batches) -> Batches:
    groups = group_batches_by(batches, "is_query")
    (only_queries,), corpus_batches = next(groups)
    if only_queries:
        return
    ids, *csr_arrays = _unpack_vectors(corpus_batches)
    index = InvertedIndex(*csr_arrays)
    for _, query_batches in groups:
        query_ids, offsets, terms, query_weights = _unpack_vectors(query_batches)
        results = []
        for query_id, (start, stop) in zip(query_ids, pairwise(offsets)):
            query = terms[start:stop].tolist(), query_weights[start:stop].tolist()
            rows, scores = index.search(*query, k + skip_own)
            hits = np.stack([np.full(len(rows), query_id), ids[rows], scores])
            results.append(hits[:, hits[1] != query_id][:, :k] if skip_own else hits)
        yield pa.record_batch(list(np.hstack(results)), ["query_id", "id", "score"])
