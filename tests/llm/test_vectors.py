"""Tests for top-k search and embedding deduplication against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pricepanel.llm import queries, queries_sql
from pricepanel.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    ShardIndex,
    embedding_components,
)
from pricepanel.llm.top_k import InvertedIndex, Postings, quantise_vector, top_k
from pricepanel.runtime.session import create_local_df
from tests.comparison import assert_matches_sql
from tests.llm.test_simhash import reference_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_inverted_index(matrix):
    rows, terms = matrix.nonzero()
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return InvertedIndex(offsets, terms, matrix[rows, terms])


@pytest.mark.parametrize(
    ("density", "low", "high"), [(1, -20, 20), (0.1, 1, 50), (0.2, -2, 3), (1, -9, 0)]
)
def test_max_score_search_matches_brute_force(density, low, high):
    rng = np.random.default_rng(0)
    matrix = rng.integers(low, high, (40_000, 12)) * (
        rng.random((40_000, 12)) < density
    )
    index = build_inverted_index(matrix)
    for query in [*matrix[:15], *np.abs(matrix[:5]), np.zeros(12, int)]:
        expected_rows = np.argsort(-(matrix @ query), kind="stable")[:10]
        rows, scores = index.search(list(range(12)), query.tolist(), 10)
        assert (rows.tolist(), scores.tolist()) == (
            expected_rows.tolist(),
            (matrix @ query)[expected_rows].tolist(),
        )


@pytest.mark.parametrize("n_rows", [200, 30_000])
def test_non_essential_term_is_probed_without_full_traversal(monkeypatch, n_rows):
    rng = np.random.default_rng(1)
    index = build_inverted_index(
        np.stack([rng.integers(1, 1000, n_rows), np.ones(n_rows, int)], axis=1)
    )
    traversed_counts = []
    original_traverse = Postings.traverse

    def traverse_spy(postings, scores, *args):
        traversed_counts.append(len(scores))
        original_traverse(postings, scores, *args)

    monkeypatch.setattr(Postings, "traverse", traverse_spy)
    index.search([0, 1], [1, 1], 5)
    assert sum(traversed_counts) < 1.1 * n_rows


def test_sharded_top_k_matches_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(150, 2)).round(1)
    invalid_vectors = [*INVALID_VECTORS, [1e30, 0.0]]
    rows = [
        (i, vector, None)
        for i, vector in enumerate([*vectors.tolist(), *invalid_vectors])
    ]
    df = create_local_df(
        spark, [*rows, rows[0], rows[1], (None, [9.0, 9.0], 0)], EMBEDDINGS_SCHEMA
    ).select(
        col("vec_id").alias("id"),
        quantise_vector(col("embedding"), 2).alias("weights"),
        lit(0).alias("score"),
    )
    result_df = top_k(df, df.where("id % 2 = 0"), 7, shard_postings=100)
    weights = np.floor(2 * vectors).astype(int)
    expected = []
    for query_id in range(0, 150, 2):
        scores = weights @ weights[query_id]
        ranked = sorted((-score, i) for i, score in enumerate(scores) if i != query_id)
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:7], 1)
        ]
    assert sorted(result_df.collect()) == expected
    assert top_k(df.where("id < 3"), df.where("id = 0"), 7).count() == 2
    assert top_k(df.where("false"), df, 7).count() == 0
    assert top_k(df, df.where("false"), 7).count() == 0


def test_top_k_handles_sparse_vectors_with_large_weights(spark):
    rows = [
        (1, {7: 2**31, 9: 1}),
        (2, {7: -(2**30)}),
        (3, {9: 5, 8: 1}),
        (4, {}),
        (5, {7: None}),
    ]
    df = spark.createDataFrame(rows, "id long, weights map<long, long>")
    result_df = top_k(df, df.where("id = 1"), 9, skip_own=False).orderBy("rank")
    assert result_df.select("id", "score").collect() == [
        (1, 2**62 + 1),
        (3, 5),
        (4, 0),
        (2, -(2**61)),
    ]


def test_nearest_vectors_match_sql(spark, small_dir):
    embeddings_cte = f"embeddings AS (FROM '{small_dir}/embeddings.parquet')"
    sql = f"WITH {embeddings_cte} FROM ({queries_sql.NEAREST_VECTORS_SQL})"
    assert_matches_sql(queries.nearest_vectors(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("shard_rows", [300, 50_000])
def test_embedding_components_approximate_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(1500, 32)))
    near_threshold = base_vectors[:500] + rng.normal(size=(500, 32)) * 0.065
    dense_cluster = base_vectors[0] + rng.normal(size=(400, 32)) * 0.045
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            np.repeat(dense_cluster[:2], 100, axis=0),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_pdf = (
        embedding_components(df, shard_rows=shard_rows).orderBy("vec_id").toPandas()
    )
    degrees = adjacency.sum(axis=1) - 1
    components = np.array(reference_connected_components(adjacency))
    assert (result_pdf.n_links <= degrees).all()
    assert (components[result_pdf.component_id] == components).all()
    assert (result_pdf.n_links == degrees)[degrees > 0].mean() > 0.98
    assert (result_pdf.component_id == components)[degrees > 0].mean() > 0.98
    assert (result_pdf.kept == (result_pdf.vec_id == result_pdf.component_id)).all()


def test_beam_width_increases_to_meet_target_recall():
    rng = np.random.default_rng(4)
    vectors = l2_normalize(rng.normal(size=(4000, 128)))
    index = ShardIndex(vectors, np.ones(4000, int), 0.55, 0.98)
    assert INITIAL_BEAM_WIDTH < index.beam <= 256
    query_vectors = l2_normalize(
        vectors[:1000] + 1.2 * l2_normalize(rng.normal(size=(1000, 128)))
    )
    assert len(index.touched(query_vectors)[0]) > 0.97 * np.count_nonzero(
        query_vectors @ vectors.T >= 0.55
    )


def test_search_finds_neighbours_outside_dense_cluster():
    rng = np.random.default_rng(5)
    centroids = l2_normalize(np.array([[1, 0, 0], [1, 0.3, 0], [1, -0.6, 0]]))
    vectors = l2_normalize(
        centroids.repeat(100, axis=0) + rng.normal(size=(300, 3)) * 0.001
    )
    index = ShardIndex(rng.permutation(vectors), np.ones(300, int), 0.93, recall=0)
    assert sorted(np.unique_counts(index.members()[1]).counts) == [100, 200]
    assert len(index.touched(l2_normalize(np.array([[1, -0.2, 0]])))[1]) == 2


def test_invalid_and_unmatched_vectors_form_singleton_components(spark):
    isolated_vectors = [*INVALID_VECTORS, [0.0, 0.0], []] * 2 + [[1.0], [1.0, 1.0, 0.0]]
    rows = [(i, vector, 0) for i, vector in enumerate(isolated_vectors, 10)]
    rows += [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1.0, 1.0], 1),
    ]
    rows += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"node": lit(0), "kept": lit(0)}
    )
    singletons = [
        (i, 0, i, True) for i in [3, 4, 5, *range(10, 10 + len(isolated_vectors))]
    ]
    actual = sorted(embedding_components(df).collect())
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), *singletons]
    assert embedding_components(df.where("false")).count() == 0


def test_tie_break_between_vectors_with_duplicate_id(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 0),
        (2, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
    ]
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert [row.component_id for row in sorted(embedding_components(df).collect())] == [
        1,
        1,
        3,
    ]
    quantised_df = df.select("vec_id", quantise_vector(col("embedding"), 1)).toDF(
        "id", "weights"
    )
    assert top_k(quantised_df, quantised_df.where("id = 1"), 1).collect() == [
        (1, 1, 3, 1)
    ]


def test_dedup_query_finds_near_duplicates_in_sample_vectors(
    spark, small_dir, tmp_path
):
    rows = sorted(queries.read(spark, small_dir, "embeddings").collect())
    vectors = l2_normalize(np.array([row.embedding for row in rows]))
    labels = [row.label for row in rows]
    noise = l2_normalize(np.random.default_rng(6).normal(size=vectors.shape))
    vectors = np.vstack([vectors, vectors + 0.39 * noise])
    labels = np.array(labels * 2)
    df = create_local_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels), EMBEDDINGS_SCHEMA
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_pdf = (
        queries.near_duplicate_vectors(spark, str(tmp_path))
        .orderBy("vec_id")
        .toPandas()
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    degrees = adjacency.sum(axis=1) - 1
    assert (
        result_pdf.n_links <= degrees
    ).all() and result_pdf.n_links.sum() >= 0.98 * degrees.sum() > 0
