"""Tests for source mixing with the cube method: targets, balance and inclusion probabilities."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from pricepanel.llm import queries
from pricepanel.llm.mixing import (
    COPIES_PER_CHUNK,
    LANDING_UNITS,
    run_unbiased_landing_phase,
    run_flight_phase,
    build_mix_plan,
    mix_sources,
    weights_by_name,
    cyclic_weights,
)
from pricepanel.runtime.session import create_local_df
from tests.llm.corpora import DOCUMENTS_SCHEMA


def make_corpus_df(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(i, "w " * size, "aa", source) for i, (source, size) in enumerate(pairs)]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def test_redistributes_excess_from_capped_sources(spark):
    # 1,500 words are split by weights 3, 1, 2, 3. "Z" is capped first; its excess then caps "é" and null.
    docs = make_corpus_df(spark, {"a": [400], "é": [200], None: [350], "Z": [50]})
    plan = build_mix_plan(docs, cyclic_weights([3, 1, 2]), budget=1.5).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"Z": 100, "a": 300, "é": 400, None: 700})


def test_oversized_budget_is_limited_by_source_caps(spark):
    docs = make_corpus_df(spark, {"a": [10, 20], None: [5], "unwanted": [100]})
    plan = build_mix_plan(docs, weights_by_name({"a": 1, None: 5}), budget=3).collect()
    assert {(row.source, row.copies) for row in plan} == {
        ("a", 2),
        (None, 2),
        ("unwanted", 0),
    }


def test_balances_word_and_document_counts_across_multiple_levels(spark):
    rng = random.Random(3)
    doc_counts = {"hot": 1500, "warm": 900, "cool": 700, "rare": 20}
    sizes = {
        name: [int(rng.lognormvariate(4, 1)) for _ in range(n)]
        for name, n in doc_counts.items()
    }
    docs = make_corpus_df(spark, sizes)
    plans = [
        sorted(build_mix_plan(df, cyclic_weights([1]), block_rows=96).collect())
        for df in (docs, docs.repartition(5))
    ]
    assert plans[0] == plans[1]
    by_source = defaultdict(list)
    for row in plans[0]:
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        rate = rows[0].target / sum(sizes[source])
        assert sum(row["size"] * row.copies for row in rows) == pytest.approx(
            rows[0].target, 0.002
        )
        assert sum(row.copies for row in rows) == pytest.approx(
            rate * len(rows), abs=1.001
        )
        assert {row.copies for row in rows} <= {np.floor(rate), np.ceil(rate)}


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.random(60)
    sizes = np.append(rng.integers(1, 900, 40), np.full(20, 7.0))
    trials = np.array([run_flight_phase(probs, sizes, rng) for _ in range(1500)])
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert trials.sum(axis=1) == pytest.approx(probs.sum())
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_unbiased_landing_preserves_probabilities_of_long_and_empty_documents():
    rng = np.random.default_rng(1)
    probs = rng.random(9)
    sizes = np.array([0, 0, 5, 5, 40, 90, 300, 700, 20_000.0])
    trials = np.array(
        [run_unbiased_landing_phase(probs, sizes, rng) for _ in range(2500)]
    )
    assert np.isin(trials, (0, 1)).all()
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.04)
    assert np.abs((trials - probs) @ sizes).max() < sizes.max()


def test_unbiased_mix_is_within_one_document_of_target(spark):
    docs = make_corpus_df(spark, {"a": range(1, 201)})
    settings = {"budget": 0.4, "block_rows": 96, "keep_chances": True}
    plan = build_mix_plan(docs, cyclic_weights([1]), **settings).collect()
    assert abs(sum(row["size"] * row.copies for row in plan) - plan[0].target) < 200


def test_heavily_duplicated_rows_are_spread_across_partitions(spark):
    n_duplicates = 10 * COPIES_PER_CHUNK + 7
    rows = [(None, "page not found", "aa", "web")] * n_duplicates + [
        (1, "a page", "aa", "web")
    ]
    mixed_df = mix_sources(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), cyclic_weights([1]), budget=2
    )
    output_rows = mixed_df.select(
        "doc_id", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.doc_id for row in output_rows) == {None: 2 * n_duplicates, 1: 2}
    assert max(Counter(row.task for row in output_rows).values()) < 0.4 * len(
        output_rows
    )


def reference_targets(sizes):
    """Allocate 150% of the words by weight, redistributing any excess over twice a source's size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = Counter()
    excess = 1.5 * sum(sizes.values())
    while excess > 1e-6:
        for name, weight in weights.items():
            targets[name] += excess * weight / sum(weights.values())
        excess = 0
        for name in [name for name in weights if targets[name] > 2 * sizes[name]]:
            excess, targets[name] = (
                excess + targets[name] - 2 * sizes[name],
                2 * sizes[name],
            )
            del weights[name]
    return targets


def test_source_mix_query_matches_reference_targets(spark, medium_dir):
    docs = sorted(queries.read(spark, medium_dir, "documents").collect())
    word_counts = [len(row.text.encode().split()) for row in docs]
    sizes = Counter()
    sampled_words = Counter()
    for doc, size in zip(docs, word_counts):
        sizes[doc.source] += size
    targets = reference_targets(sizes)
    rows = sorted(queries.source_mix(spark, medium_dir).collect())
    for doc, size, row in zip(docs, word_counts, rows, strict=True):
        assert row[:4] == (
            doc.doc_id,
            size,
            sizes[doc.source],
            pytest.approx(targets[doc.source]),
        )
        assert row.taken in (0, size, 2 * size)
        sampled_words[doc.source] += row.taken
    assert dict(sampled_words) == pytest.approx(dict(targets), rel=0.01)
