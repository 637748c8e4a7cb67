"""Tests for scoring with stored trees, compared with a reference root-to-leaf traversal."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from pricepanel.ml import nodes
from pricepanel.ml.quantile import NUMERIC_FEATURES, TARGETS, QuantileModel
from pricepanel.plans import evaluation
from pricepanel.plans.inputs import load_production_model
from pricepanel.schema import CATEGORIES, MODEL_NODES
from pricepanel.sources.tables import read_table
from tests.builders import make_constant_model_nodes, make_df, make_leaf_node
from tests.comparison import assert_same_rows, collect_tuples

FEATURES_SCHEMA = ", ".join(
    [*(f"{c} string" for c in CATEGORIES), *(f"{n} double" for n in NUMERIC_FEATURES)]
)


def reference_predictions(nodes_by_id, row):
    """Compute each model's prediction by traversing its trees node by node."""
    predictions = Counter()
    for node in [node for node in nodes_by_id.values() if node.is_root]:
        while not node.is_leaf:
            value = row[node.feature]
            go_left = node.missing_left
            if value is not None and node.feature in NUMERIC_FEATURES:
                go_left = value <= node.threshold
            elif value in node.left_values + node.right_values:
                go_left = value in node.left_values
            node = nodes_by_id[node.left_id if go_left else node.right_id]
        predictions[node.model_name] += node.leaf_value
    return predictions


def make_stump(feature, threshold, left_value, right_value):
    """Build the nodes of a second, single-split tree for the median model."""
    split = dict(
        is_leaf=False, feature=feature, threshold=threshold, left_id=11, right_id=12
    )
    children = [
        make_leaf_node(11, "q50_mid", left_value, 1, False),
        make_leaf_node(12, "q50_mid", right_value, 1, False),
    ]
    return [{**make_leaf_node(10, "q50_mid", 0.0, 1), **split}, *children]


def test_predictions_match_reference_at_thresholds_and_after_reload(
    spark, small_dir, tmp_path
):
    model_nodes = nodes.collect_nodes(read_table(spark, small_dir, "model_nodes"))
    candidates = {feature: [] for feature in (*CATEGORIES, *NUMERIC_FEATURES)}
    for node in model_nodes:
        if node.feature in CATEGORIES:
            candidates[node.feature] += [*node.left_values[:2], "unlisted", None]
        elif node.feature in NUMERIC_FEATURES:
            candidates[node.feature] += [
                node.threshold,
                np.nextafter(node.threshold, 99),
                None,
            ]
    rng = random.Random(3)
    samples = [
        {feature: rng.choice(options) for feature, options in candidates.items()}
        for _ in range(200)
    ]
    features_df = make_df(spark, samples, FEATURES_SCHEMA)

    model = load_production_model(spark, small_dir)
    model.save(str(tmp_path))
    loaded_model = QuantileModel.load(str(tmp_path))
    scored_rows = model.ensembles.predict(features_df).collect()
    assert scored_rows == loaded_model.ensembles.predict(features_df).collect()
    assert (loaded_model.targets, loaded_model.max_lag_gap) == (TARGETS, 4)
    nodes_by_id = {node.node_id: node for node in model_nodes}
    for row in scored_rows:
        assert {t.name: row[t.name] for t in TARGETS} == approx(
            reference_predictions(nodes_by_id, row), abs=1e-12
        )


def test_rejects_invalid_node_tables(spark):
    nodes_df = make_constant_model_nodes(spark)
    with pytest.raises(ValueError, match="lacks"):
        QuantileModel.from_nodes(nodes_df.filter("node_id > 1"))
    with pytest.raises(ValueError, match="unknown feature"):
        QuantileModel.from_nodes(
            nodes_df.union(make_df(spark, make_stump("x", 0, 0, 0), MODEL_NODES))
        )
    with pytest.raises(ValueError, match="more than 2 nodes"):
        QuantileModel.from_nodes(nodes_df, max_nodes=2)


def test_importance_base_loss_equals_final_validation_loss(spark, small_dir):
    final_losses = (
        evaluation.staged_validation_loss(spark, small_dir)
        .filter("tree_no = 300")
        .collect()
    )
    importances = evaluation.feature_importance(spark, small_dir).collect()
    assert sorted(row.position for row in importances) == sorted([*range(1, 11)] * 3)
    expected = {row.model_name: (row.n, approx(row.val_loss)) for row in final_losses}
    assert {row.model_name: (row.n, row.base_loss) for row in importances} == expected


def test_importance_is_independent_of_batch_size_and_partition_count(
    spark, configure, small_dir
):
    expected = collect_tuples(evaluation.feature_importance(spark, small_dir))
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(
        collect_tuples(evaluation.feature_importance(spark, small_dir)), expected
    )
