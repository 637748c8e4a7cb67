"""Tests for distributed gradient boosting on synthetic data with known ground truth."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import expr
from pytest import approx
from pricepanel.ml.baseline import RangeModel, RangeRegressor
from pricepanel.ml.boosting import BoostingConfig
from pricepanel.ml.nodes import nodes_from_trees
from pricepanel.ml.quantile import QuantileRegressor
from pricepanel.operators import joins
from pricepanel.plans.features import next_period_features, training_features
from pricepanel.plans.inputs import quotations
from tests.builders import make_quote, make_quotes_df
from tests.comparison import assert_same_rows, collect_tuples

SETTINGS = BoostingConfig(rounds=24)


def generate_training_data(n_rows, seed):
    """Generate a target with a step in ``x``, an offset for null ``z``, and ``kind``-dependent noise."""
    rng = np.random.default_rng(seed)
    kind = rng.integers(6, size=n_rows)
    x = rng.integers(20, size=n_rows)
    z = rng.random(n_rows)
    is_missing = rng.random(n_rows) < 0.2
    mean = (x > 11) + 2.0 * is_missing + kind % 2
    std = 0.1 + 0.4 * (kind == 3)
    return pa.table(
        {
            "kind": pa.array(kind.astype(str), mask=kind == 5),
            "x": x,
            "z": pa.array(z, mask=is_missing),
            "y": mean + std * rng.standard_normal(n_rows),
            "true_mean": mean,
            "true_high": mean + 1.2816 * std,
        }
    )


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(generate_training_data(6000, seed=1))


def assert_same_fit(actual, expected):
    assert_same_rows(
        *(nodes_from_trees(fit.ensembles.models) for fit in (actual, expected))
    )
    assert actual.losses == {
        name: approx(curve) for name, curve in expected.losses.items()
    }


def fit_reference_tree(features, residuals, config):
    """Grow a regression tree leaf-wise and return its predictions and depth. Each split is
    chosen by exhaustive search over all leaves, features and thresholds."""

    def sum_squared_errors(mask):
        return residuals[mask].var() * mask.sum()

    def make_leaf(mask, depth):
        left_masks = [
            mask & (column <= value)
            for column in features
            for value in np.unique(column)
        ]
        candidate_splits = [
            (
                sum_squared_errors(mask)
                - sum_squared_errors(left_mask)
                - sum_squared_errors(mask & ~left_mask),
                left_mask,
            )
            for left_mask in left_masks
            if min(left_mask.sum(), mask.sum() - left_mask.sum())
            >= config.min_leaf_rows
            and depth != config.max_depth
        ]
        return (
            *max(candidate_splits, key=lambda split: split[0], default=(0, None)),
            mask,
            depth,
        )

    leaves = [make_leaf(np.ones(len(residuals), bool), 0)]
    while len(leaves) < config.max_leaves and leaves[-1][0] > 0:
        _, left_mask, mask, depth = leaves.pop()
        leaves += [
            make_leaf(left_mask, depth + 1),
            make_leaf(mask & ~left_mask, depth + 1),
        ]
        leaves.sort(key=lambda leaf: leaf[0])
    predictions = sum(mask * residuals[mask].mean() for _, _, mask, _ in leaves)
    return predictions, max(depth for *_, depth in leaves)


def test_pipeline_save_and_load_preserves_stages_and_params(spark, small_dir, tmp_path):
    regressor = QuantileRegressor(
        BoostingConfig(9, 0.5, max_depth=None, max_leaves=6), max_lag_gap=3
    )
    Pipeline(stages=[regressor]).save(str(tmp_path / "unfitted"))
    pipeline = Pipeline.load(str(tmp_path / "unfitted"))
    fitted_model = pipeline.fit(
        training_features(spark, small_dir), {regressor.rounds: 2}
    )
    fitted_model.save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    (stage,) = loaded_model.stages
    assert (stage.settings, stage.max_lag_gap) == (
        replace(regressor.settings, rounds=2),
        3,
    )
    features_df = next_period_features(spark, small_dir)
    assert_same_rows(
        collect_tuples(loaded_model.transform(features_df)),
        collect_tuples(fitted_model.transform(features_df)),
    )


def test_empty_training_set_predicts_no_change(spark, small_dir):
    model = Pipeline(stages=[QuantileRegressor()]).fit(
        training_features(spark, small_dir).limit(0)
    )
    predictions_df = model.transform(next_period_features(spark, small_dir))
    assert (
        predictions_df.agg(expr("max(abs(est_mid - exp(lag1_log_mid)))")).first()[0]
        == 0
    )


def test_baseline_ignores_target_columns_and_round_trips(spark, awkward_dir, tmp_path):
    quotes_df = quotations(spark, awkward_dir)
    model = RangeRegressor(BoostingConfig(rounds=3)).fit(
        quotes_df.filter("period < 20201")
    )
    model.save(str(tmp_path))
    loaded_model = RangeModel.load(str(tmp_path))

    def collect_estimates(range_model, df):
        return collect_tuples(
            range_model.transform(df).select("src_row", "est_min", "est_mid", "est_max")
        )

    expected = collect_estimates(model, quotes_df)
    assert all(0 < low <= mid <= high for _, low, mid, high in expected)
    assert_same_rows(
        collect_estimates(loaded_model, quotes_df.drop("sale_min", "sale_max")),
        expected,
    )


def test_baseline_predicts_for_unseen_zone(spark, monkeypatch):
    model = RangeRegressor(BoostingConfig(rounds=1)).fit(
        make_quotes_df(spark, make_quote(20201))
    )
    unseen_df = make_quotes_df(spark, make_quote(20261, zone_id="NEW")).drop(
        "src_row", "sale_min", "sale_max"
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert model.transform(unseen_df).select("zone_seen", "est_mid").first() == (
        False,
        approx(150),
    )
