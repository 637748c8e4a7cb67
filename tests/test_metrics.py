"""Tests for hand-computed accuracy metrics and the error bounds of approximate profiles."""

import numpy as np
import pytest
from pytest import approx

from pricepanel.ml.quantile import TARGETS
from pricepanel.operators.profiles import CATEGORICAL_COLUMNS, PRICE_QUANTILES
from pricepanel.plans import features, quotations
from pricepanel.plans.features_sql import TRAINING_FEATURES
from pricepanel.plans.quotations_sql import FILLED_QUOTES, TEMPORAL_SPLIT
from tests.comparison import run_sql

PREDICTIONS_SCHEMA = "true_mid double, est_min double, est_mid double, est_max double"


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, sample, q, error):
    sample, n = np.array(sample), len(sample)
    assert sample.min() - 1e-9 <= value <= sample.max() + 1e-9
    assert (sample < value - 1e-9).sum() <= (q + error) * n + 1
    assert (sample <= value + 1e-9).sum() >= (q - error) * n - 1


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"SELECT period, type_code, list(sale_min + sale_max) FROM ({FILLED_QUOTES}) GROUP BY ALL"
    groups = {
        tuple(key): np.array(sums) / 2 for *key, sums in run_sql(sql, data_dir)[1]
    }
    actual = quotations.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(mids) for key, mids in groups.items()
    }
    for row in actual:
        assert row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, q in PRICE_QUANTILES.items():
            assert_is_quantile(row[name], groups[row[:2]], q, error=0.002)


def test_change_quantiles_are_within_rank_error(spark, data_dir):
    actual = features.approx_change_quantiles(spark, data_dir).collect()
    for target in TARGETS:
        sql = f"""
            SELECT province, list({target.change}) FROM ({TRAINING_FEATURES})
            WHERE split = 'train' GROUP BY ROLLUP (province) HAVING count(*) > 0"""
        groups = dict(run_sql(sql, data_dir)[1])
        target_rows = [row for row in actual if row.model_name == target.name]
        assert {row.province: row.n for row in target_rows} == {
            p: len(c) for p, c in groups.items()
        }
        for row in target_rows:
            assert_is_quantile(
                row.log_change, groups[row.province], target.quantile, error=0.001
            )


def test_cardinalities_are_close_to_exact_counts(spark, data_dir):
    sql = f"""
        SELECT feature, coalesce(split, 'all'), count(x), count(DISTINCT x)
        FROM (FROM ({FILLED_QUOTES}) JOIN ({TEMPORAL_SPLIT}) USING (period))
        UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(CATEGORICAL_COLUMNS)}))
        GROUP BY feature, ROLLUP (split)"""
    expected = {
        (feature, split): (n_values, approx(n_distinct, rel=0.05, abs=2))
        for feature, split, n_values, n_distinct in run_sql(sql, data_dir)[1]
    }
    actual = quotations.category_cardinality(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
