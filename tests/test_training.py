"""Tests for the full-size training jobs, evaluated on loss and held-out accuracy."""

import numpy as np
import pytest
from pytest import approx
from pricepanel.operators.features import build_training_features
from pricepanel.plans import forecasts, valuation
from pricepanel.plans.features_sql import (
    BASELINE_FEATURES,
    ENCODED_QUOTES,
    TRAINING_FEATURES,
)
from pricepanel.plans.forecasts_sql import REFRESHED_ESTIMATES
from pricepanel.plans.inputs import quotations
from pricepanel.plans.valuation_sql import VALUATIONS
from pricepanel.schema import ESTIMATE_COLUMNS
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.slow

NO_CHANGE_MAE = "avg(abs(exp(lag1_log_mid) - exp(log_mid))) AS no_change_mae"


def test_baseline_prices_every_resolved_request(spark, small_dir):
    result_df = valuation.value_without_history(spark, small_dir)
    columns = ["request_id", "status", *ESTIMATE_COLUMNS]
    sql = f"SELECT {', '.join(columns)} FROM ({VALUATIONS}) WHERE status NOT LIKE '%not_found'"
    assert_matches_sql(result_df.select(*columns), sql, small_dir)
    pdf = result_df.toPandas()
    assert "no_history" in set(pdf.status)
    assert ((pdf.base_min > 0) & (pdf.base_min <= pdf.base_max)).all()
    assert pdf.base_mid.tolist() == approx(((pdf.base_min + pdf.base_max) / 2).tolist())
    log_est_mid = np.log(pdf.est_mid)
    assert (np.log(pdf.base_mid) - log_est_mid).abs().mean() < (
        pdf.te_zone - log_est_mid
    ).abs().mean()


def test_retraining_changes_only_estimate_columns(spark, small_dir):
    result_df = forecasts.refresh_with_retraining(spark, small_dir)
    sql = f"SELECT * EXCLUDE (est_min, est_mid, est_max) FROM ({REFRESHED_ESTIMATES})"
    assert_matches_sql(result_df.drop(*ESTIMATE_COLUMNS), sql, small_dir)
    pdf = result_df.toPandas()
    assert (pdf[list(ESTIMATE_COLUMNS)] % 1 == 0).all(axis=None)
    last_mid = (pdf.last_min + pdf.last_max) / 2
    within_tolerance = (pdf.est_mid / last_mid).between(0.85, 1.15)
    assert (within_tolerance & last_mid.between(pdf.est_min, pdf.est_max)).mean() >= 0.9
