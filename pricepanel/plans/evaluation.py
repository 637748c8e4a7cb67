"""Evaluation and diagnostic queries for the stored quantile models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricepanel.ml import diagnostics
from pricepanel.ml.quantile import QuantileModel
from pricepanel.operators import metrics
from pricepanel.operators.calendar import HOLDOUT_SPLITS
from pricepanel.operators.features import build_training_features
from pricepanel.plans.features import next_period_features
from pricepanel.plans.inputs import quotations, load_production_model
from pricepanel.runtime.session import run_concurrently
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.schema import ESTIMATE_COLUMNS, OBSERVATION_COLUMNS


def predict_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each val and test observation one step ahead from its actual lagged values."""
    return _predict_splits(spark, data_dir, HOLDOUT_SPLITS)


def point_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for the point estimates and a no-change baseline."""
    return metrics.point_metrics(predict_quantiles(spark, data_dir))


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction interval's width and coverage of the true midpoint per period."""
    return metrics.interval_metrics(predict_quantiles(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test errors by province, band, property type and condition."""
    return metrics.error_by_segment(_predict_splits(spark, data_dir, ["test"]))


def largest_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holdout errors per province, which likely indicate bad data."""
    return metrics.largest_misses(predict_quantiles(spark, data_dir))


def calibrate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate an interval per band to cover 80% of val midpoints and evaluate it on test."""
    return metrics.calibrate_interval(predict_quantiles(spark, data_dir))


def staged_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation loss after each tree, to help choose the tree count."""
    losses = diagnostics.staged_loss(
        *_load_model_and_features(spark, data_dir, ["val"])
    )
    return losses.withColumnRenamed("loss", "val_loss")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by permutation importance on the validation split."""
    return diagnostics.permutation_importance(
        *_load_model_and_features(spark, data_dir, ["val"])
    )


def model_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the models as a bundle, reload it, and summarise the reloaded models' forecasts."""
    bundle_dir = out_dir or new_scratch_path(spark, "bundle")

    def save_and_reload() -> QuantileModel:
        load_production_model(spark, data_dir).save(bundle_dir)
        return QuantileModel.load(bundle_dir)

    model, features = run_concurrently(
        spark, save_and_reload, lambda: next_period_features(spark, data_dir)
    )
    return diagnostics.describe_models(model, features)


def _load_model_and_features(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> tuple[QuantileModel, DataFrame]:
    return run_concurrently(
        spark,
        lambda: load_production_model(spark, data_dir),
        lambda: build_training_features(
            quotations(spark, data_dir), splits, by_zone=True
        ),
    )


def _predict_splits(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> DataFrame:
    model, features = _load_model_and_features(spark, data_dir, splits)
    predictions = metrics.with_truth(model.transform(features))
    return predictions.select(
        *OBSERVATION_COLUMNS, "split", *ESTIMATE_COLUMNS, "true_mid", "last_mid"
    )
