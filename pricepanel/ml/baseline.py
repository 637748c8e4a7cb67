"""Baseline model that predicts a price range from location, type, condition and date.

It is far less accurate than the quantile models, but works without any quotation history.
"""

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from pricepanel.functions.prices import midpoint, order_interval
from pricepanel.ml.boosting import (
    FitResult,
    Objective,
    BoostingConfig,
    fit_boosted_trees,
)
from pricepanel.ml.ensembles import Ensembles
from pricepanel.ml.losses import SquaredLoss
from pricepanel.ml.stages import BoostedEstimator, BoostedModel, declare_param
from pricepanel.operators.encoding import (
    TargetEncoding,
    apply_target_encoding,
    fit_target_encoding,
)
from pricepanel.operators.quotes import fill_categories, filter_valid_quotes
from pricepanel.runtime.files import escape_glob_path
from pricepanel.runtime.workspace import materialize
from pricepanel.schema import CATEGORIES

# Maps each model name to the price bound whose log it predicts.
BOUND_TARGETS = {"fitted_log_min": "sale_min", "fitted_log_max": "sale_max"}

# Features used in addition to the four categorical columns.
TIME_FEATURES = ("year", "semester")
NUMERIC_FEATURES = ("te_town", "te_zone", *TIME_FEATURES)

SETTINGS = BoostingConfig(rounds=400)


class RangeModel(BoostedModel):
    """Lower- and upper-bound price models with their target encodings.

    ``transform`` accepts any rows with a location, type, condition, year and semester. It adds
    the target-encoded columns, ``est_min``, ``est_max`` and their mean ``est_mid``.
    """

    outputPrefix = declare_param(
        "outputPrefix", "how the prices are named", TypeConverters.toString
    )

    def __init__(
        self,
        ensembles: Ensembles,
        encoding: TargetEncoding,
        training: FitResult | None = None,
    ):
        super().__init__()
        self._setDefault(outputPrefix="est")
        self.ensembles = ensembles
        self.encoding = encoding
        self.training = training

    @classmethod
    def _load_data(cls, spark: SparkSession, folder: str) -> "RangeModel":
        encodings_df = spark.read.parquet(escape_glob_path(f"{folder}/encodings"))
        return cls(Ensembles.load(spark, folder), TargetEncoding.of(encodings_df))

    def _save_data(self, spark: SparkSession, folder: str) -> None:
        """Write both models and both target encodings, including their default value."""
        self.ensembles.save(spark, folder)
        self.encoding.table.write.parquet(f"{folder}/encodings")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = apply_target_encoding(fill_categories(dataset), self.encoding)
        prefix = self.getOrDefault(self.outputPrefix)
        bounds = dict(
            zip(
                [f"{prefix}_min", f"{prefix}_max"],
                order_interval(*map(exp, BOUND_TARGETS)),
            )
        )
        scored_df = self.ensembles.predict(features_df).withColumns(bounds)
        return scored_df.withColumn(f"{prefix}_mid", midpoint(*bounds)).drop(
            *BOUND_TARGETS
        )


class RangeRegressor(BoostedEstimator):
    """Fits the target encodings and then the trees of a :class:`RangeModel` on valid quotations."""

    def __init__(
        self, settings: BoostingConfig = SETTINGS, progress_dir: str | None = None
    ):
        super().__init__(settings, progress_dir)

    def _fit(self, dataset: DataFrame) -> RangeModel:
        train_df = fill_categories(filter_valid_quotes(dataset))
        encoding = TargetEncoding.of(materialize(fit_target_encoding(train_df)))
        objectives = [
            Objective(name, f"ln({BOUND_TARGETS[name]})", SquaredLoss())
            for name in BOUND_TARGETS
        ]
        features_df = apply_target_encoding(train_df, encoding)
        options = self.settings, self.progress_dir
        result = fit_boosted_trees(
            features_df,
            CATEGORIES,
            NUMERIC_FEATURES,
            objectives,
            *options,
            times=TIME_FEATURES,
        )
        return self._copyValues(RangeModel(result.ensembles, encoding, training=result))
