"""Production forecast: three quantile models of the log price change since the last quotation.

Prices move slowly, so the models predict the change rather than the level; binned features could
not resolve the level in the high-price tail. The prediction interval runs from a low quantile of
the lower bound to a high quantile of the upper bound, and covers far more than 80% of midpoints.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricepanel.functions.prices import order_interval, price_from_log_change
from pricepanel.ml.boosting import (
    FitResult,
    Objective,
    BoostingConfig,
    fit_constant_predictions,
    fit_boosted_trees,
)
from pricepanel.ml.ensembles import Ensembles
from pricepanel.ml.losses import PinballLoss
from pricepanel.ml.stages import BoostedEstimator, BoostedModel, declare_param
from pricepanel.runtime.files import HadoopFileSystem
from pricepanel.schema import CATEGORIES, MAX_LAG_GAP


class QuantileTarget(NamedTuple):
    """A model target: the ``quantile`` of the ``level`` column minus the ``anchor`` column."""

    name: str
    quantile: float
    level: str
    anchor: str

    @property
    def change(self) -> str:
        """The target as a SQL expression."""
        return f"{self.level} - {self.anchor}"


# Targets for the lower bound, the point estimate and the upper bound.
TARGETS = (
    QuantileTarget("q10_min", 0.1, "log_min", "lag1_log_min"),
    QuantileTarget("q50_mid", 0.5, "log_mid", "lag1_log_mid"),
    QuantileTarget("q90_max", 0.9, "log_max", "lag1_log_max"),
)

# Features used in addition to the four categorical columns.
NUMERIC_FEATURES = (
    "semester",
    "lag1_log_mid",
    "lag1_log_width",
    "delta1",
    "lag_gap",
    "delta_prov",
)

SETTINGS = BoostingConfig(rounds=300)


class _HasMaxLagGap(Params):
    maxLagGap = declare_param(
        "maxLagGap", "periods for which a quotation supports an estimate"
    )

    @property
    def max_lag_gap(self) -> int:
        """The value of ``maxLagGap``."""
        return self.getOrDefault(self.maxLagGap)


class QuantileModel(BoostedModel, _HasMaxLagGap):
    """The model bundle used for forecasting and valuation.

    ``transform`` accepts rows with the feature and anchor columns, and adds each model's predicted
    change and the prices ``est_min``, ``est_mid`` and ``est_max``.
    """

    def __init__(
        self,
        ensembles: Ensembles,
        max_lag_gap: int = MAX_LAG_GAP,
        targets: Sequence[QuantileTarget] = TARGETS,
        training: FitResult | None = None,
    ):
        super().__init__()
        missing_models = [
            target.name for target in targets if target.name not in ensembles.models
        ]
        if missing_models:
            raise ValueError(f"the bundle lacks the models {missing_models}")
        self.ensembles = ensembles
        self.set(self.maxLagGap, max_lag_gap)
        self.targets = tuple(targets)
        self.training = training

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, max_lag_gap: int = MAX_LAG_GAP, **limits: int
    ) -> "QuantileModel":
        """Build the three models from a node table, subject to the :class:`Ensembles` size limits."""
        return cls(
            Ensembles.from_nodes(nodes_df, CATEGORIES, NUMERIC_FEATURES, **limits),
            max_lag_gap,
        )

    @classmethod
    def _load_data(cls, spark: SparkSession, folder: str) -> "QuantileModel":
        bundle = HadoopFileSystem(spark, folder).read_json(f"{folder}/bundle.json")
        targets = [QuantileTarget(**target) for target in bundle["targets"]]
        return cls(Ensembles.load(spark, folder), bundle["max_lag_gap"], targets)

    def _save_data(self, spark: SparkSession, folder: str) -> None:
        """Write the trees, feature list, vocabularies, maximum lag gap and targets as one bundle."""
        bundle = {
            "max_lag_gap": self.max_lag_gap,
            "targets": [t._asdict() for t in self.targets],
        }
        self.ensembles.save(spark, folder)
        HadoopFileSystem(spark, folder).write_json(f"{folder}/bundle.json", bundle)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return changes_to_prices(self.ensembles.predict(dataset), self.targets)


class QuantileRegressor(BoostedEstimator, _HasMaxLagGap):
    """Fits a :class:`QuantileModel` on training features. See :func:`fit_boosted_trees` for options."""

    def __init__(
        self,
        settings: BoostingConfig = SETTINGS,
        max_lag_gap: int = MAX_LAG_GAP,
        progress_dir: str | None = None,
        stop_after: int | None = None,
    ):
        super().__init__(settings, progress_dir)
        self.set(self.maxLagGap, max_lag_gap)
        self.stop_after = stop_after

    def _fit(self, dataset: DataFrame) -> QuantileModel:
        objectives = [
            Objective(t.name, t.change, PinballLoss(t.quantile)) for t in TARGETS
        ]
        options = self.settings, self.progress_dir, self.stop_after
        result = fit_boosted_trees(
            dataset, CATEGORIES, NUMERIC_FEATURES, objectives, *options
        )
        return self._copyValues(QuantileModel(result.ensembles, training=result))


def compute_actual_changes(
    df: DataFrame, *keep_cols: str, targets: Sequence[QuantileTarget] = TARGETS
) -> DataFrame:
    """Select ``keep_cols`` and each target's actual log change, aliased to its model name."""
    return df.selectExpr(*keep_cols, *(f"{t.change} AS {t.name}" for t in targets))


def changes_to_prices(
    changes_df: DataFrame, targets: Sequence[QuantileTarget] = TARGETS
) -> DataFrame:
    """Convert predicted log changes to prices. The bounds are sorted; ``est_mid`` is not adjusted."""
    low, middle, high = (
        price_from_log_change(col(t.anchor), col(t.name)) for t in targets
    )
    low, high = order_interval(low, high)
    return changes_df.withColumns({"est_min": low, "est_mid": middle, "est_max": high})


def fit_constant_changes(train_df: DataFrame) -> dict[str, float | None]:
    """Return each model's initial prediction: the exact quantile of its target on ``train_df``."""
    losses = {target.name: PinballLoss(target.quantile) for target in TARGETS}
    constants = fit_constant_predictions(compute_actual_changes(train_df), losses)
    return {target.name: constants.get(target.name) for target in TARGETS}
