"""The half-yearly refresh job, from raw release files to a published edition."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs.acceptance import NO_LIMITS, AcceptanceLimits
from pricepanel.jobs.importing import import_deliveries
from pricepanel.jobs.publishing import draft_forecast
from pricepanel.jobs.training import quantile_backtest, train_quantile_model
from pricepanel.ml.boosting import BoostingConfig
from pricepanel.ml.quantile import SETTINGS, QuantileModel
from pricepanel.operators.calendar import TooFewPeriods
from pricepanel.operators.features import build_training_features
from pricepanel.runtime.session import run_concurrently, create_local_df
from pricepanel.runtime.workspace import materialize, temporary_tables
from pricepanel.sources.edition import Edition, load_edition_or_empty
from pricepanel.sources.stored import (
    Commit,
    StoredTable,
    VersionStore,
    roll_back_commit,
)

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    deliveries: Mapping[int, str],
    model: QuantileModel | None,
    folder: str,
    build_date: date | None = None,
    settings: BoostingConfig = SETTINGS,
    names: Mapping[int, str] | None = None,
    add: bool = False,
    limits: AcceptanceLimits = NO_LIMITS,
) -> Edition | None:
    """Import the deliveries and publish their forecast, retraining first if ``model`` is None.

    Writes ``panel`` and ``edition`` under ``folder``, plus ``model`` and its val and test
    ``metrics`` when retraining. All outputs are committed atomically at the end, so an interrupted
    run leaves them unchanged and is safe to retry. With fewer than two periods, only the panel is
    stored. See :func:`import_deliveries` for ``names`` and for the behaviour when no delivery is
    valid. With ``add``, the deliveries are applied as incremental updates to the stored panel.

    The run also aborts without committing if the model or edition exceeds ``limits``, or if a
    concurrent writer modifies an output. Use :func:`rollback_refresh` to undo a committed run.
    """
    with Commit(spark, folder) as commit:
        panel = import_deliveries(
            spark, deliveries, f"{folder}/panel", add, names, commit
        )
        calendar, *tables = run_concurrently(
            spark, panel.calendar, panel.quotations.read, panel.zone_snapshots.read
        )
        try:
            calendar.require_trend()
        except TooFewPeriods as exc:
            log.warning("nothing is published: %s", exc)
            return None
        model = model or retrain(tables[0], folder, settings, commit, limits)
        draft = draft_forecast(
            *tables, calendar, model, f"{folder}/edition", build_date
        )
        live_edition = load_edition_or_empty(spark, f"{folder}/edition")
        limits.accept_edition(live_edition.estimates, draft.edition.estimates)
        return draft.publish(commit)


def rollback_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the panel, model, metrics and edition together to before the last refresh.

    Each call rolls back one more refresh. It fails if any output of that refresh has since been
    modified independently. Returns the withdrawn and restored version of each output.
    """
    version_changes = roll_back_commit(spark, folder, f"{folder}/panel/manifest")
    return create_local_df(
        spark, version_changes, "output string, withdrawn int, restored int"
    )


def retrain(
    quotes: DataFrame,
    folder: str,
    settings: BoostingConfig,
    commit: Commit,
    limits: AcceptanceLimits = NO_LIMITS,
) -> QuantileModel:
    """Fit and evaluate new quantile models, stage them in ``commit`` and return the saved copy."""
    spark = quotes.sparkSession
    metrics_table = StoredTable(spark, f"{folder}/metrics", commit=commit)
    with temporary_tables():
        features_df = materialize(build_training_features(quotes))
        train_quantile_model(features_df, f"{folder}/model", settings, commit)
        model = QuantileModel.read(commit).load(f"{folder}/model")
        metrics_table.replace(quantile_backtest(model, features_df))
        if limits.max_error_ratio and VersionStore(spark, f"{folder}/model").newest():
            live_model = QuantileModel.load(f"{folder}/model")
            limits.accept_model(
                quantile_backtest(live_model, features_df), metrics_table.read()
            )
    for split_metrics in metrics_table.read().collect():
        log.info("accuracy of the new models: %s", split_metrics.asDict())
    return model
