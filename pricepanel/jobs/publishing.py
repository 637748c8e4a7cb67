"""Forecast next semester's prices for every recently quoted series and publish the result."""

from datetime import date

from pyspark.sql import DataFrame

from pricepanel.ml.quantile import QuantileModel
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.catalog import zone_directory
from pricepanel.operators.estimates import build_estimate_table
from pricepanel.operators.serving import build_next_period_features
from pricepanel.runtime.session import run_concurrently
from pricepanel.sources.edition import (
    DraftEdition,
    Edition,
    write_draft_edition,
    load_edition_or_empty,
)


def forecast(quotes: DataFrame, calendar: Calendar, model: QuantileModel) -> DataFrame:
    """Predict next semester's price range for every recently quoted series."""
    features_df = build_next_period_features(
        quotes, calendar.require_trend(), model.max_lag_gap
    )
    return build_estimate_table(model.transform(features_df))


def publish_forecast(
    quotes: DataFrame,
    snapshots: DataFrame | None,
    calendar: Calendar,
    model: QuantileModel,
    folder: str,
    build_date: date | None = None,
) -> Edition:
    """Build an edition with :func:`draft_forecast` and replace the live one in ``folder``."""
    return draft_forecast(
        quotes, snapshots, calendar, model, folder, build_date
    ).publish()


def draft_forecast(
    quotes: DataFrame,
    snapshots: DataFrame | None,
    calendar: Calendar,
    model: QuantileModel,
    folder: str,
    build_date: date | None = None,
) -> DraftEdition:
    """Stage a new edition without publishing it. Without ``snapshots``, reuse the live zones."""
    spark = quotes.sparkSession

    def get_zone_directory() -> DataFrame:
        if snapshots is None:
            return load_edition_or_empty(spark, folder).directory
        return zone_directory(snapshots)

    tables = run_concurrently(
        spark, lambda: forecast(quotes, calendar, model), get_zone_directory
    )
    return write_draft_edition(*tables, calendar, folder, build_date)
