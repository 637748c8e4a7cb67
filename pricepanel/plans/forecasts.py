"""Queries that forecast the next semester, publish the estimates, and serve them to the app."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricepanel.jobs import cataloguing
from pricepanel.jobs.importing import NoValidDeliveriesError
from pricepanel.jobs.publishing import draft_forecast, forecast, publish_forecast
from pricepanel.jobs.refresh import refresh
from pricepanel.ml import diagnostics
from pricepanel.ml.quantile import (
    QuantileModel,
    fit_constant_changes,
    changes_to_prices,
)
from pricepanel.operators import estimates
from pricepanel.operators.calendar import Calendar, Timeline, TooFewPeriods
from pricepanel.operators.catalog import zone_directory
from pricepanel.operators.features import build_lagged_observations
from pricepanel.operators.serving import get_fresh_series
from pricepanel.plans.features import next_period_features
from pricepanel.plans.inputs import (
    get_stable_delivery_names,
    load_calendar_and_model,
    delivery_folders,
    quotations,
    load_production_model,
    zone_snapshots,
)
from pricepanel.runtime.session import run_concurrently, create_local_df
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.schema import ESTIMATE_COLUMNS, SERIES_KEY
from pricepanel.sources.edition import (
    Edition,
    write_draft_edition,
    empty_edition,
    load_edition,
)
from pricepanel.sources.panel import Panel
from pricepanel.sources.tables import read_table


def forecast_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate next semester's price range for every fresh series, and publish the edition."""
    return _publish(
        spark, data_dir, out_dir or new_scratch_path(spark, "edition")
    ).estimates


def estimate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same estimates as :func:`forecast_all` without publishing them (a dry run)."""
    return forecast(
        quotations(spark, data_dir), *load_calendar_and_model(spark, data_dir)
    )


def export_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an edition and count the estimates and zone directory rows written per town."""
    return _publish(
        spark, data_dir, out_dir or new_scratch_path(spark, "edition")
    ).contents_by_town()


def export_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an edition and return its manifest as written."""
    return _publish(
        spark, data_dir, out_dir or new_scratch_path(spark, "edition")
    ).manifest


def load_published(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_date: date | None = None,
) -> DataFrame:
    """Publish an edition, load it as an app would, and validate it against its manifest."""
    edition_dir = out_dir or new_scratch_path(spark, "edition")
    _publish(spark, data_dir, edition_dir, build_date)
    return load_edition(spark, edition_dir).summary()


def lookup_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the estimates and look up every app selection in the published files."""
    edition_dir = out_dir or new_scratch_path(spark, "edition")
    calendar, model = load_calendar_and_model(spark, data_dir)
    edition = publish_forecast(
        quotations(spark, data_dir), None, calendar, model, edition_dir
    )
    selections = read_table(spark, data_dir, "app_selections")
    return estimates.lookup_estimates(selections, edition.estimates)


def estimate_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app's facets: towns and, per town and zone, the property types with estimates."""
    return estimates.build_estimate_facets(_get_estimated_series(spark, data_dir))


def zone_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app's zone options for each town."""
    series, directory = run_concurrently(
        spark,
        lambda: _get_estimated_series(spark, data_dir),
        lambda: zone_directory(zone_snapshots(spark, data_dir)),
    )
    return estimates.zone_options(series, directory)


def condition_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app's condition options for each town, zone and property type."""
    return estimates.build_condition_options(_get_estimated_series(spark, data_dir))


def constant_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with three constant changes fitted on train, as a baseline for boosted models."""
    quotes = quotations(spark, data_dir)
    timeline = Timeline.of(quotes)
    changes = fit_constant_changes(
        build_lagged_observations(quotes, timeline, ["train"])
    )
    change_cols = {name: lit(change).cast("double") for name, change in changes.items()}
    series = get_fresh_series(quotes, timeline.calendar).withColumns(change_cols)
    return changes_to_prices(series).select(*SERIES_KEY, *ESTIMATE_COLUMNS)


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fresh series' midpoint four semesters ahead with the median model."""
    model, features = run_concurrently(
        spark,
        lambda: load_production_model(spark, data_dir),
        lambda: next_period_features(spark, data_dir),
    )
    return diagnostics.multi_step_forecast(model, features)


def refresh_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw release files and publish estimates using the stored models."""
    refresh_dir = out_dir or new_scratch_path(spark, "refresh")
    return _refresh_estimates(
        spark, data_dir, load_production_model(spark, data_dir), refresh_dir
    )


def refresh_with_retraining(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw release files, retrain the models, and publish estimates."""
    return _refresh_estimates(
        spark, data_dir, None, out_dir or new_scratch_path(spark, "refresh")
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw release files, publish the catalogue of request options, and list it."""
    refresh_dir = out_dir or new_scratch_path(spark, "refresh")
    try:
        edition = _refresh_edition(
            spark, data_dir, load_production_model(spark, data_dir), refresh_dir
        )
    except NoValidDeliveriesError:
        return create_local_df(spark, [], cataloguing.LISTING_SCHEMA)
    panel = Panel(spark, f"{refresh_dir}/panel")
    catalog = cataloguing.publish_catalog(panel, edition, f"{refresh_dir}/catalog")
    return catalog.listing(edition.estimates)


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series added, removed or changed by more than 10% in the latest period.

    Publishes the edition as of the previous period to a new directory and writes the current one
    alongside it as a draft. The diff reads both from their files; the draft is never published.
    """
    edition_dir = new_scratch_path(spark, "edition")
    quotes = quotations(spark, data_dir)
    snapshots = zone_snapshots(spark, data_dir)
    calendar, model = load_calendar_and_model(spark, data_dir)
    prev_calendar = Calendar(calendar.require_trend().periods[:-1])
    try:
        prev_estimates = forecast(
            quotes.filter(~calendar.among_latest(1)), prev_calendar, model
        )
    except TooFewPeriods:
        prev_estimates = empty_edition(spark).estimates
    published = write_draft_edition(
        prev_estimates, zone_directory(snapshots), prev_calendar, edition_dir
    ).publish()
    draft = draft_forecast(quotes, snapshots, calendar, model, edition_dir)
    return estimates.diff_editions(published.estimates, draft.edition.estimates)


def _publish(
    spark: SparkSession, data_dir: str, edition_dir: str, build_date: date | None = None
) -> Edition:
    tables = quotations(spark, data_dir), zone_snapshots(spark, data_dir)
    return publish_forecast(
        *tables, *load_calendar_and_model(spark, data_dir), edition_dir, build_date
    )


def _get_estimated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an edition's series without estimating prices, which the app's menus do not need."""
    quotes = quotations(spark, data_dir)
    return estimates.trim_display_names(get_fresh_series(quotes, Calendar.of(quotes)))


def _refresh_edition(
    spark: SparkSession, data_dir: str, model: QuantileModel | None, refresh_dir: str
) -> Edition:
    with delivery_folders(spark, data_dir) as folders:
        edition = refresh(
            spark, folders, model, refresh_dir, names=get_stable_delivery_names(folders)
        )
    return edition or empty_edition(spark)


def _refresh_estimates(
    spark: SparkSession, data_dir: str, model: QuantileModel | None, refresh_dir: str
) -> DataFrame:
    try:
        return _refresh_edition(spark, data_dir, model, refresh_dir).estimates
    except NoValidDeliveriesError:
        return empty_edition(spark).estimates
