"""Tests that every query expressible in SQL matches its reference SQL."""

import pytest

from pricepanel.operators.calendar import TooFewPeriods
from pricepanel.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    quotations,
    quotations_sql,
    releases,
    releases_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    valuation,
    valuation_sql,
    zones,
    zones_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    releases.file_periods: releases_sql.FILE_PERIODS,
    releases.validate_deliveries: releases_sql.DELIVERY_STATUS,
    releases.missing_periods: releases_sql.MISSING_PERIODS,
    releases.duplicate_periods: releases_sql.DUPLICATE_PERIODS,
    releases.scan_quotes: releases_sql.SCANNED_QUOTES,
    releases.scan_zones: releases_sql.SCANNED_ZONES,
    releases.union_releases: releases_sql.COLUMN_PROFILE,
    releases.release_parse_audit: releases_sql.PARSE_AUDIT,
    releases.import_releases: releases_sql.IMPORT_SUMMARY,
    releases.add_delivery: releases_sql.UPDATED_TERRITORIES,
    releases.delivery_revisions: releases_sql.REVISED_RANGES,
    quotations.temporal_split: quotations_sql.TEMPORAL_SPLIT,
    quotations.forecast_calendar: quotations_sql.FORECAST_CALENDAR,
    quotations.valid_quotes: quotations_sql.VALID_QUOTES,
    quotations.quote_quality: quotations_sql.QUOTE_QUALITY,
    quotations.repeated_quotes: quotations_sql.REPEATED_QUOTES,
    quotations.series_coverage: quotations_sql.SERIES_COVERAGE,
    zones.town_zones: zones_sql.TOWN_ZONES,
    zones.zone_types: zones_sql.ZONE_TYPES,
    zones.requested_zone_types: zones_sql.REQUESTED_ZONE_TYPES,
    zones.zone_directory: zones_sql.ZONE_DIRECTORY,
    zones.zone_history: zones_sql.ZONE_HISTORY,
    zones.zone_reconciliation: zones_sql.ZONE_RECONCILIATION,
    zones.ambiguous_zone_lookups: zones_sql.AMBIGUOUS_ZONE_LOOKUPS,
    features.collapse_duplicates: features_sql.COLLAPSE_DUPLICATES,
    features.lag_features: features_sql.LAG_FEATURES,
    features.province_trend: features_sql.PROVINCE_TREND,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.split_summary: features_sql.SPLIT_SUMMARY,
    features.current_province_trend: features_sql.CURRENT_PROVINCE_TREND,
    features.last_two_quotes: features_sql.LAST_TWO_QUOTES,
    features.next_period_features: features_sql.NEXT_PERIOD_FEATURES,
    features.baseline_features: features_sql.BASELINE_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.fit_target_encoding: features_sql.TARGET_ENCODING,
    features.apply_target_encoding: features_sql.ENCODED_QUOTES,
    features.encode_categories: features_sql.CATEGORY_CODES,
    evaluation.predict_quantiles: evaluation_sql.HELD_OUT_PREDICTIONS,
    evaluation.point_metrics: evaluation_sql.POINT_METRICS,
    evaluation.interval_metrics: evaluation_sql.INTERVAL_METRICS,
    evaluation.error_by_segment: evaluation_sql.ERROR_BY_SEGMENT,
    evaluation.largest_misses: evaluation_sql.LARGEST_MISSES,
    evaluation.staged_validation_loss: evaluation_sql.STAGED_VALIDATION_LOSS,
    evaluation.calibrate_interval: evaluation_sql.CALIBRATED_INTERVALS,
    evaluation.model_store: evaluation_sql.MODEL_SUMMARY,
    forecasts.forecast_all: forecasts_sql.ESTIMATES,
    forecasts.estimate_table: forecasts_sql.ESTIMATES,
    forecasts.export_estimates: forecasts_sql.EDITION_CONTENTS,
    forecasts.export_manifest: forecasts_sql.MANIFEST,
    forecasts.load_published: forecasts_sql.EDITION_SUMMARY,
    forecasts.lookup_estimates: forecasts_sql.SELECTED_ESTIMATES,
    forecasts.estimate_facets: forecasts_sql.ESTIMATE_FACETS,
    forecasts.zone_options: forecasts_sql.ZONE_OPTIONS,
    forecasts.condition_options: forecasts_sql.CONDITION_OPTIONS,
    forecasts.constant_quantile_forecast: forecasts_sql.CONSTANT_FORECAST,
    forecasts.multi_step_forecast: forecasts_sql.MULTI_STEP_FORECAST,
    forecasts.refresh_estimates: forecasts_sql.REFRESHED_ESTIMATES,
    forecasts.edition_changes: forecasts_sql.EDITION_CHANGES,
    forecasts.publish_catalog: forecasts_sql.CATALOG_LISTING,
    valuation.resolve_zone: valuation_sql.RESOLVED_ZONES,
    valuation.resolve_type: valuation_sql.RESOLVED_TYPES,
    valuation.recent_history: valuation_sql.RECENT_HISTORY,
    valuation.condition_fallback: valuation_sql.CONDITION_FALLBACK,
    valuation.valuation_features: valuation_sql.VALUATION_FEATURES,
    valuation.value_properties: valuation_sql.VALUATIONS,
    valuation.portfolio_totals: valuation_sql.PORTFOLIO_TOTALS,
    valuation.portfolio_value_history: valuation_sql.PORTFOLIO_VALUE_HISTORY,
    valuation.valuation_vs_published: valuation_sql.VALUATION_VS_PUBLISHED,
    streams.stream_release_ingest: streams_sql.INGEST_SUMMARY,
    streams.stream_series_state: streams_sql.SERIES_STATE,
    streams.stream_province_trend: streams_sql.RUNNING_PROVINCE_TREND,
    streams.stream_zone_upsert: streams_sql.ZONE_REGISTER,
    streams.stream_value_requests: streams_sql.ANSWERED_REQUESTS,
    streams.stream_daily_outcomes: streams_sql.DAILY_OUTCOMES,
    steps.clean_text: steps_sql.CLEANED_TEXTS,
    steps.parse_prices: steps_sql.PARSED_PRICES,
    steps.clean_zone_name: steps_sql.CLEANED_ZONE_NAMES,
    steps.write_panel: steps_sql.PANEL_SUMMARY,
    steps.period_counts: steps_sql.PERIOD_COUNTS,
    steps.period_label: steps_sql.PERIOD_LABELS,
    steps.next_period: steps_sql.DUE_PERIODS,
    steps.latest_periods: steps_sql.LATEST_PERIODS,
    steps.period_index: steps_sql.PERIOD_INDEX,
    steps.attach_split: steps_sql.LABELLED_QUOTES,
    steps.select_split: steps_sql.TRAIN_QUOTES,
    steps.fill_categories: steps_sql.FILLED_CATEGORIES,
    steps.log_measures: steps_sql.LOG_MEASURES,
    steps.province_index: steps_sql.PROVINCE_INDEX,
    steps.momentum_and_gap: steps_sql.MOMENTUM_AND_GAP,
    steps.fresh_rows: steps_sql.FRESH_ROWS,
    steps.attach_lagged_trend: steps_sql.LAGGED_TRENDS,
    steps.recent_quotes: steps_sql.RECENT_QUOTES,
    steps.keep_last_per_period: steps_sql.LAST_PER_PERIOD,
    steps.attach_current_trend: steps_sql.CURRENT_TRENDS,
    steps.restore_level: steps_sql.RESTORED_LEVELS,
    steps.order_interval: steps_sql.ORDERED_INTERVALS,
    steps.property_value: steps_sql.PROPERTY_VALUES,
}

QUERIES_REQUIRING_TWO_PERIODS = {
    forecasts.forecast_all,
    forecasts.estimate_table,
    forecasts.export_estimates,
    forecasts.export_manifest,
    forecasts.load_published,
    forecasts.lookup_estimates,
    forecasts.edition_changes,
    valuation.value_properties,
    valuation.portfolio_totals,
    valuation.valuation_vs_published,
    streams.stream_value_requests,
    steps.property_value,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_without_auto_broadcast(
    spark, configure, awkward_dir, query
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@parametrize_queries
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, query):
    if query in QUERIES_REQUIRING_TWO_PERIODS:
        with pytest.raises(TooFewPeriods):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
