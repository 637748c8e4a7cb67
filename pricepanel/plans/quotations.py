"""Queries on the stored quotations: periods, splits, data quality and distributions."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import audits, calendar, features, profiles, quotes
from pricepanel.operators.calendar import Calendar, Timeline
from pricepanel.plans.inputs import quotations
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.sources.stored import StoredTable


def temporal_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign whole periods to train, val or test (about 60/20/20 by rows) and save the split."""
    splits_df = calendar.temporal_split(
        calendar.count_by_period(quotations(spark, data_dir))
    )
    table = StoredTable(spark, out_dir or new_scratch_path(spark, "splits")).replace(
        splits_df
    )
    return table.read().select("period", "n_rows", "share_before", "split")


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed periods with their indices and labels, plus the target semester."""
    return calendar.build_forecast_calendar(
        calendar.count_by_period(quotations(spark, data_dir))
    )


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotations valid for modelling, with filled categories, split and log measures."""
    quotes_df = quotations(spark, data_dir)
    valid_df = quotes.add_log_measures(
        quotes.fill_categories(quotes.filter_valid_quotes(quotes_df))
    )
    dimension_cols = ("province", "town_code", "band", "zone_id", "type_code", "cond")
    price_cols = ("sale_min", "sale_max", *features.LEVEL_COLUMNS, "log_width")
    with_split_df = calendar.attach_split(valid_df, Timeline.of(quotes_df))
    return with_split_df.select(
        "src_row", "period", "split", *dimension_cols, *price_cols
    )


def quote_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save rejected quotations with their reason, and count them by period and province."""
    quotes_df = quotations(spark, data_dir)
    rejected_table = StoredTable(spark, out_dir or new_scratch_path(spark, "rejected"))
    rejected_table.replace(audits.find_rejected_quotes(quotes_df))
    return audits.summarise_quote_quality(quotes_df)


def repeated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates per series and period, which training and forecasting handle differently."""
    return audits.find_duplicate_quotes(quotations(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each series' history and gaps, and whether it is fresh enough to forecast."""
    quotes_df = quotations(spark, data_dir)
    return audits.compute_series_coverage(quotes_df, Calendar.of(quotes_df))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each period and property type."""
    return profiles.approx_price_quantiles(quotations(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality to identify those that need encoding."""
    quotes_df = quotations(spark, data_dir)
    return profiles.estimate_category_cardinality(
        calendar.attach_split(quotes_df, Timeline.of(quotes_df))
    )
