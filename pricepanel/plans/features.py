"""Queries that build and profile the model features."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.ml import baseline
from pricepanel.ml.quantile import TARGETS, compute_actual_changes
from pricepanel.operators import calendar, encoding, features, profiles, serving
from pricepanel.operators.calendar import Calendar, Timeline, attach_split, select_split
from pricepanel.operators.encoding import TargetEncoding
from pricepanel.operators.quotes import fill_categories, filter_valid_quotes
from pricepanel.plans.inputs import quotations
from pricepanel.runtime.session import run_concurrently
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.schema import CATEGORIES, OBSERVATION_COLUMNS, SERIES_KEY
from pricepanel.sources.stored import StoredTable


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one observation per series and period, averaging duplicates on the log scale."""
    return features.average_duplicates(quotations(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged prices, momentum and lag gap for every observation, including stale lags."""
    quotes = quotations(spark, data_dir)
    lagged = features.add_lag_features(features.average_duplicates(quotes))
    return features.add_momentum_and_gap(
        lagged, Calendar.of(filter_valid_quotes(quotes))
    ).select(
        *OBSERVATION_COLUMNS, *features.LAG_COLUMNS, "lag2_log_mid", "delta1", "lag_gap"
    )


def province_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's price index and its change per period, as used in training."""
    return features.add_province_trend(
        features.compute_province_index(collapse_duplicates(spark, data_dir))
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features used to train and evaluate the quantile models."""
    return features.build_training_features(quotations(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's period range, row share and usable row count per model type."""
    quotes = quotations(spark, data_dir)
    timeline = Timeline.of(quotes)
    lagged = features.build_lagged_observations(quotes, timeline)
    return calendar.summarise_splits(timeline.table(spark), lagged)


def current_province_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's latest price change, as used in forecasting and valuation."""
    quotes = quotations(spark, data_dir)
    return serving.compute_current_province_trend(quotes, Calendar.of(quotes))


def last_two_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous price ranges for each recently quoted series."""
    quotes = quotations(spark, data_dir)
    series = serving.get_last_two_quotes(quotes, Calendar.of(quotes))
    return series.drop("town", "zone_code", "type_name")


def next_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next semester's features for every series fresh enough to forecast."""
    quotes = quotations(spark, data_dir)
    return serving.build_next_period_features(quotes, Calendar.of(quotes)).select(
        *SERIES_KEY,
        "province",
        "band",
        "target_period",
        "semester",
        *features.HISTORY_FEATURES
    )


def fit_target_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the target encoding: mean log price per town and zone on the train split."""
    quotes = quotations(spark, data_dir)
    return _fit_and_save_encoding(quotes, Timeline.of(quotes), out_dir).categories()


def apply_target_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode each quotation's town and zone, and flag zones seen in training."""
    quotes = quotations(spark, data_dir)
    target_encoding = _fit_and_save_encoding(quotes, Timeline.of(quotes), out_dir)
    return encoding.apply_target_encoding(quotes, target_encoding).select(
        "src_row", "town_code", "zone_id", "te_town", "te_zone", "zone_seen"
    )


def baseline_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the baseline's training and evaluation features, fitting encodings on train only."""
    quotes = quotations(spark, data_dir)
    timeline = Timeline.of(quotes)
    valid_df = attach_split(fill_categories(filter_valid_quotes(quotes)), timeline)
    encoded = encoding.apply_target_encoding(
        valid_df, _fit_and_save_encoding(quotes, timeline, out_dir)
    )
    feature_cols = (*CATEGORIES, *baseline.NUMERIC_FEATURES)
    return encoded.select("src_row", "split", *feature_cols, "sale_min", "sale_max")


def encode_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the categorical feature vocabularies and identify values unseen in training."""
    quotes = quotations(spark, data_dir)
    timeline = Timeline.of(quotes)
    training_df = features.build_lagged_observations(quotes, timeline)
    codes = encoding.encode_categories(
        training_df, serving.get_fresh_series(quotes, timeline.calendar)
    )
    return (
        StoredTable(spark, out_dir or new_scratch_path(spark, "vocabularies"))
        .replace(codes)
        .read()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric feature distributions across the train, val, test and forecast data."""
    training_df, forecast_df = run_concurrently(
        spark,
        lambda: training_features(spark, data_dir),
        lambda: next_period_features(spark, data_dir),
    )
    return profiles.compute_feature_drift(training_df, forecast_df)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the three target quantiles of log change on train, per province and overall."""
    quotes = quotations(spark, data_dir)
    train_df = features.build_lagged_observations(
        quotes, Timeline.of(quotes), ["train"]
    )
    quantiles = {target.name: target.quantile for target in TARGETS}
    return profiles.approx_change_quantiles(
        compute_actual_changes(train_df, "province"), quantiles
    )


def _fit_and_save_encoding(
    quotes: DataFrame, timeline: Timeline, out_dir: str | None
) -> TargetEncoding:
    spark = quotes.sparkSession
    encoding_df = encoding.fit_target_encoding(
        select_split(filter_valid_quotes(quotes), timeline, "train")
    )
    table = StoredTable(spark, out_dir or new_scratch_path(spark, "encodings"))
    return TargetEncoding.of(table.replace(encoding_df).read())
