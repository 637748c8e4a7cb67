"""Streaming queries that process all available input and return the stored result.

When rerun with the same ``out_dir``, they process only files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.valuation import Market
from pricepanel.plans.inputs import load_market_and_model, quotations
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.schema import ESTIMATE_COLUMNS
from pricepanel.sources.tables import read_table, stream_table
from pricepanel.streaming.registers import ProvinceTrend, SeriesState, ZoneRegister
from pricepanel.streaming.releases import ReleaseIngest
from pricepanel.streaming.requests import DailyOutcomes, RequestValuations


def stream_release_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming quote lines exactly once and return a summary per delivery and period."""
    ingest = ReleaseIngest(spark, out_dir or new_scratch_path(spark, "release-ingest"))
    files_df = read_table(spark, data_dir, "release_files")
    for query in ingest.start(files_df, stream_table(spark, data_dir, "release_lines")):
        query.awaitTermination()
    return ingest.summary()


def stream_series_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the last two quotations per series as new, corrected and late records arrive."""
    state = SeriesState(spark, out_dir or new_scratch_path(spark, "series-state"))
    state.start(stream_table(spark, data_dir, "quotations")).awaitTermination()
    return state.read()


def stream_province_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each province's mean log price and its change per semester."""
    trend = ProvinceTrend(spark, out_dir or new_scratch_path(spark, "province-trend"))
    trend.start(stream_table(spark, data_dir, "quotations")).awaitTermination()
    return trend.read()


def stream_zone_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming snapshots and return the latest record for each zone."""
    register = ZoneRegister(spark, out_dir or new_scratch_path(spark, "zone-register"))
    register.start(stream_table(spark, data_dir, "zone_snapshots")).awaitTermination()
    return register.read()


def stream_value_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Value each incoming request once, using the stored quotations and models."""
    valuations = RequestValuations(
        spark, out_dir or new_scratch_path(spark, "valuations")
    )
    market, model = load_market_and_model(spark, data_dir)
    requests_df = stream_table(spark, data_dir, "valuation_requests")
    valuations.start(requests_df, market, model).awaitTermination()
    result_columns = ("status", "cond_used", *ESTIMATE_COLUMNS, "value_mid")
    return valuations.read().select("request_id", *result_columns)


def stream_daily_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count incoming requests and condition fallbacks by day and valuation status."""
    outcomes = DailyOutcomes(
        spark, out_dir or new_scratch_path(spark, "daily-outcomes")
    )
    requests_df = stream_table(spark, data_dir, "valuation_requests")
    outcomes.start(
        requests_df, Market.of(quotations(spark, data_dir))
    ).awaitTermination()
    return outcomes.read()
