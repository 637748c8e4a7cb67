"""Queries for property valuation and its intermediate steps."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs.publishing import forecast
from pricepanel.ml.baseline import RangeRegressor
from pricepanel.operators import portfolios, valuation
from pricepanel.operators.calendar import Timeline, select_split
from pricepanel.operators.features import HISTORY_FEATURES
from pricepanel.operators.valuation import Market, apply_per_distinct_query
from pricepanel.plans.inputs import (
    load_market_and_model,
    quotations,
    load_production_model,
    valuation_requests,
)
from pricepanel.runtime.session import run_concurrently
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.schema import CATEGORIES
from pricepanel.sources.stored import VersionStore


def resolve_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request's town and zone code, ignoring case, to the most recently quoted zone."""
    zone_lookup = valuation.build_zone_lookup(quotations(spark, data_dir))
    resolve = partial(valuation.resolve_zone, zones=zone_lookup)
    return apply_per_distinct_query(
        valuation_requests(spark, data_dir), resolve
    ).selectExpr(
        "request_id",
        "zone_period IS NOT NULL AS found",
        "zone_period AS period",
        "zone_id",
        "province",
        "band",
    )


def resolve_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's property type by code or name, and return both."""
    requests_df = valuation.deduplicate_requests(valuation_requests(spark, data_dir))
    type_lookup = valuation.build_type_lookup(quotations(spark, data_dir))
    resolved_df = valuation.resolve_type(
        valuation.add_query_struct(requests_df), type_lookup
    )
    return resolved_df.select("request_id", "matched_by", "type_code", "type_name")


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest four valid quotations for each series."""
    return valuation.get_recent_history(quotations(spark, data_dir))


def condition_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property condition whose history each request uses, or its failure status."""
    resolved_df = _resolve_requests(
        spark, data_dir, Market.of(quotations(spark, data_dir))
    )
    return resolved_df.select(
        "request_id",
        "status",
        "zone_id",
        "type_code",
        "cond_requested",
        "cond_used",
        "last_period",
    )


def valuation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for each request that can be valued."""
    build_features = partial(
        valuation.valuation_features, market=Market.of(quotations(spark, data_dir))
    )
    features_df = apply_per_distinct_query(
        valuation_requests(spark, data_dir), build_features
    ).filter("status = 'ok'")
    return features_df.select("request_id", *CATEGORIES, "semester", *HISTORY_FEATURES)


def value_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's estimated value per square metre and in total, or its failure status."""
    return _compute_valuations(spark, data_dir).drop("portfolio_id")


def value_without_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a baseline model and return baseline and production estimates for resolvable requests.

    Both models are saved to ``out_dir`` as pipelines and reloaded before scoring.
    """
    quotes_df = quotations(spark, data_dir)
    baseline = RangeRegressor().fit(
        select_split(quotes_df, Timeline.of(quotes_df), "train")
    )
    baseline.set(baseline.outputPrefix, "base")
    stages = {"quantiles": load_production_model(spark, data_dir), "baseline": baseline}
    with VersionStore(
        spark, out_dir or new_scratch_path(spark, "pipelines")
    ).adding() as version:
        for name, stage in stages.items():
            PipelineModel([stage]).save(f"{version.path}/{name}")
    reloaded_models = (PipelineModel.load(f"{version.path}/{name}") for name in stages)
    return valuation.value_without_history(
        valuation_requests(spark, data_dir), quotes_df, *reloaded_models
    )


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's estimated value and the count of properties that failed valuation."""
    return portfolios.compute_portfolio_totals(_compute_valuations(spark, data_dir))


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's value per past period, using quotations fresh as of that period."""
    quotes_df = quotations(spark, data_dir)
    market = Market.of(quotes_df)
    holdings_df = portfolios.aggregate_holdings(
        _resolve_requests(spark, data_dir, market)
    )
    prices_df = portfolios.forward_fill_prices(quotes_df, market.calendar)
    return portfolios.compute_portfolio_value_history(
        holdings_df, prices_df, market.calendar
    )


def valuation_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the valuations of each requested series with its published estimate."""
    market, model = load_market_and_model(spark, data_dir)
    query_counts_df = portfolios.count_requests_by_query(
        valuation_requests(spark, data_dir)
    )
    published_df = forecast(quotations(spark, data_dir), market.calendar, model)
    valuations_df = valuation.value_queries(query_counts_df, market, model)
    return portfolios.compare_with_published(valuations_df, published_df)


def _resolve_requests(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    resolve = partial(valuation.condition_fallback, market=market)
    return apply_per_distinct_query(valuation_requests(spark, data_dir), resolve)


def _compute_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = valuation_requests(spark, data_dir)
    quotes_df = quotations(spark, data_dir)
    market, model = run_concurrently(
        spark,
        lambda: Market.around(requests_df, quotes_df),
        lambda: load_production_model(spark, data_dir),
    )
    return valuation.value_properties(requests_df, market, model)
