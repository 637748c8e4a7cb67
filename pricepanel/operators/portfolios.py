"""Valuation reports: portfolio totals, value history and comparison with published estimates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, max_by, xxhash64

from pricepanel.functions.prices import midpoint
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.joins import find_hot_keys, lookup_join, repartition_by_skew
from pricepanel.operators.quotes import filter_requestable_quotes
from pricepanel.operators.valuation import deduplicate_requests, add_query_struct
from pricepanel.runtime.workspace import materialize
from pricepanel.schema import MAX_LAG_GAP, SERIES_KEY

# Published estimates are whole numbers, so differences up to this are attributed to rounding.
ROUNDING_ERROR = 0.5


def compute_portfolio_totals(valuations: DataFrame) -> DataFrame:
    """Count failures and fallbacks per portfolio, and sum the value of properties with an area."""
    is_valued = "status = 'ok' AND area > 0"
    total_columns = {
        "area": "area",
        "min": "value_min",
        "mid": "value_mid",
        "max": "value_max",
    }
    return (
        valuations.filter("portfolio_id IS NOT NULL")
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("n_requests"),
            expr("count_if(status != 'ok') AS n_failed"),
            expr(
                "count_if(status = 'ok' AND cond_used != cond_requested) AS n_fallback"
            ),
            expr(f"count_if({is_valued}) AS n_valued"),
            *(
                expr(f"sum({column}) FILTER (WHERE {is_valued}) AS total_{name}")
                for name, column in total_columns.items()
            ),
        )
    )


def aggregate_holdings(resolved_requests: DataFrame) -> DataFrame:
    """Return the property count and total area per portfolio and series, including stale series."""
    return (
        resolved_requests.filter(
            "portfolio_id IS NOT NULL AND area > 0 AND cond_used IS NOT NULL"
        )
        .withColumnRenamed("cond_used", "cond")
        .groupBy("portfolio_id", *SERIES_KEY)
        .agg(count("*").alias("n_properties"), F.sum("area").alias("area"))
    )


def forward_fill_prices(
    quotes: DataFrame, calendar: Calendar, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Return each series' ``prices`` and their validity intervals, ``steps`` to ``last_steps``.

    The bounds are inclusive calendar indices. A price is valid until the next one, or until it
    becomes stale. The three arrays have at most one entry per period, and are far smaller to
    shuffle than one array of structs.
    """
    end_candidates = f"get(quoted, place + 1).step, quote.step + {max_lag_gap}, {len(calendar.periods)}"
    interval_expr = (
        f"struct(quote.step, least({end_candidates}) - 1 AS last_step, quote.price)"
    )
    prices = filter_requestable_quotes(quotes).select(
        *SERIES_KEY,
        calendar.index().alias("step"),
        midpoint().alias("price"),
        "src_row",
    )
    interval_dfs = (
        subset.groupBy(*SERIES_KEY, "step")
        .agg(max_by("price", "src_row").alias("price"))
        .groupBy(*SERIES_KEY)
        .agg(expr("sort_array(collect_list(struct(step, price))) AS quoted"))
        .selectExpr(
            *SERIES_KEY,
            f"transform(quoted, (quote, place) -> {interval_expr}) AS spans",
        )
        for subset in repartition_by_skew(prices, ["zone_id"])
    )
    return reduce(DataFrame.union, interval_dfs).selectExpr(
        *SERIES_KEY,
        "spans.step AS steps",
        "spans.last_step AS last_steps",
        "spans.price AS prices",
    )


def compute_portfolio_value_history(
    holdings: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Value each portfolio in every period, using prices from :func:`forward_fill_prices`.

    Holdings are co-located by portfolio before being exploded into periods, so partial
    aggregation emits about one row per portfolio and period. Series held by many portfolios are
    salted. Rows are rebalanced on a hash of the portfolio id: the aggregation cannot depend on
    that partitioning, which leaves adaptive query execution free to split a very large portfolio.
    """
    holdings = materialize(holdings)
    hot_keys = find_hot_keys(holdings, SERIES_KEY)
    periods = lit(list(calendar.periods)).cast("array<int>")
    intervals_expr = (
        "inline(arrays_zip(steps, last_steps, prices)) AS (step, last_step, price)"
    )
    return (
        lookup_join(
            holdings, prices, SERIES_KEY, spread_by=["portfolio_id"], hot=hot_keys
        )
        .withColumn("_route", xxhash64("portfolio_id"))
        .hint("rebalance", "_route")
        .selectExpr("portfolio_id", "n_properties", "area", intervals_expr)
        .withColumn("held", expr("explode(sequence(step, last_step))"))
        .groupBy("portfolio_id", get(periods, "held").alias("period"))
        .agg(
            F.sum("n_properties").alias("n_priced"),
            expr("sum(if(held > step, n_properties, 0)) AS n_carried"),
            F.sum("area").alias("total_area"),
            expr("sum(price * area) AS total_value"),
        )
    )


def count_requests_by_query(requests: DataFrame) -> DataFrame:
    """Return each distinct query with its deduplicated request count, ``n_requests``."""
    unique_requests = deduplicate_requests(add_query_struct(requests))
    return unique_requests.groupBy("question").agg(count("*").alias("n_requests"))


def compare_with_published(
    valued_queries: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Compare valuations of :func:`count_requests_by_query` with published estimates, per series.

    The two can differ because valuation has a longer lookback, does not deduplicate repeated
    quotations, and takes province and band from the zone.
    """
    published = estimates.select(*SERIES_KEY, col("est_mid").alias("published_mid"))
    is_mismatch = f"abs(est_mid - published_mid) > {ROUNDING_ERROR}"
    ok_valuations = valued_queries.filter("status = 'ok'").withColumnRenamed(
        "cond_used", "cond"
    )
    return (
        lookup_join(ok_valuations, published, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.max("published_mid").alias("published_mid"),
            F.min("est_mid").alias("least_mid"),
            F.max("est_mid").alias("greatest_mid"),
            expr(f"sum(if({is_mismatch}, n_requests, 0)) AS n_disagree"),
        )
    )
