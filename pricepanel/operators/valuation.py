"""Value a table of requests with a fixed number of joins.

Many requests share the same *query*: a town, zone code, type and condition, stored in the
``question`` struct column. Each distinct query is resolved and scored once, and the results are
joined back to the requests with hot keys salted. A request that cannot be valued is reported
through its ``status``; it never fails the job.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    row_number,
    struct,
    when,
)

from pricepanel.functions.periods import period_label, period_year
from pricepanel.functions.prices import property_value
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.joins import (
    broadcast_if_small,
    materialise,
    find_hot_keys,
    lookup_join,
    try_broadcast,
)
from pricepanel.operators.quotes import latest_row_struct, filter_requestable_quotes
from pricepanel.operators.serving import (
    add_anchor_features,
    attach_current_trend,
    flatten_quote_exprs,
    compute_trend_from_totals,
    trend_log_mid,
)
from pricepanel.runtime.session import run_concurrently, with_small_shuffle_partitions
from pricepanel.runtime.workspace import materialize_if_cross_session, materialize
from pricepanel.schema import (
    DEFAULT_CONDITION,
    ESTIMATE_COLUMNS,
    MAX_LAG_GAP,
    SERIES_KEY,
    VALUATIONS,
    column_names,
)

HISTORY_DEPTH = 4
LOCATION_KEYS = ("town_key", "zone_key")

_QUERY_EXPR = f"""struct(
    upper(town) AS town_key, upper(zone_code) AS zone_key, type_query,
    coalesce(cond, '{DEFAULT_CONDITION}') AS cond_requested)"""

_RESOLUTION_COLUMNS = (
    "status",
    "zone_id",
    "band",
    "type_code",
    "type_name",
    "cond_requested",
    "cond_used",
)
_PRICING_COLUMNS = ("last_period", "last_min", "last_max", *ESTIMATE_COLUMNS)


def aggregate_by_location(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` values per ``town_key`` and ``zone_key``, with their latest row.

    ``period`` and ``src_row`` are packed into one decimal to find the latest row. Unlike a
    struct, a decimal supports hash aggregation, which avoids sorting the quotations.
    """
    scaled_period = f"period * {10**20}BD"
    return (
        quotes.filter("town IS NOT NULL AND zone_code IS NOT NULL")
        .groupBy("town", "zone_code", *columns)
        .agg(
            F.max("period").alias("period"),
            expr(f"max({scaled_period} + src_row) AS packed"),
        )
        .selectExpr(
            "upper(town) AS town_key",
            "zone_code AS zone_key",
            *columns,
            "period",
            f"bigint(packed - {scaled_period}) AS src_row",
        )
    )


def build_zone_lookup(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each town and zone code to its most recently quoted zone."""
    zone_columns = ("zone_id", "province", "band", *extra_columns)
    locations = with_small_shuffle_partitions(
        quotes.select("town", "zone_code", "period", "src_row", *zone_columns)
    )
    return (
        aggregate_by_location(locations, *zone_columns)
        .groupBy(*LOCATION_KEYS)
        .agg(latest_row_struct(*zone_columns).alias("last"))
        .selectExpr(
            *LOCATION_KEYS,
            "last.period AS zone_period",
            *(f"last.{column}" for column in zone_columns),
        )
    )


def build_type_lookup(quotes: DataFrame) -> DataFrame:
    """Map each type code and upper-case type name to its most recently quoted type."""
    keys_expr = "stack(2, 'code', type_code, 'name', upper(type_name)) AS (matched_by, type_key)"
    return broadcast_if_small(
        quotes.groupBy("type_code", "type_name", "period")
        .agg(F.max("src_row").alias("src_row"))
        .selectExpr("*", keys_expr)
        .groupBy("matched_by", "type_key")
        .agg(latest_row_struct("matched_by", "type_code", "type_name").alias("type"))
    )


def get_recent_history(quotes: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Return the latest ``depth`` valid quotations per series, numbered from 1.

    There is no age limit, and duplicates are kept. Spark also applies the row limit before the
    shuffle, so no task receives a whole series.
    """
    quote_columns = ("src_row", "period", "province", "band", "sale_min", "sale_max")
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(
        desc("period"), desc("src_row")
    )
    return (
        with_small_shuffle_partitions(filter_requestable_quotes(quotes))
        .withColumn("position", row_number().over(newest_first))
        .filter(f"position <= {depth}")
        .select(*SERIES_KEY, "position", *quote_columns)
    )


def build_history_lookup(quotes: DataFrame) -> DataFrame:
    """Collect, per zone and type, the last two quotations of each of its few conditions."""
    quote_struct = struct("cond", "position", "period", "sale_min", "sale_max")
    last_two_quotes = get_recent_history(quotes, depth=2)
    return last_two_quotes.groupBy("zone_id", "type_code").agg(
        collect_list(quote_struct).alias("history")
    )


def _summarise_periods(quotes: DataFrame) -> DataFrame:
    """Aggregate two grouping sets per period: last ``src_row`` by type, trend sums by province."""
    by_type = ["period", "type_code", "type_name"]
    by_province = ["period", "province"]
    max_src_row = F.max("src_row").alias("src_row")
    return (
        quotes.withColumn("log_mid", trend_log_mid())
        .groupBy(*by_type, "province")
        .agg(max_src_row, count("log_mid").alias("n"), F.sum("log_mid").alias("total"))
        .groupingSets([by_type, by_province], *by_type, "province")
        .agg(max_src_row, F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


@dataclass(frozen=True)
class Market:
    """The calendar and lookup tables used by valuation, derived from the quotations."""

    calendar: Calendar
    trend: DataFrame
    types: DataFrame
    zones: DataFrame
    histories: DataFrame
    max_lag_gap: int

    @classmethod
    def of(cls, quotes: DataFrame, max_lag_gap: int = MAX_LAG_GAP) -> "Market":
        """Compute the small lookups in one pass, leaving the two that grow with the data lazy."""
        summary = materialise(_summarise_periods(quotes))

        def build_calendar_and_trend() -> tuple[Calendar, DataFrame]:
            calendar = Calendar.of(summary)
            trend = compute_trend_from_totals(
                summary.filter("province IS NOT NULL"), calendar
            )
            return calendar, broadcast_if_small(trend.select("province", "delta_prov"))

        calendar_and_trend, types = run_concurrently(
            quotes.sparkSession,
            build_calendar_and_trend,
            lambda: build_type_lookup(summary),
        )
        return cls(
            *calendar_and_trend,
            types,
            build_zone_lookup(quotes),
            build_history_lookup(quotes),
            max_lag_gap,
        )

    @classmethod
    def around(
        cls, requests: DataFrame, quotes: DataFrame, max_lag_gap: int = MAX_LAG_GAP
    ) -> "Market":
        """Build a market pruned to the zones that ``requests`` refer to.

        Only the history of the requested zones is shuffled, unless there are too many zones to
        broadcast.
        """
        requested_locations = (
            add_query_struct(requests)
            .select(*(f"question.{key}" for key in LOCATION_KEYS))
            .distinct()
        )
        market, zones = run_concurrently(
            quotes.sparkSession,
            lambda: cls.of(quotes, max_lag_gap),
            lambda: materialize(
                build_zone_lookup(quotes).join(
                    requested_locations, list(LOCATION_KEYS), "left_semi"
                )
            ),
        )
        if (zone_ids := try_broadcast(zones.select("zone_id"))) is not None:
            quotes = quotes.join(zone_ids, "zone_id", "left_semi")
        return replace(market, zones=zones, histories=build_history_lookup(quotes))

    def materialized(self) -> "Market":
        """Return a copy with the large lookups materialized, for reuse across many batches."""
        zones, histories = run_concurrently(
            self.zones.sparkSession,
            lambda: materialize(self.zones),
            lambda: materialize(self.histories),
        )
        return replace(self, zones=zones, histories=histories)


def add_query_struct(requests: DataFrame) -> DataFrame:
    """Normalize each request's query fields into a single ``question`` struct."""
    return requests.selectExpr(
        "request_id",
        "portfolio_id",
        "requested_at",
        "area",
        f"{_QUERY_EXPR} AS question",
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``, since a request may be sent several times."""
    return requests.dropDuplicates(["request_id"])


def apply_per_distinct_query(
    requests: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct queries and join its columns back to the requests."""
    keyed_requests = add_query_struct(requests)
    results, hot_keys = run_concurrently(
        requests.sparkSession,
        lambda: transform(keyed_requests.select("question").distinct()),
        lambda: find_hot_keys(keyed_requests, ["question"]),
    )
    unique_requests = deduplicate_requests(keyed_requests)
    return lookup_join(
        unique_requests, results, ["question"], spread_by=["request_id"], hot=hot_keys
    )


def resolve_zone(questions: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_id``, ``province``, ``band`` and ``zone_period``, which is null if not found."""
    keyed_queries = questions.select("*", *(f"question.{key}" for key in LOCATION_KEYS))
    zones = materialize_if_cross_session(zones, keyed_queries)
    return lookup_join(
        keyed_queries, zones, LOCATION_KEYS, spread_by=["question"]
    ).drop(*LOCATION_KEYS)


def resolve_type(questions: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``type_code``, ``type_name`` and ``matched_by``, which is null if not found.

    A match by code takes precedence over a match by name. Two equi-joins replace a single join on
    "code or name", which Spark could only run as a nested loop join.
    """
    matched = questions
    for matched_by, key_expr in ("code", "question.type_query"), (
        "name",
        "upper(question.type_query)",
    ):
        type_lookup = types.filter(f"matched_by = '{matched_by}'").selectExpr(
            "type_key", f"type AS by_{matched_by}"
        )
        matched = lookup_join(
            matched.withColumn("type_key", expr(key_expr)), type_lookup, ["type_key"]
        )
    return matched.withColumn("type", coalesce("by_code", "by_name")).select(
        *questions.columns, "type.matched_by", "type.type_code", "type.type_name"
    )


def condition_fallback(questions: DataFrame, market: Market) -> DataFrame:
    """Resolve each query to a series and its last two ranges, with any failure in ``status``.

    A condition that was never quoted falls back to the default condition. One whose latest
    quotation is too old does not fall back, and is marked ``stale``.
    """

    def build_quote_expr(cond: str, position: int) -> str:
        return (
            f"get(filter(history, q -> q.cond = {cond} AND q.position = {position}), 0)"
        )

    last_quote_expr = f"coalesce({build_quote_expr('question.cond_requested', 1)}, {build_quote_expr(repr(DEFAULT_CONDITION), 1)})"
    status = (
        when(isnull("zone_period"), "zone_not_found")
        .when(isnull("matched_by"), "type_not_found")
        .when(isnull("cond_used"), "no_history")
        .when(market.calendar.age("last_period") > market.max_lag_gap, "stale")
        .otherwise("ok")
    )
    resolved = resolve_type(resolve_zone(questions, market.zones), market.types)
    histories = materialize_if_cross_session(market.histories, resolved)
    return (
        lookup_join(
            resolved, histories, ["zone_id", "type_code"], spread_by=["question"]
        )
        .withColumn("last", expr(last_quote_expr))
        .withColumn("prev", expr(build_quote_expr("last.cond", 2)))
        .selectExpr(
            *resolved.columns,
            "question.cond_requested",
            "last.cond AS cond_used",
            *flatten_quote_exprs("last"),
            *flatten_quote_exprs("prev"),
        )
        .withColumn("status", status)
    )


def valuation_features(questions: DataFrame, market: Market) -> DataFrame:
    """Add model features to :func:`condition_fallback`, taking province and band from the zone."""
    resolved = condition_fallback(questions, market).withColumn(
        "cond", col("cond_used")
    )
    return attach_current_trend(
        add_anchor_features(resolved, market.calendar), market.trend
    )


def value_queries(
    questions: DataFrame, market: Market, model: Transformer
) -> DataFrame:
    """Estimate the price per square metre for each query whose status is ``ok``."""
    scored = model.transform(valuation_features(questions, market))
    period_labels = {
        column: period_label(column) for column in ("target_period", "last_period")
    }
    return scored.withColumns(period_labels).selectExpr(
        *questions.columns,
        *_RESOLUTION_COLUMNS,
        "target_period",
        *(
            f"if(status = 'ok', {column}, NULL) AS {column}"
            for column in _PRICING_COLUMNS
        ),
    )


def value_properties(
    requests: DataFrame, market: Market, model: Transformer
) -> DataFrame:
    """Return one valuation per request, with total values if it specifies a floor area."""
    market.calendar.require_trend()
    valuations = apply_per_distinct_query(
        requests, lambda questions: value_queries(questions, market, model)
    )
    with_totals = valuations.withColumns(property_value(expr("area != 0")))
    return with_totals.select(*column_names(VALUATIONS))


def value_without_history(
    requests: DataFrame, quotes: DataFrame, model: Transformer, baseline: Transformer
) -> DataFrame:
    """Price every request whose zone and type are known, even if its series was never quoted.

    ``baseline`` predicts ``base_min``, ``base_mid`` and ``base_max`` from the requested location,
    type and condition. The estimates from ``model`` are also included where available.
    """
    market = replace(Market.of(quotes), zones=build_zone_lookup(quotes, "town_code"))
    market.calendar.require_trend()
    baseline_columns = ("te_town", "te_zone", "base_min", "base_mid", "base_max")

    def score_queries(questions: DataFrame) -> DataFrame:
        scored = model.transform(valuation_features(questions, market))
        baseline_inputs = {
            "cond": col("cond_requested"),
            "year": period_year("target_period"),
        }
        return baseline.transform(scored.withColumns(baseline_inputs)).selectExpr(
            "question",
            "status",
            *baseline_columns,
            *(
                f"if(status = 'ok', {column}, NULL) AS {column}"
                for column in ESTIMATE_COLUMNS
            ),
        )

    resolved = apply_per_distinct_query(requests, score_queries).filter(
        "status IN ('ok', 'stale', 'no_history')"
    )
    return resolved.select("request_id", "status", *baseline_columns, *ESTIMATE_COLUMNS)
