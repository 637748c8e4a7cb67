"""Build model features for the next semester from only the most recent periods.

This intentionally differs from training: duplicate quotations resolve to the last one loaded, the
lookback is limited to a few periods, and the province trend is computed from the raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, log, when

from pricepanel.functions.periods import period_semester
from pricepanel.functions.prices import midpoint
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.features import filter_fresh_rows
from pricepanel.operators.joins import broadcast_if_small, lookup_join
from pricepanel.operators.quotes import filter_series_quotes
from pricepanel.runtime.session import with_small_shuffle_partitions
from pricepanel.schema import MAX_LAG_GAP, SERIES_KEY

_DESCRIPTION_COLUMNS = ("province", "band", "town", "zone_code", "type_name")


def filter_recent_quotes(
    quotes: DataFrame, calendar: Calendar, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Keep the series quotations from the fresh periods and the one period before them."""
    return filter_series_quotes(quotes.filter(calendar.among_latest(max_lag_gap + 1)))


def get_last_two_quotes(
    quotes: DataFrame, calendar: Calendar, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Return the latest range and attributes, and the previous range, per recently quoted series.

    The aggregation keeps one value per recent period. This needs a single shuffle, and each map
    task emits one row per series regardless of duplicates.
    """
    quote_struct = (
        f"struct(period, sale_min, sale_max, {', '.join(_DESCRIPTION_COLUMNS)})"
    )
    per_period_aggs = ", ".join(
        f"max_by({quote_struct}, if(age = {age}, src_row, NULL))"
        for age in range(1, max_lag_gap + 2)
    )
    return (
        with_small_shuffle_partitions(
            filter_recent_quotes(quotes, calendar, max_lag_gap)
        )
        .withColumn("age", calendar.age("period"))
        .groupBy(*SERIES_KEY)
        .agg(expr(f"array_compact(array({per_period_aggs})) AS quoted"))
        .selectExpr(*SERIES_KEY, "get(quoted, 0) AS last", "get(quoted, 1) AS prev")
        .selectExpr(
            *SERIES_KEY,
            *(f"last.{column}" for column in _DESCRIPTION_COLUMNS),
            *flatten_quote_exprs("last"),
            *flatten_quote_exprs("prev"),
        )
    )


def flatten_quote_exprs(column: str) -> list[str]:
    """Return SQL that flattens a quotation struct to ``<column>_period``, ``_min`` and ``_max``."""
    return [
        f"{column}.period AS {column}_period",
        f"{column}.sale_min AS {column}_min",
        f"{column}.sale_max AS {column}_max",
    ]


def trend_log_mid() -> Column:
    """Return the log midpoint of trend-eligible rows, else null. Inverted ranges are eligible."""
    is_eligible = expr("province IS NOT NULL AND sale_min > 0") & (midpoint() > 0)
    return when(is_eligible, log(midpoint()))


def filter_trend_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the rows eligible for the current trend and add their ``log_mid``."""
    return quotes.withColumn("log_mid", trend_log_mid()).filter("log_mid IS NOT NULL")


def compute_current_province_trend(quotes: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each province's change in mean log midpoint between the two latest periods, or 0."""
    row_totals = filter_trend_quotes(quotes).selectExpr(
        "province", "period", "1L AS n", "log_mid AS total"
    )
    return compute_trend_from_totals(row_totals, calendar)


def compute_trend_from_totals(totals: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the province trend from partial counts (``n``) and sums (``total``) of log midpoints.

    See :func:`compute_current_province_trend`.
    """
    last_mean, previous_mean = (
        f"sum(total) FILTER (WHERE {predicate}) / sum(n) FILTER (WHERE {predicate})"
        for predicate in ("is_last", "NOT is_last")
    )
    return (
        totals.filter(calendar.among_latest(2) & (col("n") > 0))
        .withColumn("is_last", calendar.among_latest(1))
        .groupBy("province")
        .agg(
            expr("sum(if(is_last, n, 0)) AS n_last"),
            expr("sum(if(is_last, 0, n)) AS n_previous"),
            expr(f"coalesce({last_mean} - {previous_mean}, 0D) AS delta_prov"),
        )
    )


def build_trend_lookup(quotes: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the :func:`compute_current_province_trend` lookup for :func:`attach_current_trend`."""
    trend = compute_current_province_trend(quotes, calendar)
    return broadcast_if_small(trend.select("province", "delta_prov"))


def attach_current_trend(df: DataFrame, trend: DataFrame) -> DataFrame:
    """Add the province's ``delta_prov``, defaulting to 0 for provinces without a trend."""
    return lookup_join(df, trend, ["province"]).fillna(0.0, ["delta_prov"])


def add_anchor_features(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Derive the target period's lag features from each series' last two ranges."""
    log_mid = log(midpoint("last_min", "last_max"))
    return df.withColumn("target_period", lit(calendar.target).cast("int")).withColumns(
        {
            "semester": period_semester("target_period"),
            "lag1_log_min": log("last_min"),
            "lag1_log_mid": log_mid,
            "lag1_log_max": log("last_max"),
            "lag1_log_width": expr("ln(last_max) - ln(last_min)"),
            "delta1": log_mid - log(midpoint("prev_min", "prev_max")),
            "lag_gap": calendar.age("last_period"),
        }
    )


def get_fresh_series(
    quotes: DataFrame, calendar: Calendar, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Return the series fresh enough to estimate, with their last two ranges and lag features."""
    features = add_anchor_features(
        get_last_two_quotes(quotes, calendar, max_lag_gap), calendar
    )
    return filter_fresh_rows(features, max_lag_gap)


def build_next_period_features(
    quotes: DataFrame, calendar: Calendar, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Build one row of model features for the target period per fresh series."""
    series = get_fresh_series(quotes, calendar, max_lag_gap)
    return attach_current_trend(series, build_trend_lookup(quotes, calendar))
