"""Data quality reports on the stored tables, including issues that affect results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct

from pricepanel.functions.prices import midpoint
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.quotes import filter_series_quotes
from pricepanel.operators.valuation import LOCATION_KEYS, aggregate_by_location
from pricepanel.schema import CATEGORIES, MAX_LAG_GAP, SERIES_KEY

# Maps each rejection reason to its SQL predicate. The first matching rule sets the reason.
REJECTION_RULES = {
    "missing": "sale_min IS NULL OR sale_max IS NULL",
    "not_positive": "sale_min <= 0",
    "inverted": "sale_max < sale_min",
}


def _with_rejection_reason(quotes: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in REJECTION_RULES.items()
    )
    return quotes.withColumn("reason", expr(f"CASE {cases} END"))


def find_rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that fail validation, with the rejection ``reason``."""
    return _with_rejection_reason(quotes).filter("reason IS NOT NULL")


def summarise_quote_quality(quotes: DataFrame) -> DataFrame:
    """Count rejected rows by reason and valid rows with missing fields, per period and province."""
    has_null_category = " OR ".join(f"{column} IS NULL" for column in CATEGORIES)
    return (
        _with_rejection_reason(quotes)
        .groupBy("period", "province")
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in REJECTION_RULES
            ),
            expr("count_if(reason IS NULL) AS n_valid"),
            expr("count_if(reason IS NULL AND zone_id IS NULL) AS n_no_zone"),
            expr(f"count_if(reason IS NULL AND ({has_null_category})) AS n_filled"),
        )
    )


def find_duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Find series with more than one quote in a period.

    Reports both the geometric mean midpoint used in training and the last row's midpoint.
    """
    return (
        filter_series_quotes(quotes)
        .groupBy(*SERIES_KEY, "period", "sale_min", "sale_max")
        .agg(count("*").alias("copies"), F.max("src_row").alias("src_row"))
        .withColumn("mid", midpoint())
        .groupBy(*SERIES_KEY, "period")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_ranges"),
            expr("exp(sum(copies * ln(mid)) / sum(copies)) AS mean_mid"),
            max_by("mid", "src_row").alias("last_mid"),
        )
        .filter("n_rows > 1")
        .withColumn("mean_mid", expr("if(n_ranges = 1, last_mid, mean_mid)"))
    )


def compute_series_coverage(
    quotes: DataFrame, calendar: Calendar, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Compute the period range, longest gap and age of each series.

    The periods in which a series is quoted are aggregated into a bitmap, one bit per calendar index.
    """
    bitmap_words = ", ".join(
        f"bit_or(if(step div 64 = {word_index}, shiftleft(1L, step % 64), 0L))"
        for word_index in range(len(calendar.periods) // 64 + 1)
    )
    is_quoted = "getbit(bits[int(step div 64)], step % 64) = 1"
    gaps = "transform(steps, (step, place) -> step - get(steps, place - 1))"
    return (
        filter_series_quotes(quotes)
        .withColumn("step", calendar.index())
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            expr("sequence(min(step), max(step)) AS span"),
            expr(f"array({bitmap_words}) AS bits"),
        )
        .withColumn("steps", expr(f"filter(span, step -> {is_quoted})"))
        .withColumn("age", calendar.age("last_period"))
        .selectExpr(
            *SERIES_KEY,
            "first_period",
            "last_period",
            "bigint(size(steps)) AS n_periods",
            f"array_max({gaps}) AS longest_gap",
            "age",
            f"age <= {max_lag_gap} AS is_fresh",
        )
    )


def reconcile_zones(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find zones that appear in a period's quotes but not in its snapshot, or vice versa.

    Aggregating the union of both tables avoids a full outer join and two lookups.
    """
    zone_window = Window.partitionBy("zone_id")
    in_both = (F.max("n_quoted").over(zone_window) > 0) & (
        F.max("n_listed").over(zone_window) > 0
    )
    return (
        quotes.selectExpr("period", "zone_id", "true AS quoted")
        .union(snapshots.selectExpr("period", "zone_id", "false"))
        .filter("zone_id IS NOT NULL")
        .groupBy("period", "zone_id")
        .agg(
            expr("count_if(quoted) AS n_quoted"),
            expr("count_if(NOT quoted) AS n_listed"),
        )
        .withColumn("in_both", in_both)
        .filter("n_quoted = 0 OR n_listed = 0")
        .selectExpr(
            "period",
            "zone_id",
            "if(n_listed = 0, 'not_listed', 'not_quoted') AS problem",
            "n_quoted + n_listed AS n_rows",
            "in_both AS in_other_period",
        )
    )


def find_ambiguous_zone_lookups(quotes: DataFrame) -> DataFrame:
    """Find (town, zone code) keys that map to multiple zone ids, and the id valuation selects.

    Each zone id and town code is counted once, in the period in which it was last quoted. The
    counts are aggregated in stages, so no task has to hold all ids for one key.
    """
    return (
        aggregate_by_location(quotes, "zone_id", "town_code")
        .withColumn("last", struct("period", "src_row", "zone_id"))
        .selectExpr(
            *LOCATION_KEYS,
            "last",
            "stack(2, true, zone_id, false, town_code) AS (is_zone, id)",
        )
        .groupBy(*LOCATION_KEYS, "is_zone", "id")
        .agg(F.max("last").alias("last"))
        .groupBy(*LOCATION_KEYS, "last.period")
        .agg(
            expr("count(id) FILTER (WHERE is_zone) AS n_zones"),
            expr("count(id) FILTER (WHERE NOT is_zone) AS n_towns"),
            F.max("last").alias("last"),
        )
        .groupBy(*LOCATION_KEYS)
        .agg(
            F.sum("n_zones").alias("n_zone_ids"),
            F.sum("n_towns").alias("n_town_codes"),
            F.max("period").alias("last_period"),
            max_by("n_zones", "period").alias("n_last_zone_ids"),
            expr("max(last).zone_id AS chosen_zone_id"),
        )
        .filter("n_zone_ids > 1")
        .withColumnRenamed("zone_key", "zone_code")
    )
