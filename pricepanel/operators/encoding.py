"""Categorical features: target encoding for high cardinality, ordinal encoding for low."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from pricepanel.operators.joins import (
    find_hot_keys_per_join,
    lookup_join,
    try_broadcast,
)
from pricepanel.operators.quotes import add_log_measures
from pricepanel.operators.ranking import add_row_numbers
from pricepanel.schema import CATEGORIES

# Maps columns whose cardinality is too high for tree splits to their target-encoded features.
ENCODED_COLUMNS = {"town_code": "te_town", "zone_id": "te_zone"}
_OVERALL_KEY = "overall"

# Skewed town and zone keys are salted with whichever of these columns the input has.
_SALT_COLUMNS = ("src_row", "zone_id", "year", "semester", *CATEGORIES)


def fit_target_encoding(train: DataFrame) -> DataFrame:
    """Compute the unsmoothed mean log midpoint of valid training quotes per town and per zone.

    An extra row holds the global mean, which includes quotes with no town or zone.
    """
    stack_args = ", ".join(f"'{column}', {column}" for column in ENCODED_COLUMNS)
    stack_sql = f"stack({len(ENCODED_COLUMNS) + 1}, {stack_args}, '{_OVERALL_KEY}', '') AS (feature, category)"
    return (
        add_log_measures(train)
        .groupBy(*ENCODED_COLUMNS)
        .agg(count("*").alias("n"), F.sum("log_mid").alias("total"))
        .selectExpr(stack_sql, "n", "total")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.sum("n").alias("n_rows"), expr("sum(total) / sum(n) AS mean_log_mid"))
    )


@dataclass(frozen=True)
class TargetEncoding:
    """The materialized output of :func:`fit_target_encoding` and its default, the global mean."""

    table: DataFrame
    default: float | None

    @classmethod
    def of(cls, table: DataFrame) -> "TargetEncoding":
        """Build an encoding from a fitted table, using its global mean as the default."""
        overall_rows = table.filter(col("feature") == _OVERALL_KEY).collect()
        return cls(table, overall_rows[0].mean_log_mid if overall_rows else None)

    def categories(self) -> DataFrame:
        """Return the town and zone encodings with an added ``default_log_mid`` column."""
        default = lit(self.default).cast("double")
        return self.table.filter(col("feature") != _OVERALL_KEY).withColumn(
            "default_log_mid", default
        )


def apply_target_encoding(quotes: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """Add ``te_town``, ``te_zone`` and ``zone_seen``, which is false if ``te_zone`` is the default.

    The encoding table grows with the number of zones. When it is too large to broadcast, the joins
    are salted, since a single city can account for most of the quotes.
    """
    lookup_df = try_broadcast(encoding.table.drop("n_rows"))
    hot_keys_per_join = [[] for _ in ENCODED_COLUMNS]
    salt_columns = []
    if lookup_df is None:
        lookup_df = encoding.table
        hot_keys_per_join = find_hot_keys_per_join(
            quotes, [[column] for column in ENCODED_COLUMNS]
        )
        salt_columns = [column for column in _SALT_COLUMNS if column in quotes.columns]
    encoded = quotes
    for column, hot_keys in zip(ENCODED_COLUMNS, hot_keys_per_join):
        column_encoding = lookup_df.filter(col("feature") == column)
        means = column_encoding.selectExpr(
            f"category AS {column}", f"mean_log_mid AS {ENCODED_COLUMNS[column]}"
        )
        encoded = lookup_join(
            encoded, means, [column], spread_by=salt_columns, hot=hot_keys
        )
    imputed = {
        feature: coalesce(feature, lit(encoding.default))
        for feature in ENCODED_COLUMNS.values()
    }
    return encoded.withColumn("zone_seen", isnotnull("te_zone")).withColumns(imputed)


def encode_categories(training: DataFrame, forecast: DataFrame) -> DataFrame:
    """Count each category in both DataFrames and assign zero-based codes to those in training.

    A category that appears only in ``forecast`` gets a null ``code`` and is scored as missing.
    """
    combined = training.select(*CATEGORIES, lit(True).alias("trains")).union(
        forecast.select(*CATEGORIES, lit(False))
    )
    category_counts = (
        combined.unpivot("trains", list(CATEGORIES), "feature", "category")
        .groupBy("feature", "category")
        .agg(
            expr("count_if(trains) AS n_training"),
            expr("count_if(NOT trains) AS n_forecast"),
        )
        .withColumn("known", expr("n_training > 0"))
    )
    numbered = add_row_numbers(category_counts, ["feature", "known"], ["category"])
    code_sql = "if(known, int(position) - 1, NULL) AS code"
    return numbered.selectExpr(
        "feature", "category", code_sql, "n_training", "n_forecast"
    )
