"""Row-level preparation of quotations, shared by training, forecasting and valuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log, max_by, struct, xxhash64

from pricepanel.functions.prices import is_valid_range, midpoint
from pricepanel.schema import CATEGORIES, SERIES_KEY, UNKNOWN


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotations with a valid sale range. Equal bounds are valid; null bounds are not."""
    return quotes.filter(is_valid_range())


def fill_categories(
    quotes: DataFrame, columns: Sequence[str] = CATEGORIES, fill_value: str = UNKNOWN
) -> DataFrame:
    """Fill null categories with a placeholder, so they group and join like any other value."""
    return quotes.fillna(
        fill_value, [column for column in columns if column in quotes.columns]
    )


def filter_series_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the valid quotations that belong to a series, and fill their null categories."""
    return fill_categories(filter_valid_quotes(quotes).filter("zone_id IS NOT NULL"))


def filter_requestable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the valid quotations that a request can resolve to. Only null conditions are filled."""
    requestable = filter_valid_quotes(quotes).filter(
        "zone_id IS NOT NULL AND type_code IS NOT NULL"
    )
    return fill_categories(requestable, ["cond"])


def add_log_measures(quotes: DataFrame) -> DataFrame:
    """Add the logs of a valid range's bounds and midpoint, and its log-scale width."""
    return quotes.withColumns(
        {
            "log_min": log("sale_min"),
            "log_mid": log(midpoint()),
            "log_max": log("sale_max"),
            "log_width": expr("ln(sale_max) - ln(sale_min)"),
        }
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series.

    Zone ids share long prefixes, which makes them slow to sort. Leading with a hash of the series
    key lets the sort distinguish series by numeric comparison.
    """
    return Window.partitionBy(xxhash64(*SERIES_KEY), *SERIES_KEY)


def latest_row_struct(*columns: str) -> Column:
    """Aggregate a group to its latest row: a struct of ``period``, ``src_row`` and ``columns``."""
    return F.max(struct("period", "src_row", *columns))


def keep_last_per_period(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotations by series and period, keeping the last one loaded."""
    key_columns = (*SERIES_KEY, "period")
    value_columns = [column for column in quotes.columns if column not in key_columns]
    return quotes.groupBy(*key_columns).agg(
        *(max_by(column, "src_row").alias(column) for column in value_columns)
    )
