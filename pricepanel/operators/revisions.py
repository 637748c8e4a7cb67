"""Diff two versions of the stored quotations or zone snapshots.

A corrected release replaces a whole semester without listing its changes, so these operators
detect them. The two versions are unioned and aggregated instead of joined, so a key with many
rows is reduced by map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from pricepanel.operators.quotes import filter_series_quotes
from pricepanel.schema import SERIES_KEY

ZONE_ATTRIBUTE_COLUMNS = (
    "province",
    "town_code",
    "town",
    "band",
    "zone_code",
    "zone_name",
)


def diff_quotations(
    old: DataFrame, new: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the series and periods whose sale range was ``added``, ``withdrawn`` or ``repriced``.

    As in forecasting, each side uses the last valid quotation loaded. A price that becomes invalid
    is therefore withdrawn, and a duplicate row is not a change. ``relative_change`` refers to the
    midpoint. Each group defined by ``group_by`` is compared separately.
    """
    key_columns = [*group_by, "period", *SERIES_KEY]
    combined = _union_old_and_new(
        filter_series_quotes(old),
        filter_series_quotes(new),
        *key_columns,
        "src_row",
        "sale_min",
        "sale_max",
    )
    latest_bounds = [
        expr(
            f"max_by(sale_{bound}, src_row) FILTER (WHERE side = '{side}') AS {side}_{bound}"
        )
        for side in ("old", "new")
        for bound in ("min", "max")
    ]
    change_expr = """CASE WHEN old_min IS NULL THEN 'added' WHEN new_min IS NULL THEN 'withdrawn'
        WHEN old_min != new_min OR old_max != new_max THEN 'repriced' END"""
    diff = (
        combined.groupBy(*key_columns)
        .agg(*latest_bounds)
        .selectExpr(
            *key_columns,
            f"{change_expr} AS change",
            "old_min",
            "old_max",
            "new_min",
            "new_max",
            "(new_min + new_max) / (old_min + old_max) - 1 AS relative_change",
        )
    )
    return diff.filter("change IS NOT NULL")


def diff_zones(
    old: DataFrame, new: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the zones of each period's snapshot that were ``added``, ``withdrawn`` or ``amended``.

    A zone may have several records, and is amended if its set of distinct records differs.
    ``n_dropped`` and ``n_gained`` count the records found on only one side, and ``dropped`` and
    ``gained`` hold the first of them in sort order. Rows with a null zone id are excluded.
    """
    key_columns = [*group_by, "period", "zone_id"]
    combined = _union_old_and_new(
        old, new, *key_columns, *ZONE_ATTRIBUTE_COLUMNS
    ).filter("zone_id IS NOT NULL")
    distinct_records = combined.groupBy(*key_columns, *ZONE_ATTRIBUTE_COLUMNS).agg(
        expr("bool_or(side = 'old') AS in_old"), expr("bool_or(side = 'new') AS in_new")
    )
    change_expr = """CASE WHEN NOT bool_or(in_old) THEN 'added' WHEN NOT bool_or(in_new) THEN 'withdrawn'
        WHEN NOT bool_and(in_old AND in_new) THEN 'amended' END"""
    attributes = struct(*ZONE_ATTRIBUTE_COLUMNS)
    is_dropped = ~col("in_new")
    is_gained = ~col("in_old")
    diff = distinct_records.groupBy(*key_columns).agg(
        expr(change_expr).alias("change"),
        count_if(is_dropped).alias("n_dropped"),
        count_if(is_gained).alias("n_gained"),
        F.min(when(is_dropped, attributes)).alias("dropped"),
        F.min(when(is_gained, attributes)).alias("gained"),
    )
    return diff.filter("change IS NOT NULL")


def _union_old_and_new(old: DataFrame, new: DataFrame, *columns: str) -> DataFrame:
    return old.selectExpr(*columns, "'old' AS side").union(
        new.selectExpr(*columns, "'new'")
    )
