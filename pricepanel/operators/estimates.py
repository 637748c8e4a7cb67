"""The published estimates table and the app menus and lookups derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from pricepanel.functions.periods import period_label
from pricepanel.functions.prices import property_value, whole_price
from pricepanel.functions.text import strip
from pricepanel.operators.joins import find_hot_keys, lookup_join
from pricepanel.operators.ranking import add_row_numbers
from pricepanel.runtime.workspace import materialize
from pricepanel.schema import (
    CONDITIONS,
    DEFAULT_CONDITION,
    ESTIMATE_COLUMNS,
    SERIES_KEY,
)

MENU_PATH = ("town", "zone_code", "type_name")

# Separators between a zone's code, band and name in its menu label.
BAND_SEPARATOR = " — fascia "
NAME_SEPARATOR = " — "


def trim_display_names(series: DataFrame) -> DataFrame:
    """Trim whitespace from the columns displayed in menus."""
    return series.withColumns({column: strip(column) for column in MENU_PATH})


def build_estimate_table(scored: DataFrame) -> DataFrame:
    """Select the published columns of scored series, with estimates in whole currency units."""
    return trim_display_names(scored).select(
        "town",
        "zone_code",
        "zone_id",
        "band",
        "type_code",
        "type_name",
        "cond",
        *(whole_price(column).alias(column) for column in ESTIMATE_COLUMNS),
        period_label("last_period").alias("last_period"),
        "last_min",
        "last_max",
    )


def diff_editions(
    old: DataFrame, new: DataFrame, threshold_percent: int = 10
) -> DataFrame:
    """Return the series that ``appeared``, ``vanished`` or ``moved`` between two editions.

    A series has moved if its midpoint rose or fell by more than ``threshold_percent`` of the old
    value. Names come from the new edition, or from the old one if the series was removed. A rename
    alone does not count as a change.
    """
    record = struct(*MENU_PATH, "last_period", "est_mid")
    editions = old.select(*SERIES_KEY, record.alias("old")), new.select(
        *SERIES_KEY, record.alias("new")
    )
    exceeds_threshold = (
        f"abs(new.est_mid - old.est_mid) * 100 > old.est_mid * {threshold_percent}"
    )
    change_type = f"""CASE WHEN old IS NULL THEN 'appeared' WHEN new IS NULL THEN 'vanished'
        WHEN {exceeds_threshold} THEN 'moved' END"""
    diff = (
        editions[0]
        .join(editions[1], list(SERIES_KEY), "full")
        .selectExpr(
            *SERIES_KEY,
            f"{change_type} AS change",
            *(f"coalesce(new, old).{column} AS {column}" for column in MENU_PATH),
            "old.last_period AS old_last_period",
            "new.last_period AS new_last_period",
            "old.est_mid AS old_mid",
            "new.est_mid AS new_mid",
            "try_divide(new.est_mid - old.est_mid, old.est_mid) AS relative_change",
        )
    )
    return diff.filter("change IS NOT NULL")


def lookup_estimates(selections: DataFrame, estimates: DataFrame) -> DataFrame:
    """Look up the exactly matching estimate for each selection and scale it by the area.

    Towns with the same name can produce multiple matches. Ties are broken by the lowest zone id,
    then the lowest type code.
    """
    join_keys = [*MENU_PATH, "cond"]
    result_columns = (
        "zone_id",
        "type_code",
        *ESTIMATE_COLUMNS,
        "last_period",
        "last_min",
        "last_max",
    )
    deduplicated = estimates.groupBy(*join_keys).agg(
        F.min(struct(*result_columns)).alias("match")
    )
    hot_keys = find_hot_keys(selections, join_keys)
    return (
        lookup_join(
            selections,
            deduplicated,
            join_keys,
            spread_by=["selection_id"],
            hot=hot_keys,
        )
        .selectExpr("selection_id", "match IS NOT NULL AS found", "match.*", "area")
        .withColumns(property_value(expr("area > 0")))
        .drop("area")
    )


def build_estimate_facets(estimates: DataFrame) -> DataFrame:
    """Build the town menu and the property type menu for each town and zone."""
    facet_counts = estimates.dropna(subset=MENU_PATH).groupBy(*MENU_PATH).count()
    facets = materialize(facet_counts)
    towns = add_row_numbers(facets.select("town").distinct(), [], ["town"])
    type_window = Window.partitionBy("town", "zone_code").orderBy("type_name")
    ranked = facets.withColumn("type_position", row_number().over(type_window))
    joined = lookup_join(
        ranked,
        towns,
        ["town"],
        spread_by=MENU_PATH,
        hot=find_hot_keys(facets, ["town"]),
    )
    return joined.selectExpr(
        *MENU_PATH,
        "int(position) AS town_position",
        "type_position",
        "count AS n_estimates",
    )


def zone_options(estimates: DataFrame, directory: DataFrame) -> DataFrame:
    """Build each town's menu of zones that have estimates, labelled with code, band and name."""
    sort_columns = ["band", "zone_code", "zone_id"]
    zones = (
        estimates.select("town", *sort_columns)
        .dropna(subset=["town", "zone_code"])
        .distinct()
    )
    zone_names = directory.groupBy("town", "zone_id").agg(
        expr("nullif(max(zone_name), '') AS name")
    )
    code_and_band = concat_ws(BAND_SEPARATOR, "zone_code", "band")
    return lookup_join(
        add_row_numbers(zones, ["town"], sort_columns), zone_names, ["town", "zone_id"]
    ).select(
        "town",
        col("position").cast("int"),
        "zone_code",
        "band",
        "zone_id",
        concat_ws(NAME_SEPARATOR, code_and_band, "name").alias("label"),
    )


def build_condition_options(estimates: DataFrame) -> DataFrame:
    """Build the condition menu per town, zone and type, best to worst, and flag the default."""
    available_conditions = F.filter(
        lit(list(CONDITIONS)), lambda cond: array_contains("quoted", cond)
    )
    is_default = when(
        array_contains("quoted", DEFAULT_CONDITION), col("cond") == DEFAULT_CONDITION
    ).otherwise(expr("place = 0"))
    return (
        estimates.dropna(subset=MENU_PATH)
        .filter(col("cond").isin(*CONDITIONS))
        .groupBy(*MENU_PATH)
        .agg(collect_set("cond").alias("quoted"))
        .select("*", posexplode(available_conditions).alias("place", "cond"))
        .select(
            *MENU_PATH,
            "cond",
            expr("place + 1 AS position"),
            is_default.alias("is_default"),
        )
    )
