"""Zone catalog: zone listings, change history and the property types quoted in each zone.

"Latest" has three scopes here: the latest snapshot overall for the directory, the latest snapshot
per town for a town's zones, and the latest period per zone for its property types.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count_if,
    equal_null,
    expr,
    lag,
    row_number,
    struct,
    upper,
)

from pricepanel.functions.periods import period_ordinal
from pricepanel.functions.text import clean_zone_name, strip
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.joins import lookup_join, adaptive_lookup_join
from pricepanel.operators.ranking import add_row_numbers
from pricepanel.runtime.workspace import materialize
from pricepanel.schema import ZONE_DESCRIPTION_COLUMNS

_MENU_ORDER = ("band", "zone_code", "zone_id")


def zone_directory(snapshots: DataFrame) -> DataFrame:
    """Deduplicate the zones in the latest snapshot, then clean the town and zone names."""
    return (
        snapshots.filter(Calendar.of(snapshots).among_latest(1))
        .select(*ZONE_DESCRIPTION_COLUMNS, "zone_id")
        .distinct()
        .withColumns({"town": strip("town"), "zone_name": clean_zone_name("zone_name")})
    )


def list_town_zones(snapshots: DataFrame) -> DataFrame:
    """List the zones in each town's latest snapshot, numbered in menu order."""
    return add_row_numbers(
        _get_latest_town_zones(snapshots), ["town_key"], _MENU_ORDER
    ).selectExpr(
        "town_key",
        "int(position)",
        "period",
        "zone_code",
        "band",
        "zone_id",
        "zone_name",
    )


def _get_latest_town_zones(snapshots: DataFrame) -> DataFrame:
    with_town_key = snapshots.filter("town IS NOT NULL").withColumn(
        "town_key", upper("town")
    )
    latest_record = expr("max(struct(period, zone_name)) AS last")
    zones = materialize(
        with_town_key.groupBy("town_key", *_MENU_ORDER).agg(latest_record)
    )
    latest_town_periods = zones.groupBy("town_key").agg(
        F.max("last.period").alias("town_period")
    )
    return (
        adaptive_lookup_join(
            zones, latest_town_periods, ["town_key"], spread_by=_MENU_ORDER
        )
        .filter("last.period = town_period")
        .select("town_key", *_MENU_ORDER, "last.*")
    )


def list_zone_types(quotes: DataFrame) -> DataFrame:
    """List the property types and their conditions quoted in each zone's latest period.

    The first aggregation reduces each zone to one row per type, name and condition, which keeps
    the subsequent window partitions small.
    """
    zone_window = Window.partitionBy("zone_id")
    conditions_sql = "array_join(sort_array(collect_set(cond)), ',')"
    return (
        quotes.filter("zone_id IS NOT NULL")
        .groupBy("zone_id", "type_code", "type_name", "cond")
        .agg(F.max("period").alias("last_quoted"))
        .withColumn("period", F.max("last_quoted").over(zone_window))
        .filter("last_quoted = period")
        .groupBy("zone_id", "period", "type_code")
        .agg(
            F.max("type_name").alias("type_name"),
            expr(f"if(count(cond) > 0, {conditions_sql}, NULL) AS conds"),
        )
        .withColumn(
            "position", row_number().over(zone_window.orderBy("type_name", "type_code"))
        )
        .select("zone_id", "position", "period", "type_code", "type_name", "conds")
    )


def list_requested_zone_types(
    requests: DataFrame, snapshots: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the :func:`list_zone_types` rows for each requested (town, zone code) pair.

    A pair with no property types gets a single row with position 0.
    """
    join_keys = ["town_key", "zone_key"]
    requested = requests.selectExpr(
        "upper(town) AS town_key", "upper(zone_code) AS zone_key"
    )
    zones = (
        _get_latest_town_zones(snapshots)
        .withColumnRenamed("zone_code", "zone_key")
        .groupBy(*join_keys)
        .agg(expr("min(struct(band, zone_id)) AS first"))
    )
    with_zone_id = lookup_join(
        requested.dropna().distinct(), zones, join_keys
    ).selectExpr(*join_keys, "first IS NOT NULL AS found", "first.zone_id")
    return (
        lookup_join(
            with_zone_id, list_zone_types(quotes), ["zone_id"], spread_by=join_keys
        )
        .fillna(0, ["position"])
        .select(
            *join_keys,
            "found",
            "zone_id",
            "position",
            "type_code",
            "type_name",
            "conds",
        )
    )


def build_zone_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of zones.

    Returns one row per zone and run of consecutive semesters with an unchanged description.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("period")
    continues_run = equal_null("state", lag("state").over(zone_window)) & equal_null(
        "ordinal", lag("ordinal").over(zone_window) + 1
    )
    return (
        snapshots.filter("zone_id IS NOT NULL")
        .groupBy("zone_id", "period")
        .agg(F.max(struct(*ZONE_DESCRIPTION_COLUMNS)).alias("state"))
        .withColumn("ordinal", period_ordinal("period"))
        .withColumn("starts_run", ~continues_run)
        .withColumn("run", count_if("starts_run").over(zone_window))
        .select("zone_id", "run", "period", "state.*")
        .groupBy("zone_id", "run", *ZONE_DESCRIPTION_COLUMNS)
        .agg(
            F.min("period").alias("valid_from"),
            F.max("period").alias("valid_to"),
            bool_or(Calendar.of(snapshots).among_latest(1)).alias("is_current"),
        )
        .select(
            "zone_id", "valid_from", "valid_to", *ZONE_DESCRIPTION_COLUMNS, "is_current"
        )
    )
