"""Publish and load the catalogue of available zones, property types and conditions."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pricepanel.operators.catalog import list_town_zones, list_zone_types
from pricepanel.operators.estimates import (
    build_condition_options,
    build_estimate_facets,
    zone_options,
)
from pricepanel.operators.joins import lookup_join
from pricepanel.runtime.files import escape_glob_path
from pricepanel.runtime.session import run_concurrently
from pricepanel.schema import column_names
from pricepanel.sources.edition import Edition
from pricepanel.sources.panel import Panel
from pricepanel.sources.stored import VersionStore

LISTING_SCHEMA = """
    town_key string, zone_position int, zone_code string, band string, zone_id string,
    zone_name string, type_position int, quoted_period int, type_code string, type_name string,
    conds string, n_estimates bigint"""


@dataclass(frozen=True)
class Catalog:
    """The published tables: zones per town, types per zone, and options for three app menus."""

    zones: DataFrame
    types: DataFrame
    facets: DataFrame
    zone_options: DataFrame
    condition_options: DataFrame

    def listing(self, estimates_df: DataFrame) -> DataFrame:
        """Return one row per listed zone and property type, with its number of estimates.

        A zone with no types gets a single row with ``type_position`` 0.
        """
        join_keys = ["zone_id", "type_code"]
        counts_df = estimates_df.groupBy(*join_keys).agg(
            count("*").alias("n_estimates")
        )
        types_df = self.types.join(counts_df, join_keys, "left").withColumnsRenamed(
            {"position": "type_position", "period": "quoted_period"}
        )
        zones_df = self.zones.withColumnRenamed("position", "zone_position")
        listing_df = lookup_join(
            zones_df, types_df, ["zone_id"], spread_by=["town_key", "zone_position"]
        )
        return listing_df.fillna(0, ["type_position", "n_estimates"]).select(
            *column_names(LISTING_SCHEMA)
        )


def publish_catalog(panel: Panel, edition: Edition, folder: str) -> Catalog:
    """Atomically replace all catalogue tables in ``folder``, leaving panel and edition as is."""
    spark = edition.estimates.sparkSession
    table_builders = {
        "zones": lambda: list_town_zones(panel.zone_snapshots.read()),
        "types": lambda: list_zone_types(panel.quotations.read()),
        "facets": lambda: build_estimate_facets(edition.estimates),
        "zone_options": lambda: zone_options(edition.estimates, edition.directory),
        "condition_options": lambda: build_condition_options(edition.estimates),
    }
    with VersionStore(spark, folder).adding() as version:

        def write_table(name: str) -> None:
            table_builders[name]().write.parquet(f"{version.path}/{name}")

        run_concurrently(
            spark, *(partial(write_table, name) for name in table_builders)
        )
    return load_catalog(spark, folder)


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Load the latest catalogue published to ``folder``."""
    path = escape_glob_path(VersionStore(spark, folder).current().path)
    return Catalog(
        *(spark.read.parquet(f"{path}/{table.name}") for table in fields(Catalog))
    )
