"""Zone queries: the catalog, its version history, and reconciliation against the quotations."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import audits, catalog
from pricepanel.plans.inputs import quotations, valuation_requests, zone_snapshots
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.sources.stored import StoredTable


def town_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones in each town's latest snapshot, numbered in display order."""
    return catalog.list_town_zones(zone_snapshots(spark, data_dir))


def zone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the property types and conditions quoted in each zone's latest period."""
    return catalog.list_zone_types(quotations(spark, data_dir))


def requested_zone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the property types and conditions quoted for each requested town and zone code."""
    requests = valuation_requests(spark, data_dir)
    snapshots = zone_snapshots(spark, data_dir)
    return catalog.list_requested_zone_types(
        requests, snapshots, quotations(spark, data_dir)
    )


def zone_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest snapshot's zones, with cleaned names, and return the stored table."""
    table = StoredTable(spark, out_dir or new_scratch_path(spark, "zone-directory"))
    return table.replace(catalog.zone_directory(zone_snapshots(spark, data_dir))).read()


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the snapshots, with one row per zone version."""
    return catalog.build_zone_history(zone_snapshots(spark, data_dir))


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, per period, zones that appear in the quotations or the snapshot but not both."""
    return audits.reconcile_zones(
        quotations(spark, data_dir), zone_snapshots(spark, data_dir)
    )


def ambiguous_zone_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (town, zone code) keys made ambiguous by duplicate town names or redrawn zones."""
    return audits.find_ambiguous_zone_lookups(quotations(spark, data_dir))
