"""Queries that validate, read and import raw releases."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs.comparing import revised_quotations
from pricepanel.jobs.importing import (
    NoValidDeliveriesError,
    import_deliveries,
    parse_release_files,
)
from pricepanel.operators import deliveries, parsing
from pricepanel.plans.inputs import (
    read_archive,
    get_stable_delivery_names,
    delivery_folders,
    update_folders,
)
from pricepanel.runtime.session import create_local_df
from pricepanel.runtime.workspace import ScratchFolder, new_scratch_path
from pricepanel.sources.archive import parse_archived_file_id, restore_deliveries
from pricepanel.sources.panel import SUMMARY_SCHEMA, Panel
from pricepanel.sources.releases import ReleaseFiles
from pricepanel.sources.stored import StoredTable
from pricepanel.sources.tables import read_table


def file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the semester parsed from each quote and zone file's banner, and its line count."""
    files_df, lines_df = read_archive(spark, data_dir)
    releases_df = deliveries.parse_file_periods(files_df).filter("kind IS NOT NULL")
    return deliveries.count_lines(releases_df, lines_df).select(
        "file_id", "delivery_id", "kind", "year", "semester", "period", "n_lines"
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's validation status: ``ok`` or the first check that failed."""
    return deliveries.validate_deliveries(read_table(spark, data_dir, "release_files"))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the semesters missing from each delivery's quote files, so they can be requested."""
    return deliveries.find_missing_periods(read_table(spark, data_dir, "release_files"))


def duplicate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate semesters within each delivery and flag whether their files are identical."""
    return deliveries.find_duplicate_periods(*read_archive(spark, data_dir))


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed quotations directly from all quote files with a valid period."""
    return _scan_release_files(spark, data_dir, "quotes")


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read zone snapshots directly from all zone files with a valid period."""
    return _scan_release_files(spark, data_dir, "zones")


def union_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union quote files by name, keeping unknown columns, then write and profile the result."""
    files_df, lines_df = read_archive(spark, data_dir)
    header_columns = parsing.count_header_columns(files_df)
    column_mapping = parsing.build_column_mapping(header_columns)
    table = StoredTable(spark, out_dir or new_scratch_path(spark, "stacked-releases"))
    unioned_df = table.replace(
        parsing.union_releases(files_df, lines_df, column_mapping)
    ).read()
    return parsing.profile_columns(unioned_df, header_columns, column_mapping)


def release_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per quote file, what an import would silently skip, pad, truncate or set to null."""
    return parsing.audit_parsing(*read_archive(spark, data_dir))


def import_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the valid deliveries into a stored panel and return a summary per period."""
    panel_dir = out_dir or new_scratch_path(spark, "panel")
    with delivery_folders(spark, data_dir) as folders:
        try:
            panel = import_deliveries(
                spark, folders, panel_dir, names=get_stable_delivery_names(folders)
            )
        except NoValidDeliveriesError:
            return create_local_df(spark, [], SUMMARY_SCHEMA)
    return panel.summary()


def add_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the deliveries, apply later updates, and return a summary per territory and period.

    An update contains new or corrected semesters. The entire update is rejected if it would leave
    its territory with a missing semester, a duplicate semester or an unparseable banner.
    """
    _, panel = _build_panels_before_and_after_updates(spark, data_dir, out_dir)
    if not panel.exists():
        return create_local_df(spark, [], f"delivery_id bigint, {SUMMARY_SCHEMA}")
    return _with_delivery_id(panel.summary("delivery"))


def delivery_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the sale ranges that the territories' updates added, withdrew or repriced.

    Updates resend full semesters without marking the changed rows, so the stored panel is
    diffed against its snapshot from before the updates.
    """
    return _with_delivery_id(
        revised_quotations(
            *_build_panels_before_and_after_updates(spark, data_dir, out_dir)
        )
    )


def _build_panels_before_and_after_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Panel, Panel]:
    panel_dir = out_dir or new_scratch_path(spark, "panel")
    with delivery_folders(spark, data_dir) as folders, suppress(NoValidDeliveriesError):
        import_deliveries(
            spark, folders, panel_dir, names=get_stable_delivery_names(folders)
        )
    panel_before = Panel(spark, panel_dir)
    with update_folders(spark, data_dir) as (folders, names), suppress(
        NoValidDeliveriesError
    ):
        import_deliveries(spark, folders, panel_dir, add=True, names=names)
    return panel_before, Panel(spark, panel_dir)


def _with_delivery_id(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(delivery) AS delivery_id", "* EXCEPT (delivery)")


def _scan_release_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    # The result reads the restored files lazily, so keep them until the application ends.
    restore_dir = f"{ScratchFolder(spark, 'deliveries').path}/restored"
    folders = restore_deliveries(*read_archive(spark, data_dir), restore_dir, [kind])
    parsed_df = parse_release_files(ReleaseFiles(spark, folders), kind)
    return parsed_df.withColumn("file_id", parse_archived_file_id("file_name")).drop(
        "file_name"
    )
