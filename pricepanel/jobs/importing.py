"""Ingest raw releases and corrections into stored tables."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from pricepanel.operators.calendar import Calendar
from pricepanel.operators.deliveries import (
    parse_file_periods,
    drop_superseded_files,
    validate_deliveries,
)
from pricepanel.operators.joins import materialise, split_by_membership_filter
from pricepanel.operators.parsing import ORIGIN_COLUMNS, parse_quotes, parse_zones
from pricepanel.operators.quotes import keep_last_per_period, filter_series_quotes
from pricepanel.runtime.session import (
    rebind_to_session,
    read_with_small_splits,
    clone_session,
    run_concurrently,
    create_local_df,
)
from pricepanel.runtime.workspace import ScratchTable
from pricepanel.schema import QUOTATIONS, SERIES_KEY, ZONE_SNAPSHOTS, column_names
from pricepanel.sources.panel import Panel
from pricepanel.sources.releases import LINES_PER_FILE, ReleaseFiles
from pricepanel.sources.stored import Commit, StoredTable

log = logging.getLogger(__name__)

_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARSERS = {"quotes": parse_quotes, "zones": parse_zones}
_STORED_FILE_COLUMNS = ("delivery", "kind", "period", "file_name", "banner_line")


class NoValidDeliveriesError(ValueError):
    """No delivery passed validation, so the stored tables were left unchanged."""


def parse_release_files(releases: ReleaseFiles, kind: str) -> DataFrame:
    """Parse the dated files of one kind, adding a 1-based ``row_no`` within each file."""
    parsed_df = _PARSERS[kind](releases.files, releases.lines([kind]))
    data_columns = [
        column for column in parsed_df.columns if column not in ORIGIN_COLUMNS
    ]
    with_file_name_df = parsed_df.join(
        releases.files.select("file_id", "file_name"), "file_id"
    )
    row_no_expr = f"line_id % {LINES_PER_FILE} AS row_no"
    return with_file_name_df.selectExpr(
        "file_id", "file_name", row_no_expr, *data_columns
    )


def import_deliveries(
    spark: SparkSession,
    folders: Mapping[int, str],
    panel_dir: str,
    add: bool = False,
    names: Mapping[int, str] | None = None,
    commit: Commit | None = None,
) -> Panel:
    """Atomically rebuild the panel's tables from the deliveries that pass validation.

    Each delivery's status is written to the panel's ``deliveries`` table, and rejections are
    logged. If none is valid, :class:`NoValidDeliveriesError` is raised and the stored rows are
    unchanged. For duplicate quotations, those with the higher delivery id count as loaded later.
    Reruns are idempotent, even after an interruption: they replace the tables without
    duplicating rows.

    The ``delivery`` column holds the territory name, which defaults to the folder and can be
    overridden with ``names``. Folders that share a name are *updates*, applied in ascending id
    order: their files supersede the territory's earlier files of the same kind and period. An
    update is rejected entirely unless the territory's resulting files form a valid delivery.
    With ``add``, the import is incremental: each territory starts from the files already in the
    panel, and unaffected periods are neither read nor rewritten.
    """
    if not folders:
        raise NoValidDeliveriesError("nothing was imported: no delivery was given")
    panel = Panel(spark, panel_dir, commit)
    releases = ReleaseFiles(spark, folders)
    is_incremental = add and panel.exists()
    names = {
        key: str((names or {}).get(key, folder))
        for key, folder in sorted(folders.items())
    }
    files_df = parse_file_periods(releases.files).withColumn(
        "delivery", _map_column_values("delivery_id", names)
    )
    all_files_df = files_df
    if is_incremental and panel.files.exists():
        all_files_df = materialise(
            files_df.unionByName(panel.files.read(), allowMissingColumns=True)
        )
    valid_ids = _select_valid_deliveries(all_files_df, names, panel)
    files_df = files_df.filter(col("delivery_id").isin(valid_ids))
    if len(set(map(names.get, valid_ids))) < len(valid_ids):
        files_df = materialise(drop_superseded_files(files_df))
    src_row = col("line_id") + (panel.last_src_row() if is_incremental else 0)

    def parse_table(kind: str, schema: str) -> DataFrame:
        df = _PARSERS[kind](files_df, releases.lines([kind], valid_ids))
        df = df.join(files_df.select("file_id", "delivery"), "file_id")
        return df.withColumn("src_row", src_row).select(
            *column_names(schema), "delivery"
        )

    tables = run_concurrently(
        spark,
        lambda: parse_table("quotes", QUOTATIONS),
        lambda: parse_table("zones", ZONE_SNAPSHOTS),
    )
    (panel.add if is_incremental else panel.replace)(
        *tables, files_df.select(*_STORED_FILE_COLUMNS).coalesce(1)
    )
    return panel


def _map_column_values(column: str, mapping: Mapping) -> Column:
    return map_from_arrays(lit([*mapping]), lit([*mapping.values()]))[col(column)]


def _select_valid_deliveries(
    files: DataFrame, names: Mapping[int, str], panel: Panel
) -> list[int]:
    """Validate the deliveries, write the validation report and return the ids of the valid ones.

    Validation runs in batches: the first folder of every territory, then the second, and so on.
    """
    spark, territory_queues, results, valid_ids = panel.spark, defaultdict(list), [], []
    for delivery_id, name in names.items():
        territory_queues[name].append((name, delivery_id))
    for batch in zip_longest(*territory_queues.values()):
        candidates = dict(filter(None, batch))
        is_in_scope = isnull("delivery_id") | col("delivery_id").isin(
            *valid_ids, *candidates.values()
        )
        batch_files_df = drop_superseded_files(
            files.filter(is_in_scope & col("delivery").isin(*candidates))
        )
        batch_files_df = batch_files_df.withColumn(
            "delivery_id", _map_column_values("delivery", candidates)
        )
        # Add a placeholder file row per folder so that empty deliveries also appear in the report.
        placeholders_df = create_local_df(
            spark, zip(candidates.values()), "delivery_id long"
        )
        batch_report_df = validate_deliveries(
            placeholders_df.unionByName(batch_files_df, True)
        )
        results += batch_report_df.collect()
        valid_ids = [result.delivery_id for result in results if result.status == "ok"]
    report_rows = sorted((*result, names[result.delivery_id]) for result in results)
    report_df = create_local_df(
        spark, report_rows, batch_report_df.schema.add("delivery", "string")
    )
    panel.deliveries.replace(report_df.coalesce(1))
    rejected = {
        result.delivery_id: result.status for result in results if result.status != "ok"
    }
    for delivery_id, status in rejected.items():
        log.warning(
            "refused delivery %s of %s: %s", delivery_id, names[delivery_id], status
        )
    if not valid_ids:
        raise NoValidDeliveriesError(
            f"nothing was imported: no delivery is sound ({rejected})"
        )
    return valid_ids


def upsert_corrections(quotes: DataFrame, folder: str) -> StoredTable:
    """Upsert quotations into the table in ``folder``, which has one row per series and period.

    The row with the highest ``src_row`` is kept and invalid rows are ignored, so upserts are
    idempotent and order-independent. Only the periods in ``quotes`` are read, and only stored rows
    that may match an incoming key are shuffled. A period's partition is rewritten only if a row is
    inserted or updated in it; a no-op upsert creates no new version.
    """
    spark = quotes.sparkSession
    key_columns = (*SERIES_KEY, "period")
    table = StoredTable(spark, folder, partition_by="period")
    valid_df = filter_series_quotes(quotes).select(
        *key_columns, "src_row", "sale_min", "sale_max"
    )
    if not table.notes():
        # Nearly every key is unique, so Spark's default 64 MB partitions would exhaust task memory.
        small_partition_conf = {
            _ADVISORY_PARTITION_SIZE_SETTING: spark.conf.get(
                _ADVISORY_PARTITION_SIZE_SETTING, "16m"
            )
        }
        initial_df = rebind_to_session(
            valid_df, clone_session(spark, small_partition_conf)
        )
        return table.replace_partitions(
            _rebalance_by_period(keep_last_per_period(initial_df))
        )
    with ScratchTable(valid_df, spark) as incoming_df:
        stored_df = read_with_small_splits(
            spark, lambda session: StoredTable(session, folder).read()
        )
        affected_df = stored_df.filter(
            col("period").isin(*Calendar.of(incoming_df).periods)
        )
        key_hash = f"xxhash64({', '.join(key_columns)})"
        candidates_df, unmatched_df = split_by_membership_filter(
            affected_df, key_hash, incoming_df.selectExpr(f"{key_hash} AS key")
        )
        with ScratchTable(
            _get_latest_records(incoming_df, candidates_df), spark
        ) as latest_df:
            changed_periods = Calendar.of(latest_df.filter("is_new")).periods
            if not changed_periods:
                return table
            merged_df = _rebalance_by_period(latest_df.drop("is_new")).unionByName(
                unmatched_df
            )
            return table.replace_partitions(
                merged_df.filter(col("period").isin(*changed_periods))
            )


def _get_latest_records(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each key's highest-``src_row`` row with an ``is_new`` flag. Stored rows win ties."""

    def add_sort_key(df: DataFrame, is_stored: bool) -> DataFrame:
        sort_key = struct(
            col("src_row").alias("number"), lit(is_stored).alias("is_stored")
        )
        return df.withColumn("src_row", when(isnotnull("src_row"), sort_key))

    latest_df = keep_last_per_period(
        add_sort_key(incoming_df, False).unionByName(add_sort_key(stored_df, True))
    )
    is_new = expr("src_row.is_stored IS NOT TRUE")
    return latest_df.withColumns({"src_row": col("src_row.number"), "is_new": is_new})


def _rebalance_by_period(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "period")
