"""Versioned panel storage: quotations and zone snapshots by period, plus period split labels.

Each update writes new folders alongside the existing ones, then a single *manifest* that lists the
folders of every table. Readers use the latest manifest, so updates are atomic.
Earlier manifests are retained, so previous versions can be read, compared or restored.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnull, lit

from pricepanel.functions.prices import is_valid_range
from pricepanel.operators.calendar import Calendar, count_by_period, temporal_split
from pricepanel.operators.joins import broadcast_if_small
from pricepanel.runtime.session import run_concurrently, create_local_df
from pricepanel.sources.stored import (
    Commit,
    CommitConflictError,
    StoredTable,
    VersionStore,
    read_folders,
)

SUMMARY_SCHEMA = """
    period int, n_quotes bigint, n_zones bigint, n_valid bigint, sum_sale_min double,
    split string"""
HISTORY_SCHEMA = """
    version int, restores int, n_periods int, first_period int, last_period int,
    rewritten_periods array<int>"""

# Table name -> partition column (None if unpartitioned).
_TABLE_PARTITION_COLUMNS = {
    "quotations": "period",
    "zone_snapshots": "period",
    "splits": None,
    "files": None,
}
_DELIVERY_PERIOD_KEY = ["delivery", "period"]


class PanelConflictError(CommitConflictError):
    """The update was rejected because another writer modified the panel after it was opened."""


@dataclass(frozen=True)
class PanelTable:
    """An immutable snapshot of one table in a manifest. Writes return a new instance."""

    spark: SparkSession
    root: str
    partition_by: str | None
    schema: dict[str, Any] | None = None
    folders: Collection[str] = ()

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.schema is not None

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"nothing complete has been written to {self.root}")
        return read_folders(self.spark, self.root, self.folders, self.schema)

    def of_periods(self, periods: Collection[int]) -> "PanelTable":
        """Prune the table to ``periods``, so reads do not even list the other partitions."""
        partitions = {f"period={period}" for period in periods}
        return replace(
            self,
            folders=[
                folder for folder in self.folders if basename(folder) in partitions
            ],
        )

    def periods(self) -> list[int]:
        """Return the periods that have rows, using only the manifest."""
        return _parse_partition_periods(self.folders)

    def periods_unlike(self, other: "PanelTable") -> list[int]:
        """Return the periods whose files differ in version ``other``. The rest are identical."""
        return _parse_partition_periods(set(self.folders) ^ set(other.folders))

    def rewritten(
        self, df: DataFrame, periods: Collection[int] | None = None
    ) -> "PanelTable":
        """Write ``df`` and return a table in which it replaces ``periods`` (default: all)."""
        store = VersionStore(self.spark, self.root)
        new_folders = store.write(store.begin(), df, self.partition_by)
        overwritten = self if periods is None else self.of_periods(periods)
        retained_folders = [
            folder for folder in self.folders if folder not in overwritten.folders
        ]
        return replace(
            self, schema=df.schema.jsonValue(), folders=retained_folders + new_folders
        )


def _parse_partition_periods(folders: Collection[str]) -> list[int]:
    return sorted({int(basename(folder).removeprefix("period=")) for folder in folders})


class Panel:
    """A snapshot of the tables under one folder, as of opening or this instance's last update.

    Partitioning by period lets forecasting skip old history. ``files`` lists the ingested release
    files, and ``deliveries`` reports on the last import, even if it was rejected.
    If ``commit`` is given, updates are published atomically with that commit's other outputs. Pass
    a ``version`` from :meth:`history` to open that version instead of the current one.
    """

    quotations: PanelTable
    zone_snapshots: PanelTable
    splits: PanelTable
    files: PanelTable

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        commit: Commit | None = None,
        version: int | None = None,
    ):
        self.spark, self._folder = spark, folder
        self.deliveries = StoredTable(spark, f"{folder}/deliveries")
        self._manifests = VersionStore(spark, f"{folder}/manifest", commit=commit)
        self._open(version)

    def exists(self) -> bool:
        """Return whether quotations have been stored."""
        return self.quotations.exists()

    def replace(
        self, quotes: DataFrame, snapshots: DataFrame, files: DataFrame | None = None
    ) -> None:
        """Overwrite the quotations, the zone snapshots and the list of their source ``files``."""
        empty_files_table = replace(self.files, schema=None, folders=[])
        self._change(
            lambda: self._labelled(quotes),
            lambda: {"zone_snapshots": self.zone_snapshots.rewritten(snapshots)},
            lambda: {
                "files": (
                    empty_files_table if files is None else self.files.rewritten(files)
                )
            },
        )

    def add(self, quotes: DataFrame, snapshots: DataFrame, files: DataFrame) -> None:
        """Load the rows of ``files``, replacing those with the same delivery, kind and period.

        An empty file therefore deletes the matching rows. Other periods are not rewritten.
        """

        def merge_with_existing(
            kind: str, df: DataFrame, table: PanelTable
        ) -> tuple[DataFrame, tuple]:
            incoming_keys = broadcast_if_small(
                files.filter(col("kind") == kind).select(*_DELIVERY_PERIOD_KEY)
            )
            periods = Calendar.of(incoming_keys).periods
            if table.exists():
                existing_df = table.of_periods(periods).read()
                if "delivery" in existing_df.columns:
                    existing_df = existing_df.join(
                        incoming_keys, _DELIVERY_PERIOD_KEY, "left_anti"
                    )
                df = df.unionByName(existing_df, allowMissingColumns=True)
            return df, periods

        zones, all_files = self.zone_snapshots, files
        if self.files.exists():
            all_files = files.unionByName(
                self.files.read().join(
                    files, [*_DELIVERY_PERIOD_KEY, "kind"], "left_anti"
                )
            )
        self._change(
            lambda: self._labelled(
                *merge_with_existing("quotes", quotes, self.quotations)
            ),
            lambda: {
                "zone_snapshots": zones.rewritten(
                    *merge_with_existing("zones", snapshots, zones)
                )
            },
            lambda: {"files": self.files.rewritten(all_files)},
        )

    def replace_quotations(self, quotes: DataFrame) -> None:
        """Overwrite the stored quotations with ``quotes`` and recompute the split labels."""
        self._change(lambda: self._labelled(quotes))

    def load_periods(self, quotes: DataFrame) -> None:
        """Overwrite the periods present in ``quotes`` and recompute all split labels."""
        self._change(lambda: self._labelled(quotes, Calendar.of(quotes).periods))

    def last_src_row(self) -> int:
        """Return the highest stored ``src_row``, or 0 if there is none."""
        return self.quotations.read().agg(F.max("src_row")).first()[0] or 0

    def calendar(self) -> Calendar:
        """Return the calendar of stored periods without scanning the quotations."""
        return Calendar.of(self.splits.read())

    def labelled_quotations(self) -> DataFrame:
        """Return the stored quotations joined with their ``split`` label."""
        return self.quotations.read().join(self._labels(), "period")

    def summary(self, *group_cols: str) -> DataFrame:
        """Return summary statistics grouped by ``group_cols`` and period."""
        quotes = self.quotations.read().select(
            *group_cols,
            "period",
            "sale_min",
            is_valid_range().alias("valid"),
            lit(1).alias("quoted"),
        )
        combined_df = quotes.unionByName(
            self.zone_snapshots.read().select(*group_cols, "period"), True
        )
        totals = combined_df.groupBy(*group_cols, "period").agg(
            count("quoted").alias("n_quotes"),
            count_if(isnull("quoted")).alias("n_zones"),
            count_if("valid").alias("n_valid"),
            F.sum("sale_min").alias("sum_sale_min"),
        )
        return totals.join(self._labels(), "period", "left").select(
            *totals.columns, "split"
        )

    def split_changes(self, previous_splits: DataFrame) -> DataFrame:
        """Return each period's totals with its current label and its ``previous_splits`` label."""
        totals = (
            self.labelled_quotations()
            .groupBy("period", "split")
            .agg(count("*").alias("n_rows"), F.sum("sale_min").alias("sum_sale_min"))
        )
        previous_labels = previous_splits.selectExpr("period", "split AS split_before")
        return totals.join(previous_labels, "period", "left").selectExpr(
            "period", "n_rows", "sum_sale_min", "split_before", "split AS split_after"
        )

    def versions(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        return sorted(self._manifests.history())

    def as_of(self, version: int) -> "Panel":
        """Return the panel as of the given version."""
        return Panel(self.spark, self._folder, version=version)

    def history(self) -> DataFrame:
        """Return one row per version: its quotation period range, the version it ``restores`` (if
        any), and the quotation or zone periods rewritten or dropped since the previous version.
        """
        rows, folders = [], set()
        for version in self.versions():
            panel, previous_folders = self.as_of(version), folders
            folders = {
                f"{name}/{folder}"
                for name in ("quotations", "zone_snapshots")
                for folder in getattr(panel, name).folders
            }
            source_version = panel._manifest and panel._manifest.number
            periods = panel.quotations.periods()
            period_stats = (
                len(periods),
                min(periods, default=None),
                max(periods, default=None),
            )
            restored_version = None if source_version == version else source_version
            rows.append(
                (
                    version,
                    restored_version,
                    *period_stats,
                    _parse_partition_periods(folders ^ previous_folders),
                )
            )
        return create_local_df(self.spark, rows, HISTORY_SCHEMA)

    def restore(self, version: int) -> None:
        """Atomically restore all tables to an earlier version without copying data.

        Raises ``FileNotFoundError`` if any of that version's folders have been cleaned up.
        """
        target_panel = self.as_of(version)
        for table in (getattr(target_panel, name) for name in _TABLE_PARTITION_COLUMNS):
            for path in (f"{table.root}/{folder}" for folder in table.folders):
                if not self._manifests.files.exists(path):
                    raise FileNotFoundError(
                        f"version {version} cannot be restored without {path}"
                    )
        self._require_unchanged()
        self._manifests.restore(version)
        self._open(version)

    def superseded(self) -> list[str]:
        """Return the paths of table versions that the current manifest does not reference.

        Deleting them makes earlier panel versions unrecoverable.
        """
        self._require_unchanged()
        unreferenced_paths = []
        for table in (getattr(self, name) for name in _TABLE_PARTITION_COLUMNS):
            referenced = {folder.partition("/")[0] for folder in table.folders}
            versions = VersionStore(self.spark, table.root).begun()
            unreferenced_paths += [
                version.path for version in versions if version.name not in referenced
            ]
        return unreferenced_paths

    def _open(self, version: int | None) -> None:
        manifests = self._manifests
        self._manifest = (
            manifests.newest() if version is None else manifests.as_of(version)
        )
        for name, partition_by in _TABLE_PARTITION_COLUMNS.items():
            table_metadata = self._manifest.notes[name] if self._manifest else {}
            table = PanelTable(
                self.spark, f"{self._folder}/{name}", partition_by, **table_metadata
            )
            setattr(self, name, table)

    def _require_unchanged(self) -> None:
        if self._manifests.newest() != self._manifest:
            raise PanelConflictError(
                f"{self._manifests.root} has changed; open the panel again"
            )

    def _labels(self) -> DataFrame:
        """Return the split labels with a broadcast hint, as there is only one row per period."""
        return broadcast(self.splits.read().select("period", "split"))

    def _labelled(
        self, quotes: DataFrame, periods: Collection[int] | None = None
    ) -> dict[str, PanelTable]:
        """Write the quotations for ``periods`` (default: all) and recompute all split labels.

        Other periods are neither rewritten nor read, since the split table has their row counts.
        """
        table = self.quotations.rewritten(quotes, periods)
        if periods is None or not self.exists():
            counts = count_by_period(table.read())
        else:
            counts = count_by_period(table.of_periods(periods).read())
            unchanged_counts = self.splits.read().filter(~col("period").isin(*periods))
            counts = counts.union(unchanged_counts.select(*counts.columns))
        return {
            "quotations": table,
            "splits": self.splits.rewritten(temporal_split(counts)),
        }

    def _change(self, *writers: Callable[[], dict[str, PanelTable]]) -> None:
        """Run the writers concurrently, then publish their tables in a single manifest."""
        tables = {name: getattr(self, name) for name in _TABLE_PARTITION_COLUMNS}
        for updated_tables in run_concurrently(self.spark, *writers):
            tables.update(updated_tables)
        self._require_unchanged()
        with self._manifests.adding() as manifest:
            for name, table in tables.items():
                manifest.notes[name] = {
                    "schema": table.schema,
                    "folders": list(table.folders),
                }
        self._manifest = manifest
        vars(self).update(tables)
