"""Versioned outputs with atomic overwrites: write a new numbered folder, then mark it complete.

Overwriting in place loses the old data if a job fails midway, exposes partial writes to readers,
and cannot read from the table being replaced. Here, readers use the latest complete version.
Restoring an earlier version adds a new one that only references it. Each output must have a single
writer at a time.
"""

import re
import uuid
from collections import deque
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import takewhile
from posixpath import basename, relpath
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricepanel.runtime.files import HadoopFileSystem, escape_glob_path
from pricepanel.runtime.session import create_local_df

_COMPLETE_MARKER = "_COMPLETE.json"
_PREPARED_MARKER = "_PREPARED.json"
_RESTORES_DIR = "_restores"
_VERSION_DIR_PATTERN = re.compile(r"version=(\d+)")


class CommitConflictError(RuntimeError):
    """The change was rejected because another writer modified an output in the meantime."""


class NothingToRollBackError(ValueError):
    """The output has no current version, or that version was not created by a commit."""


class Version(NamedTuple):
    """A version's folder and the metadata (``notes``) stored in its marker file."""

    name: str
    path: str
    notes: dict[str, Any]

    @property
    def number(self) -> int:
        """The 1-based version number. Incomplete versions also take a number."""
        return int(_VERSION_DIR_PATTERN.fullmatch(self.name)[1])

    def needs(self) -> set[str]:
        """Return the names of this version and of the versions whose folders it references."""
        return {
            self.name,
            *(folder.partition("/")[0] for folder in self.notes.get("folders", [])),
        }


class Commit:
    """Context manager that publishes new versions of several outputs atomically.

    Participating outputs only mark their versions as *prepared*, with a reference to the commit's
    manifest in ``folder``. A prepared version becomes visible once that manifest exists, so writing
    it publishes them all. Until then, only readers that are given the commit see the new versions.

    A commit may stay open for hours. If another writer modifies one of its outputs meanwhile, it
    raises :class:`CommitConflictError` on exit and publishes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = f"{folder}/commits/{uuid.uuid4().hex}.json"
        self._spark = spark
        self._folder = str(folder)
        self._files = HadoopFileSystem(spark, str(folder))
        self._live_before: dict[str, int | None] = {}
        self._prepared: list[tuple[str, Version]] = []

    def watch(self, root: str) -> None:
        """Record an output's current version on first access, for conflict detection."""
        if root not in self._live_before:
            self._live_before[root] = VersionStore(self._spark, root).live_number()

    def include(self, root: str, version: Version) -> None:
        """Add a prepared version of a watched output to this commit."""
        self._prepared.append((root, version))

    def __enter__(self) -> "Commit":
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        if exc_type is not None or not self._prepared:
            return
        version_changes = {}
        for root, version in dict(self._prepared).items():
            store = VersionStore(self._spark, root)
            base_number = self._live_before[root]
            if (
                store.live_number() != base_number
                or next(store.history(), 0) > version.number
            ):
                raise CommitConflictError(
                    f"{root} has changed since this commit began; run it again"
                )
            version_changes[relpath(root, self._folder)] = {
                "before": base_number,
                "after": version.number,
            }
        self._files.write_json(self.manifest, version_changes)
        # Give each version its own marker so the output can be copied without the manifest.
        for _, version in self._prepared:
            self._files.write_json(f"{version.path}/{_COMPLETE_MARKER}", version.notes)


def roll_back_commit(
    spark: SparkSession, folder: str, root: str
) -> list[tuple[str, int, int | None]]:
    """Roll back the commit in ``folder`` that created the current version of the output ``root``.

    All its outputs revert atomically to their previous version, or to having none. Nothing is
    copied or deleted, and calling again rolls back the preceding commit. Fails if any of the
    outputs has changed since. Returns ``(name, rolled-back version, restored version)`` per output.
    """
    manifest = VersionStore(spark, root).live_commit()
    if manifest is None:
        raise NothingToRollBackError(f"no commit made the live version of {root}")
    version_changes = HadoopFileSystem(spark, str(folder)).read_json(
        f"{folder}/commits/{manifest}"
    )
    with Commit(spark, folder) as commit:
        stores = {
            name: VersionStore(spark, f"{folder}/{name}", commit=commit)
            for name in version_changes
        }
        for name, store in stores.items():
            if store.live_number() != version_changes[name]["after"]:
                raise CommitConflictError(
                    f"{store.root} has changed since; nothing was taken back"
                )
        for name, store in stores.items():
            store.restore(version_changes[name]["before"])
    return [
        (name, change["after"], change["before"])
        for name, change in version_changes.items()
    ]


class VersionStore:
    """Manages the numbered versions under one folder.

    If ``keep_versions`` is set, this instance deletes versions it wrote itself once none of its
    last ``keep_versions`` versions references them. Nothing else is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep_versions: int | None = None,
        commit: Commit | None = None,
    ):
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._commit = commit
        self._written: list[Version] = []
        self._needed: deque[set[str]] = deque(maxlen=keep_versions)
        if commit:
            commit.watch(self.root)

    def newest(self) -> Version | None:
        """Return the current version, if any: the latest complete one, or the one it restores."""
        return self._resolved(next(self._completed(), None))

    def live_number(self) -> int | None:
        """Return the current version number, if any."""
        version = self.newest()
        return version and version.number

    def live_commit(self) -> str | None:
        """Return the manifest file name of the commit that created the current version, if any."""
        version = self.newest()
        if version is None or not self.files.exists(
            marker := f"{version.path}/{_PREPARED_MARKER}"
        ):
            return None
        return basename(self.files.read_json(marker)[0])

    def history(self) -> Iterator[int]:
        """Return the numbers of the complete versions, newest first."""
        return (version.number for version in self._completed())

    def as_of(self, version_number: int) -> Version | None:
        """Return the version that was current as of ``version_number``, which must be complete."""
        version = self._with_notes(self._version(version_number))
        if version is None:
            raise FileNotFoundError(
                f"{self.root} has no complete version {version_number}"
            )
        return self._resolved(version)

    def restore(self, version_number: int | None) -> None:
        """Restore an earlier version. ``None`` leaves the output with no current version."""
        target = None if version_number is None else self.as_of(version_number)
        with self.adding() as version:
            version.notes[_RESTORES_DIR] = target and target.number

    def begun(self) -> list[Version]:
        """List all versions in order, including incomplete ones, without loading metadata."""
        return list(map(self._version, sorted(self._numbers())))

    def current(self) -> Version:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"nothing complete has been written to {self.root}")
        return version

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current one does not reference."""
        current = self.current()
        referenced = current.needs()
        older_versions = takewhile(
            lambda version: version.name != current.name, self.begun()
        )
        return [
            version.path for version in older_versions if version.name not in referenced
        ]

    @contextmanager
    def adding(self) -> Iterator[Version]:
        """Yield a new version to write to. It becomes current only if the block succeeds."""
        version = self.begin()
        yield version
        self.complete(version)

    def begin(self) -> Version:
        """Allocate a new version, which readers ignore until it is completed."""
        return self._version(max(self._numbers(), default=0) + 1)

    def write(
        self, version: Version, df: DataFrame, partition_by: str | None
    ) -> list[str]:
        """Write ``df`` to a new version and return the folders written."""
        df.write.parquet(version.path, partitionBy=partition_by)
        if partition_by is None:
            return [version.name]
        return [
            f"{version.name}/{partition}"
            for partition in self.files.names(version.path)
        ]

    def complete(self, version: Version) -> None:
        """Mark a version from :meth:`begin` as complete, or as prepared if there is a commit."""
        if self._commit:
            manifest = relpath(self._commit.manifest, version.path)
            self.files.write_json(
                f"{version.path}/{_PREPARED_MARKER}", [manifest, version.notes]
            )
            self._commit.include(self.root, version)
            return
        self.files.write_json(f"{version.path}/{_COMPLETE_MARKER}", version.notes)
        if self._needed.maxlen:
            self._written.append(version)
            self._needed.append(version.needs())
            referenced = set().union(*self._needed)
            for expired in [
                candidate
                for candidate in self._written
                if candidate.name not in referenced
            ]:
                self.files.remove(expired.path)
                self._written.remove(expired)

    def _completed(self) -> Iterator[Version]:
        return filter(None, map(self._with_notes, reversed(self.begun())))

    def _with_notes(self, version: Version) -> Version | None:
        """Return the version with its metadata loaded, or ``None`` if it is incomplete."""
        if self.files.exists(marker := f"{version.path}/{_COMPLETE_MARKER}"):
            return version._replace(notes=self.files.read_json(marker))
        if self.files.exists(marker := f"{version.path}/{_PREPARED_MARKER}"):
            manifest, notes = self.files.read_json(marker)
            is_same_commit = self._commit and basename(manifest) == basename(
                self._commit.manifest
            )
            if is_same_commit or self.files.exists(f"{version.path}/{manifest}"):
                return version._replace(notes=notes)
        return None

    def _resolved(self, version: Version | None) -> Version | None:
        if version is None or _RESTORES_DIR not in version.notes:
            return version
        restored_number = version.notes[_RESTORES_DIR]
        return None if restored_number is None else self.as_of(restored_number)

    def _version(self, version_number: int) -> Version:
        name = f"version={version_number}"
        return Version(name, f"{self.root}/{name}", {})

    def _numbers(self) -> list[int]:
        names = self.files.names(self.root) if self.files.exists(self.root) else []
        matches = map(_VERSION_DIR_PATTERN.fullmatch, names)
        return [int(match[1]) for match in matches if match]


def read_folders(
    spark: SparkSession,
    root: str,
    folders: Collection[str],
    schema_json: dict[str, Any],
) -> DataFrame:
    """Read the given version or partition folders under ``root`` as one DataFrame."""
    schema = StructType.fromJson(schema_json)
    paths = [escape_glob_path(f"{root}/{folder}") for folder in folders]
    if not paths:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*paths).to(schema.toNullable())


class StoredTable:
    """A versioned Parquet table, optionally partitioned by one non-null integer column.

    Each version's marker lists the folders that make up the table, so an update writes only its
    own rows and references existing folders for the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        keep_versions: int | None = None,
        commit: Commit | None = None,
    ):
        self.spark = spark
        self._versions = VersionStore(spark, root, keep_versions, commit)
        self._partition_by = partition_by

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or ``{}`` if the table has not been written."""
        version = self._versions.newest()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        notes = self._versions.current().notes
        return self._read_folders(notes["folders"], notes["schema"])

    def _read_folders(
        self, folders: list[str], schema_json: dict[str, Any]
    ) -> DataFrame:
        return read_folders(self.spark, self._versions.root, folders, schema_json)

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if it does not already exist."""
        if not self.notes():
            with self._versions.adding() as version:
                version.notes.update(schema=schema.jsonValue(), folders=[])

    def replace(self, df: DataFrame, **notes: Any) -> "StoredTable":
        """Overwrite the whole table with ``df``."""
        return self._write(df, [], notes)

    def append(self, df: DataFrame, **notes: Any) -> "StoredTable":
        """Append ``df`` to the table."""
        return self._write(df, self.notes().get("folders", []), notes)

    def replace_partitions(self, df: DataFrame, **notes: Any) -> "StoredTable":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, self.notes().get("folders", []), notes, displace=True)

    def _write(
        self,
        df: DataFrame,
        retained_folders: list[str],
        notes: dict[str, Any],
        displace: bool = False,
    ) -> "StoredTable":
        with self._versions.adding() as version:
            new_folders = self._versions.write(version, df, self._partition_by)
            if displace:
                partitions = set(map(basename, new_folders))
                retained_folders = [
                    folder
                    for folder in retained_folders
                    if basename(folder) not in partitions
                ]
            version.notes.update(
                notes,
                schema=df.schema.jsonValue(),
                folders=retained_folders + new_folders,
            )
        return self
