"""Working space in the folder that all machines share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pricepanel.runtime.files import get_hadoop_fs_and_path, escape_glob_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_tables: ContextVar[list["ScratchTable"]] = ContextVar("temporary")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the checkpoint directory on the SparkContext if needed, and return its path.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if conf_dir:
        if not current_dir or urlparse(conf_dir).path not in current_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricepanel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table under the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream queries benefit
    from column pruning and accurate size statistics. The table is deleted when the enclosing
    :func:`temporary_tables` block exits, or otherwise when the application ends.
    """
    table = ScratchTable(df, df.sparkSession)
    _scratch_tables.get([]).append(table)
    return table.read()


def materialize_if_cross_session(df: DataFrame, other: DataFrame) -> DataFrame:
    """Materialize ``df`` before a join to ``other`` if their sessions differ, unless it is a plain
    file scan. The join would otherwise compute it under settings that were not tuned for it.
    """
    if df.sparkSession is other.sparkSession or is_file_scan(df):
        return df
    return materialize(df)


@contextmanager
def temporary_tables(*, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block.

    With ``keep_last``, the last table is retained as the block's result.
    """
    tables, outer_tables = [], _scratch_tables.get([])
    token = _scratch_tables.set(tables)
    try:
        yield
        if keep_last:
            outer_tables.append(tables.pop())
    finally:
        _scratch_tables.reset(token)
        for table in tables:
            table.remove()


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a file scan, so is cheap to recompute."""
    return (
        _get_source_node_name(df._jdf.queryExecution().optimizedPlan())
        == "LogicalRelation"
    )


def is_local_relation(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a local relation, so needs no Spark job."""
    return _get_source_node_name(df._jdf.queryExecution().analyzed()) == "LocalRelation"


def _get_source_node_name(plan: JavaObject) -> str:
    while (name := plan.nodeName()) in ("Project", "Filter", "ResolvedHint"):
        plan = plan.child()
    return name


class ScratchFolder:
    """A temporary directory, deleted on context exit or when the application ends."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_scratch_path(spark, label)
        self._system, self._located = get_hadoop_fs_and_path(spark, self.path)
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._located)
        self._system.delete(self._located, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()


class ScratchTable(ScratchFolder):
    """A temporary Parquet table. As a context manager, it returns the table as a DataFrame."""

    def __init__(self, df: DataFrame, spark: SparkSession):
        super().__init__(spark, "scratch")
        self._reader = spark.read.schema(df.schema)
        df.write.parquet(self.path, mode="append")

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self._reader.parquet(escape_glob_path(self.path))

    def __enter__(self) -> DataFrame:
        return self.read()
