"""Spark session configuration, with helpers for partition sizing and concurrent actions."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Lets training permanently exclude the workers' imported libraries from garbage collection.
FREEZE_IMPORTS_SETTING = "spark.pricepanel.freezeWorkerImports"

# Quotations take about 12 bytes per row in Parquet, and 15 times that in memory during grouping.
MAX_SPLIT_BYTES = 8 * 2**20

# Performance and resource tuning only; none of these settings affects results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A panel has one partition per semester, too few to justify a job for each file listing.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs generate more classes than the default cache size of 100, which causes recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training runs hundreds of short tasks, and TCP delayed ACKs add latency to each.
    "spark.python.unix.domain.socket.enabled": "true",
    # Garbage collection and releasing memory to the OS after each task also slow them down.
    FREEZE_IMPORTS_SETTING: "true",
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(24 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(48 * 2**20),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("pricepanel").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, so that they do not affect other queries."""
    session = spark.newSession()
    # ``getOrCreate`` on an existing session may have added settings that ``conf.set`` rejects.
    set_jvm_conf = session._jsparkSession.sessionState().conf().setConfString
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        set_jvm_conf(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to ``spark``. File splits still follow the original session's config."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files using ``read``, with input splits capped at about ``MAX_SPLIT_BYTES``.

    Spark's default allows splits of up to 128 MB. Row groups are never split.
    """
    df = read(spark)
    sql_conf = spark._jsparkSession.sessionState().conf()
    if sql_conf.filesMaxPartitionBytes() <= MAX_SPLIT_BYTES:
        return df
    if not df.isStreaming:
        if df._jdf.queryExecution().analyzed().stats().sizeInBytes() <= MAX_SPLIT_BYTES:
            return df
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(MAX_SPLIT_BYTES // 32),
    }
    return rebind_to_session(read(clone_session(spark, overrides)), spark)


def with_small_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Size downstream shuffle partitions to hold about half an input split each.

    A session's shuffle partition count is fixed, so partitions grow with the input. If the count
    is too low for the size of its sources, the DataFrame is rebound to a cloned session with a
    higher one. Derived DataFrames inherit that session, unless this one is the right side of a
    join or union.
    """
    if rows.isStreaming:
        return rows
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    known_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    num_partitions = math.ceil(2 * known_bytes / MAX_SPLIT_BYTES)
    if num_partitions <= sql_conf.numShufflePartitions():
        return rows
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        advisory_key: rows.sparkSession.conf.get(advisory_key, None)
        or str(2 * MAX_SPLIT_BYTES),
    }
    return rebind_to_session(rows, clone_session(rows.sparkSession, overrides))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], None]]:
    """Yield a function that submits an action to a background thread.

    Each call first waits for the previous action and re-raises any exception from it, as does
    exiting the context.
    """
    futures = []
    with ThreadPoolExecutor(1) as pool:

        def submit(action: Callable[[], Any]) -> None:
            if futures:
                futures.pop().result()
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))

        yield submit
        if futures:
            futures.pop().result()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from in-memory metadata, using Arrow to avoid running Spark tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    table = pa.table(
        dict(zip(struct.names, map(list, columns))), to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
