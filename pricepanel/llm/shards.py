"""Partition rows into bounded-size shards and stream each shard through a Python function."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.llm.arrays import run_bounds
from pricepanel.llm.shipping import ship_library
from pricepanel.operators.joins import MAX_SALTS, lookup_join, get_shuffle_partitions
from pricepanel.runtime.workspace import materialize, temporary_tables

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_BATCH = 512
_MIN_HOT_KEY_ROWS = 64


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage with shuffle file cleanup enabled.

    Without cleanup, shuffle files accumulate across an operator's steps even though they are
    never read again.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def settle_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a step and delete its intermediate tables."""
    with temporary_tables(keep_last=True):
        return settle(step())


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join materialized ``facts_df`` to ``lookup_df``, salting each key by its row count.

    A key is hot if it would fill half a partition. At most ``MAX_SALTS`` hot keys are therefore
    collected to the driver, and at most twice that many copies of their lookup rows are made.
    """
    rows_per_salt = max(
        facts_df.count() // min(2 * get_shuffle_partitions(facts_df), MAX_SALTS) + 1,
        _MIN_HOT_KEY_ROWS,
    )
    key_hash_sql = f"xxhash64({', '.join(join_keys)})"
    hot_keys = (
        facts_df.groupBy(expr(key_hash_sql))
        .count()
        .where(col("count") > rows_per_salt)
        .collect()
    )
    salt_map_sql = ", ".join(
        f"{key}L, {math.ceil(count / rows_per_salt)}"
        for key, count in hot_keys or [(0, 1)]
    )
    num_salts = expr(f"coalesce(map({salt_map_sql})[{key_hash_sql}], 1)")
    salted_df = facts_df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*join_keys, "_salt"]).drop("_salt")


def shard_count(df: DataFrame, total_size: float, shard_size: int) -> int:
    """Return the number of shards needed to fit ``shard_size``, or more if cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / shard_size),
        min(parallelism, math.ceil(16 * total_size / shard_size)),
    )


def map_shards(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
    *,
    shards: int,
    within: Sequence[str] = (),
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Apply ``func`` to each shard's record batches, sorted by ``order``.

    The integer ``shard`` column identifies a shard within each group of the integer ``within``
    columns; ``shards`` is the approximate total. Shards are assigned to partitions round-robin.
    Small partitions are not coalesced, because each shard is expensive to process.
    """
    ship_library(df.sparkSession)
    shard_keys = [*within, "shard"]
    num_partitions = max(1, min(shards, get_shuffle_partitions(df)))
    partition_key = col("shard").cast("long") + (F.hash(*within) if within else 0)

    def process_partition(batches: Batches) -> Batches:
        for _, shard_batches in group_batches_by(batches, *shard_keys):
            yield from func(shard_batches)
        # The Python worker is reused, and Arrow would otherwise retain the peak shard's memory.
        pa.default_memory_pool().release_unused()

    partitioned_df = df.repartitionById(
        num_partitions, pmod(partition_key, lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(*shard_keys, *order).mapInArrow(
        process_partition, schema
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[tuple], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map each row with a function that yields tuples. Intended for expensive per-row work."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = (result for row in iter_rows(batches) for result in func(row))
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of a stream of record batches as tuples."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch[start : start + _ROWS_PER_BATCH]
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def group_batches_by(
    batches: Batches, *columns: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows with equal values in ``columns``, without buffering a whole group."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [numbers(batch, column) for column in columns]
            bounds = np.unique(
                np.concatenate([run_bounds(array) for array in key_arrays])
            )
            for start, stop in itertools.pairwise(bounds.tolist()):
                yield tuple(array[start] for array in key_arrays), batch[start:stop]

    for key, group in itertools.groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def chunk_by_size(
    items: Iterable, limit: int, size_fn: Callable = len
) -> Iterator[list]:
    """Yield lists of items, ending each list as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def whole(batches: Batches) -> pa.RecordBatch:
    """Concatenate a shard's batches into a single record batch."""
    return pa.concat_batches(list(batches))


def numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column that has no nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)
