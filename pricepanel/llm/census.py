"""Compute per-key statistics over many small records and join them back to the records.

Records are shuffled as packed binary values, which is much cheaper than one row per record. They
are built in *chunks* of whole documents. Within a chunk, only the earliest record of each key is
sent to the key's shard, as the *representative* of the remaining records (its *followers*). The
key statistics are then joined back to the followers by chunk id (``home``). This limits skew: even
a hot key found in a third of all documents sends only one record per chunk to its shard.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricepanel.llm.arrays import (
    to_binary_array,
    concat_binary_values,
    mix64,
    run_bounds,
)
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    chunk_by_size,
    shard_count,
)
from pricepanel.llm.shipping import ship_library

SHARD_RECORDS = 500_000
RECORDS_PER_CHUNK = 250_000

_SHUFFLE_SCHEMA = "shard long, home long, follows boolean, records binary"
# Prime, so that chunk ids are distributed evenly across any number of tasks.
_CHUNKS_PER_TASK = 1_000_003


class SharedKeyRecords(NamedTuple):
    """The records in a chunk whose key has multiple owners, each with its key's earliest record
    (``firsts``), record count (``holders``) and combined owner hash (``company``)."""

    records: np.ndarray
    firsts: np.ndarray
    holders: np.ndarray
    company: np.ndarray


def aggregate_shared_keys(
    texts_df: DataFrame,
    make_records: Callable[[Batches], Iterable[np.ndarray]],
    layout: np.dtype,
    estimated_records: float,
    report: Callable[[SharedKeyRecords], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to the shared-key records of each chunk and return its output.

    The first column of ``texts_df`` is the ``owner``. ``make_records`` yields arrays that cover
    whole rows, with that ``owner`` and a 64-bit hash as ``key``. Records with the same key must be
    in row order. ``estimated_records`` is an approximate total used to choose the shard count.
    """
    ship_library(texts_df.sparkSession)
    shards = shard_count(texts_df, estimated_records, SHARD_RECORDS)
    # Sort so that a retried task produces the same chunks.
    sorted_df = texts_df.sortWithinPartitions(*texts_df.columns)
    sharded_df = sorted_df.mapInArrow(
        partial(_partition_records, make_records, shards), _SHUFFLE_SCHEMA
    )
    stats_df = map_shards(
        sharded_df, partial(_compute_key_stats, layout), _SHUFFLE_SCHEMA, shards=shards
    )
    return map_shards(
        stats_df, partial(_join_key_stats, layout, report), schema, shards=2 * shards
    )


def _representative_dtype(layout: np.dtype) -> np.dtype:
    return np.dtype([("own", layout), ("followers", "<i4"), ("company", "<u8")])


def _key_stats_dtype(layout: np.dtype) -> np.dtype:
    return np.dtype(
        [("own", layout), ("first", layout), ("holders", "<i8"), ("company", "<u8")]
    )


def _hash_owners(records: np.ndarray) -> np.ndarray:
    return mix64(~records["owner"].view(np.uint64))


def _partition_records(
    make_records: Callable, shards: int, batches: Batches
) -> Batches:
    first_chunk_id = TaskContext.get().partitionId() * _CHUNKS_PER_TASK
    for chunk_id, chunk in enumerate(
        chunk_by_size(make_records(batches), RECORDS_PER_CHUNK), first_chunk_id
    ):
        if not len(records := np.concatenate(chunk)):
            continue
        order = records["key"].argsort()
        bounds = run_bounds(records["key"][order])
        first_idx = np.minimum.reduceat(order, bounds[:-1])
        owner_hashes = _hash_owners(records)
        representatives = np.empty(len(records), _representative_dtype(records.dtype))
        representatives["own"], representatives["followers"] = records, -1
        representatives["followers"][first_idx] = np.diff(bounds) - 1
        representatives["company"][first_idx] = (
            np.add.reduceat(owner_hashes[order], bounds[:-1]) - owner_hashes[first_idx]
        )
        is_follower = representatives["followers"] < 0
        representatives = representatives.compress(~is_follower)
        followers = records.compress(is_follower)
        yield _serialize_by_shard(
            representatives, representatives["own"]["key"] % shards, chunk_id, False
        )
        yield _serialize_by_shard(
            followers,
            (chunk_id + np.arange(len(followers)) // 256) % shards,
            chunk_id,
            True,
        )


def _compute_key_stats(layout: np.dtype, batches: Batches) -> Batches:
    dtype = _representative_dtype(layout)
    payloads, chunk_ids = [], []
    for batch in batches:
        is_follower = numbers(batch, "follows")
        yield batch.set_column(0, "shard", batch["home"]).filter(is_follower)
        representative_batch = batch.filter(~is_follower)
        payloads += representative_batch["records"].to_pylist()
        chunk_ids += representative_batch["home"].to_pylist()
    chunk_ids = np.repeat(
        np.array(chunk_ids, np.int64),
        [len(payload) // dtype.itemsize for payload in payloads],
    )
    if not len(representatives := np.frombuffer(b"".join(payloads), dtype)):
        return

    order = representatives["own"]["key"].argsort()
    sizes = np.diff(run_bounds(representatives["own"]["key"][order]))
    order = order[(sizes > 1).repeat(sizes) | (representatives["followers"][order] > 0)]
    records = representatives.take(order)["own"]
    order = order[np.lexsort([records[name] for name in reversed(layout.names)])]
    representatives = representatives.take(order)
    chunk_ids = chunk_ids[order]
    records, bounds = representatives["own"], run_bounds(representatives["own"]["key"])
    starts, sizes = bounds[:-1], np.diff(bounds)

    stats = np.empty(len(records), _key_stats_dtype(layout))
    stats["own"], stats["first"] = records, records[starts].repeat(sizes)
    stats["holders"] = np.add.reduceat(
        representatives["followers"] + np.int64(1), starts
    ).repeat(sizes)
    stats["company"] = np.add.reduceat(
        representatives["company"] + _hash_owners(records), starts
    ).repeat(sizes)
    is_shared = stats["company"] != stats["holders"].view(np.uint64) * _hash_owners(
        records
    )
    yield _serialize_by_shard(stats.compress(is_shared), chunk_ids[is_shared], 0, False)


def _join_key_stats(layout: np.dtype, report: Callable, batches: Batches) -> Batches:
    combined_batch = pa.concat_batches(list(batches))

    def deserialize(follows: bool, dtype: np.dtype) -> np.ndarray:
        payloads = combined_batch["records"].filter(
            numbers(combined_batch, "follows") == follows
        )
        data = (
            concat_binary_values(payloads, np.array([0, len(payloads)]))[0].as_py()
            if len(payloads)
            else b""
        )
        return np.frombuffer(data, dtype)

    stats = deserialize(False, _key_stats_dtype(layout))
    followers = deserialize(True, layout)
    if len(stats):
        stats = stats.take(stats["own"]["key"].argsort())
        keys = stats["own"]["key"].copy()
        indices = keys.searchsorted(followers["key"])
        is_matched = keys.take(indices, mode="clip") == followers["key"]
        records = np.concatenate([stats["own"], followers.compress(is_matched)])
        stats = np.concatenate([stats, stats.take(indices[is_matched])])
        owner_hash_sums = stats["company"].view(np.int64)
        yield from report(
            SharedKeyRecords(records, stats["first"], stats["holders"], owner_hash_sums)
        )


def _serialize_by_shard(
    records: np.ndarray, targets: np.ndarray, home: int, follows: bool
) -> pa.RecordBatch:
    order = targets.astype(np.min_scalar_type(targets.max(initial=0))).argsort(
        kind="stable"
    )
    bounds = run_bounds(targets[order])
    shard_ids = targets[order[bounds[:-1]]]
    return pa.record_batch(
        {
            "shard": shard_ids,
            "home": np.full(len(shard_ids), home),
            "follows": np.full(len(shard_ids), follows),
            "records": to_binary_array(records.take(order), bounds),
        }
    )
