"""Filter a large set of small records down to those with duplicate keys.

Substring search emits a record every few words, and most have a unique key. Records are packed
into binary values for the shuffle, which is much cheaper than shuffling rows. Duplicates within
a chunk are detected map-side: one representative goes to the key's shard and the rest are spread
evenly, so even a passage that appears in a third of all documents causes no task skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from pricepanel.llm.arrays import run_bounds
from pricepanel.llm.shards import Batches, map_shards, shard_count
from pricepanel.llm.shipping import ship_library

SHARD_RECORDS = 400_000
RECORDS_PER_CHUNK = 200_000


def find_duplicate_key_records(
    texts: DataFrame,
    make_records: Callable[[Batches], Iterable[np.ndarray]],
    layout: np.dtype,
    records_per_byte: float,
) -> DataFrame:
    """Build records from all of ``texts`` and return those whose key occurs more than once.

    The key is the first field and must be a well-mixed 64-bit hash. ``records_per_byte`` estimates
    the number of records per byte of the ``text`` column and is used to size the shards.
    """
    ship_library(texts.sparkSession)
    total_length = texts.agg(F.sum(length("text"))).first()[0] or 0
    shards = shard_count(texts, total_length * records_per_byte, SHARD_RECORDS)
    # A record's shard depends on its chunk, so sort to keep chunks deterministic on task retries.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    packed_records = sorted_texts.mapInArrow(
        partial(_partition_records, make_records, shards),
        "shard long, repeated boolean, records binary",
    )
    schema = from_arrow_schema(_to_record_batch(np.empty(0, layout)).schema).toDDL()
    return map_shards(
        packed_records, partial(_filter_duplicate_keys, layout), schema, shards=shards
    )


def _partition_records(
    make_records: Callable, shards: int, batches: Batches
) -> Batches:
    for records in _chunk_records(make_records(batches)):
        keys = records[records.dtype.names[0]]
        order = keys.argsort()
        bounds = run_bounds(keys[order])
        is_duplicate = np.ones(len(keys), bool)
        shard_keys = np.arange(len(keys)) + keys[0] % shards
        first_indices = order[bounds[:-1]]
        is_duplicate[first_indices], shard_keys[first_indices] = (
            np.diff(bounds) > 1,
            keys[first_indices],
        )
        buckets = (shard_keys % shards * 2 + is_duplicate).astype(
            np.min_scalar_type(2 * shards)
        )
        order = buckets.argsort(kind="stable")
        bounds = run_bounds(buckets[order])
        buckets = buckets[order[bounds[:-1]]].astype(np.int64)
        buffers = (bounds * records.itemsize).astype(np.int32), records.take(
            order
        ).view(np.uint8)
        packed = pa.Array.from_buffers(
            pa.binary(), len(buckets), [None, *map(pa.py_buffer, buffers)]
        )
        yield pa.record_batch(
            {"shard": buckets // 2, "repeated": buckets % 2 == 1, "records": packed}
        )


def _chunk_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records)
        count += len(records)
        if count >= RECORDS_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _filter_duplicate_keys(layout: np.dtype, batches: Batches) -> Batches:
    def unpack_records(packed: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(packed.to_pylist()), layout)

    key_field = layout.names[0]
    candidates = []
    duplicate_keys = []
    for batch in batches:
        is_duplicate = batch["repeated"].to_numpy(zero_copy_only=False)
        known_duplicates = unpack_records(batch["records"].filter(is_duplicate))
        yield _to_record_batch(known_duplicates)
        duplicate_keys.append(known_duplicates[key_field].copy())
        candidates.append(unpack_records(batch["records"].filter(~is_duplicate)))
    records = np.concatenate(candidates)
    keys = np.concatenate([records[key_field], *duplicate_keys])
    order = keys.argsort()
    key_counts = np.diff(run_bounds(keys[order]))
    duplicate_indices = order[(key_counts > 1).repeat(key_counts)]
    yield _to_record_batch(
        records.take(duplicate_indices[duplicate_indices < len(records)])
    )


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: records[name].copy() for name in records.dtype.names})
