"""Pack documents into token-budget batches, using length buckets that minimize padding."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    lit,
    nullif,
    pmod,
    row_number,
    xxhash64,
)

from pricepanel.llm.arrays import lengths_to_offsets, run_bounds
from pricepanel.llm.documents import text_bytes
from pricepanel.llm.shards import Batches, settle
from pricepanel.llm.shipping import ship_library
from pricepanel.llm.tokens import read_vocabulary, shared_tokenizer

_SEQUENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "part": pa.int32(),
        "n_tokens": pa.int32(),
        "tokens": pa.binary(),
    }
)
_BYTES_PER_CHUNK = 2**23


def pack_documents(
    docs: DataFrame,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    vocabulary_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and assign each sequence to a batch and slot.

    Returns the columns of :func:`tokenize_documents` and :func:`assign_batches`. Texts longer than
    ``max_length`` tokens are split into multiple sequences, never truncated. A null or empty text
    produces one row with zero tokens and no batch. Duplicate rows and rows with a null id each get
    their own slots. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and within token_budget")
    sequences = settle(tokenize_documents(docs, max_length, vocabulary_path))
    return assign_batches(
        sequences, buckets=buckets, token_budget=token_budget, seed=seed
    )


def tokenize_documents(
    docs: DataFrame, max_length: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Split texts into sequences: ``doc_id``, 0-based ``part``, ``n_tokens``, packed ``tokens``."""
    ship_library(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        partial(_tokenise, vocabulary, max_length),
        "doc_id long, part int, n_tokens int, tokens binary",
    )


def assign_batches(
    sequences: DataFrame,
    *,
    buckets: int,
    token_budget: int,
    seed: int = 0,
    slice_rows: int = 4096,
) -> DataFrame:
    """Add ``padded_length`` and the 0-based ``bucket``, ``batch_id`` and ``slot`` columns.

    Each batch holds as many padded sequences from one bucket as fit the token budget; only the last
    batch in a bucket can be partial. Buckets are shuffled by a seeded hash and numbered in slices
    of about ``slice_rows`` rows, so no task has to process an entire bucket. Only the length
    histogram (one row per distinct length) is collected to the driver.
    """
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    # Empty sequences pass through in a zero-length bucket that has no batches.
    boundaries = np.array(
        [
            0,
            *optimal_bucket_boundaries(
                lengths[lengths > 0], counts[lengths > 0], buckets
            ),
        ]
    )
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, lengths), counts, len(boundaries)
    ).astype(np.int64)
    first_batch_ids = lengths_to_offsets(
        [0, *-(-bucket_sizes[1:] // (token_budget // boundaries[1:]))]
    )

    def lookup_by_bucket(values: Sequence[int]):
        return get(array(*(lit(int(value)).cast("long") for value in values)), "bucket")

    bucket = sum(
        (col("n_tokens") > int(boundary)).cast("int") for boundary in boundaries
    )
    shuffle_key = xxhash64("doc_id", "part", "n_tokens", lit(seed))
    sliced = sequences.withColumn("bucket", bucket).withColumn(
        "slice", pmod(shuffle_key, lookup_by_bucket(bucket_sizes // slice_rows + 1))
    )
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice"))
    offsets = sliced.groupBy("bucket", "slice").count()
    offsets = offsets.select(
        "bucket", "slice", (running_count - col("count")).alias("offset")
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        shuffle_key, "doc_id", "part", "tokens"
    )
    numbered = sliced.join(
        offsets.hint("shuffle_hash"), ["bucket", "slice"]
    ).withColumn("place", col("offset") + row_number().over(slice_window) - 1)
    batch_size = nullif(
        lookup_by_bucket([0, *(token_budget // boundaries[1:])]), lit(0)
    )
    return numbered.select(
        "doc_id",
        "part",
        "n_tokens",
        nullif(col("bucket") - 1, lit(-1)).alias("bucket"),
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (lookup_by_bucket(first_batch_ids) + floor(col("place") / batch_size)).alias(
            "batch_id"
        ),
        (col("place") % batch_size).cast("int").alias("slot"),
        "tokens",
    )


def optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize padding for a length-sorted histogram.

    Uses dynamic programming: ``cost[b, j]`` is the minimum padded size of the first ``j`` lengths
    in ``b`` buckets. The last bucket starts after some ``i < j`` and pads to the ``j``-th length.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    buckets = min(buckets, len(lengths))
    prefix_counts = lengths_to_offsets(counts)
    cost = np.full((buckets + 1, len(lengths) + 1), 2**62)
    cost[0, 0] = 0
    best_split = np.zeros_like(cost)
    for j, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :j] + length * (prefix_counts[j] - prefix_counts[:j])
        best_split[1:, j], cost[1:, j] = split_costs.argmin(axis=1), split_costs.min(
            axis=1
        )
    boundaries, j = [], len(lengths)
    for b in range(buckets, 0, -1):
        boundaries.append(int(lengths[j - 1]))
        j = best_split[b, j]
    return boundaries[::-1]


def _tokenise(vocabulary: Broadcast, max_length: int, batches: Batches) -> Batches:
    tokenizer = shared_tokenizer(vocabulary.value)
    bytes_per_token = tokenizer.dtype.itemsize
    max_bytes = max_length * bytes_per_token
    for batch in batches:
        chunk_ids = (
            pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_CHUNK
        )
        for chunk in (
            batch[first:last] for first, last in pairwise(run_bounds(chunk_ids))
        ):
            rows = []
            encoded = tokenizer.encode(chunk["text"].to_pylist())
            for doc_id, packed_ids in zip(chunk["doc_id"].to_pylist(), encoded):
                for part, start in enumerate(
                    range(0, max(len(packed_ids), 1), max_bytes)
                ):
                    tokens = packed_ids[start : start + max_bytes]
                    rows.append((doc_id, part, len(tokens) // bytes_per_token, tokens))
            yield pa.record_batch(list(zip(*rows)), _SEQUENCES_SCHEMA)
