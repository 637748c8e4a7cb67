"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Identical windows must land in the same shard, so
each window is partitioned by its *anchor* (minimizer): the shorter substring within it that has
the smallest hash. Consecutive windows that share an anchor form a *chunk*. Chunks with a unique
anchor are not shuffled, and identical chunks are shuffled only once. Within a shard, adjacent
suffix array entries with a common prefix of ``min_bytes`` identify the repeated windows. Each
anchor is replaced by its hash in the array, and each chunk is trimmed to the windows that nearly
match a window of another chunk.

An anchor inside common boilerplate causes skew, as it collects too many distinct chunks for one
task. Those chunks are split again using longer anchors, and finally using whole windows as
anchors, which eliminates the skew.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pricepanel.llm.arrays import Minimizers, SpanHashes, lengths_to_offsets, run_bounds
from pricepanel.llm.documents import (
    WORD_PATTERN,
    merge_spans,
    remove_spans,
    row_key,
    total_span_bytes,
    split_by_owner,
    text_bytes,
    unwrap_rows,
    join_spans,
)
from pricepanel.llm.external import Storage
from pricepanel.llm.induced_sorting import sort_suffixes
from pricepanel.llm.repeated_keys import find_duplicate_key_records
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    settle,
    settle_step,
    shard_count,
    whole,
)
from pricepanel.operators.joins import MAX_SALTS, lookup_join, get_shuffle_partitions
from pricepanel.runtime.workspace import ensure_checkpoint_dir

# ``owner`` and ``digest`` identify the document, and ``base`` is the text's byte offset within it.
_TEXT_KEY_COLUMNS = ["owner", "digest", "base"]
# ``high`` and ``low`` are the two halves of the chunk's 128-bit content hash. ``lead`` is the
# number of bytes before the anchor.
_CONTENT_KEY_COLUMNS = ["anchor", "high", "low", "lead"]
_CHUNK_DTYPE = np.dtype(
    [(name, "<i8") for name in ("anchor", "high", "low", "owner", "digest")]
    + [(name, "<i4") for name in ("base", "start", "stop", "lead")]
)
_HASH_BYTES = 8
_PREFILTER_STEPS = 32
_RANGE_SCHEMA = "owner long, digest long, start long, stop long"
_BLOCK_BYTES = 2**16

# Minimum average bytes per word, including spaces, for a repeat to qualify by word count.
MIN_WORD_BYTES = 4


def remove_repeats(docs: DataFrame, min_bytes: int = 400, **settings) -> DataFrame:
    """Add the repeated ``spans``, their total size ``n_removed``, and the remaining ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in the same text or a different one, so all occurrences are removed. Matches never
    cross text boundaries. ``kept`` is binary because a span can end inside a multi-byte character.
    See :func:`find_repeated_ranges` for the available settings.

    Null text is treated as empty, and very long texts are searched in full. Each row is a separate
    text regardless of its id, so duplicate rows all lose their text. Existing columns with the
    output names are overwritten, and empty input returns no rows.
    """
    spans_df = join_spans(docs, find_repeated_spans(docs, min_bytes, **settings))
    remaining = remove_spans(coalesce("row.text", lit("")), whole_characters=False)
    return unwrap_rows(
        spans_df,
        spans=col("spans"),
        n_removed=total_span_bytes(),
        kept=remaining.cast("binary"),
    )


def strip_repeated_text(
    docs: DataFrame, min_bytes: int = 400, *, min_words: int | None = None, **settings
) -> DataFrame:
    """Replace ``text`` with what :func:`remove_repeats` keeps, respecting character boundaries.

    With ``min_words``, shorter repeats are also removed if they pass :func:`filter_spans_by_length`.
    """
    window_bytes = min(min_bytes, MIN_WORD_BYTES * (min_words or min_bytes))
    spans_df = join_spans(docs, find_repeated_spans(docs, window_bytes, **settings))
    spans_df = (
        filter_spans_by_length(spans_df, min_bytes, min_words)
        if min_words
        else spans_df
    )
    return unwrap_rows(
        spans_df, text=remove_spans(col("row.text"), whole_characters=True)
    )


def filter_spans_by_length(df: DataFrame, min_bytes: int, min_words: int) -> DataFrame:
    """Keep only the ``spans`` with at least ``min_bytes`` bytes or ``min_words`` words."""
    size_expr = "span.stop - span.start"
    word_count_expr = f"regexp_count(string(substring(data, span.start + 1, {size_expr})), r'{WORD_PATTERN}')"
    filter_expr = f"data -> filter(spans, span -> {size_expr} >= {min_bytes} OR {word_count_expr} >= {min_words})"
    return df.withColumn(
        "spans", expr(f"transform(array(binary(row.text)), {filter_expr})[0]")
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int, **settings) -> DataFrame:
    """Merge :func:`find_repeated_ranges` results into ``spans`` for each document with repeats."""
    return settle_step(
        lambda: merge_spans(find_repeated_ranges(docs, min_bytes, **settings))
    )


def find_repeated_ranges(
    docs: DataFrame,
    min_bytes: int,
    *,
    keep_first: bool = False,
    within: DataFrame | None = None,
    shard_bytes: int = 3 * 2**20,
    storage: Storage | None = None,
) -> DataFrame:
    """Return ranges (``key``, ``start``, ``stop``) that cover exactly the repeated bytes.

    Ranges may overlap. With ``keep_first``, the first occurrence of each window, ordered by id and
    then position, is not counted as a repeat, and rows with the same id and text are treated as
    one. To narrow the search, pass as ``within`` the result of :func:`find_repeated_spans` for all
    occurrences of a shorter window.

    ``shard_bytes`` is the target shard size and the size limit for a single anchor. ``storage``
    holds each shard's arrays and queues, and defaults to :func:`get_shared_storage`.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    storage = storage or get_shared_storage(docs.sparkSession)
    texts = docs.select(row_key(), lit(0).alias("base"), text_bytes().alias("text"))
    texts = texts.select("key.*", "base", "text")
    range_dfs = []
    if within is not None:
        spans = within.selectExpr("key.*", "0 AS base", "inline(spans)")
        texts = settle(
            _extract_substrings(
                spans.filter(f"stop - start >= {min_bytes}"), texts
            ).drop("size")
        )
    for anchor_bytes in (max(min_bytes * 5 // 16, 1), min_bytes * 15 // 16, min_bytes):
        chunk_fn = partial(_chunk_texts, min_bytes, anchor_bytes)
        chunks = settle(
            find_duplicate_key_records(
                texts, chunk_fn, _CHUNK_DTYPE, 2 / (min_bytes - anchor_bytes + 2)
            )
        )
        distinct_chunks = settle(_aggregate_distinct_chunks(chunks, keep_first))
        range_dfs.append(
            _find_duplicate_chunk_ranges(chunks, distinct_chunks, keep_first)
        )
        candidates = settle(
            _extract_substrings(settle(_find_candidate_chunks(distinct_chunks)), texts)
        )
        is_skewed = col("anchor_load") > max(shard_bytes, 4 * min_bytes)
        total_bytes, n_skewed = candidates.agg(
            F.sum("size"), count_if(is_skewed)
        ).first()
        n_shards = shard_count(docs, total_bytes or 0, shard_bytes)
        sharded = candidates.filter(~is_skewed).withColumn(
            "shard", pmod("anchor", lit(n_shards))
        )
        search_fn = partial(_search_shard, min_bytes, anchor_bytes, keep_first, storage)
        matches = map_shards(
            sharded,
            search_fn,
            _RANGE_SCHEMA,
            shards=n_shards,
            order=["anchor", *_TEXT_KEY_COLUMNS],
        )
        range_dfs.append(settle(matches))
        if not n_skewed:
            break
        texts = candidates.filter(is_skewed).select(*_TEXT_KEY_COLUMNS, "text")
    ranges = reduce(DataFrame.union, reversed(range_dfs))
    return ranges.select(struct("owner", "digest").alias("key"), "start", "stop")


def get_shared_storage(spark: SparkSession) -> Storage:
    """Return storage in the checkpoint directory if it is a mounted path, otherwise in memory."""
    ensure_checkpoint_dir(spark)
    checkpoint_uri = urlparse(spark.sparkContext.getCheckpointDir())
    return Storage(
        unquote(checkpoint_uri.path) if checkpoint_uri.scheme == "file" else None
    )


def _aggregate_distinct_chunks(chunks: DataFrame, keep_first: bool) -> DataFrame:
    """Return one row per distinct chunk with its count (``copies``), its first occurrence
    (``place``), and whether that occurrence still needs to be searched for repeats (``open``).
    """
    return chunks.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(struct(*_TEXT_KEY_COLUMNS, "start", "stop")).alias("place"),
        ((count("*") == 1) | lit(keep_first)).alias("open"),
    )


def _find_candidate_chunks(distinct_chunks: DataFrame) -> DataFrame:
    """Return the chunks of anchors that have multiple distinct chunks, at least one of them
    ``open``. ``anchor_load`` is the total size in bytes of the anchor's distinct chunks.
    """
    anchor_stats = distinct_chunks.groupBy("anchor").agg(
        ((count("*") > 1) & bool_or("open")).alias("contested"),
        expr("sum(place.stop - place.start)").alias("anchor_load"),
    )
    locations = lookup_join(
        distinct_chunks.select("place.*", "anchor", "lead", "open"),
        anchor_stats,
        ["anchor"],
    )
    return locations.filter("contested").drop("contested")


def _find_duplicate_chunk_ranges(
    chunks: DataFrame, distinct_chunks: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the byte ranges of the chunks to remove as exact duplicates."""
    distinct_chunks = distinct_chunks.filter("copies > 1").select(
        *_CONTENT_KEY_COLUMNS, "copies", "place"
    )
    skew_threshold = chunks.count() / min(2 * get_shuffle_partitions(chunks), MAX_SALTS)
    hot_keys = (
        distinct_chunks.filter(col("copies") > skew_threshold)
        .select(xxhash64(*_CONTENT_KEY_COLUMNS))
        .collect()
    )
    joined = lookup_join(
        chunks,
        distinct_chunks,
        _CONTENT_KEY_COLUMNS,
        spread_by=["owner", "start"],
        hot=[k for k, in hot_keys],
    )
    is_duplicate = (
        "place != struct(owner, digest, base, start, stop)"
        if keep_first
        else "copies > 1"
    )
    return joined.filter(is_duplicate).selectExpr(
        "owner", "digest", "base + start", "base + stop"
    )


def _extract_substrings(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per location, slicing before exploding to avoid copying full texts."""
    extra_columns = [
        name
        for name in locations.columns
        if name not in (*_TEXT_KEY_COLUMNS, "start", "stop")
    ]
    locations_by_text = locations.groupBy(*_TEXT_KEY_COLUMNS).agg(
        collect_list(struct(*extra_columns, "start", "stop"))
    )
    substrings_expr = f"""inline(transform(places, place -> struct(
        int(base + place.start) AS base, {"".join(f"place.{column}, " for column in extra_columns)}
        place.stop - place.start AS size,
        substring(text, place.start + 1, place.stop - place.start) AS text)))"""
    texts, _ = split_by_owner(texts, "owner", locations.select("owner"))
    return texts.join(
        locations_by_text.toDF(*_TEXT_KEY_COLUMNS, "places"), _TEXT_KEY_COLUMNS
    ).selectExpr("owner", "digest", substrings_expr)


def _chunk_texts(
    width: int, anchor_bytes: int, batches: Batches
) -> Iterator[np.ndarray]:
    minimizers = Minimizers(width, anchor_bytes, 2 * _BLOCK_BYTES + width)
    for batch in batches:
        key_columns = {name: numbers(batch, name) for name in _TEXT_KEY_COLUMNS}
        for rows, part_starts, parts in _iter_overlapping_parts(batch["text"], width):
            data = b"".join(parts)
            offsets = lengths_to_offsets([len(part) for part in parts])
            window_anchors = minimizers.of(np.frombuffer(data, np.uint8))
            bounds = np.concatenate(
                [run_bounds(window_anchors), offsets[:-1], offsets[1:] - width + 1]
            )
            bounds.sort()
            bounds = bounds[run_bounds(bounds)[:-1]]
            part_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            in_part = bounds[:-1] + width <= offsets[part_idx + 1]
            starts = bounds[:-1][in_part]
            stops = bounds[1:][in_part] + width - 1
            part_idx = part_idx[in_part]

            chunks = np.empty(len(starts), _CHUNK_DTYPE)
            anchors = window_anchors[starts].astype(np.int64)
            chunks["anchor"] = _hash_ranges(data, anchors, anchors + anchor_bytes)[0]
            chunks["high"], chunks["low"] = _hash_ranges(data, starts, stops)
            chunks["lead"] = anchors - starts
            shifts = (part_starts - offsets[:-1])[part_idx]
            chunks["start"], chunks["stop"] = starts + shifts, stops + shifts
            for name, values in key_columns.items():
                chunks[name] = values[rows[part_idx]]
            yield chunks


def _iter_overlapping_parts(texts: pa.Array, width: int) -> Iterator[tuple]:
    """Yield blocks of (row indices, offsets, text parts). Each window is in exactly one part."""
    rows, part_starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        text = text.as_py()
        for start in range(0, len(text) - width + 1, _BLOCK_BYTES):
            rows.append(row)
            part_starts.append(start)
            parts.append(text[start : start + _BLOCK_BYTES + width - 1])
            size += len(parts[-1])
            if size >= _BLOCK_BYTES:
                yield np.array(rows), np.array(part_starts), parts
                rows, part_starts, parts, size = [], [], [], 0
    if parts:
        yield np.array(rows), np.array(part_starts), parts


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hash_fn = xxhash.xxh3_128_digest
    spans = zip(starts.tolist(), stops.tolist())
    digests = b"".join([hash_fn(data[start:stop]) for start, stop in spans])
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _search_shard(
    width: int, anchor_bytes: int, keep_first: bool, storage: Storage, batches: Batches
) -> Batches:
    locations = []
    context_bytes = width - anchor_bytes

    def iter_chunk_bytes() -> Iterator[bytes]:
        for batch in _rebatch_by_anchor(batches):
            columns = (batch[name].to_pylist() for name in ("text", "lead", "anchor"))
            texts = [
                text[:lead] + np.int64(anchor).tobytes() + text[lead + anchor_bytes :]
                for text, lead, anchor in zip(*columns)
            ]
            candidate_rows, starts, stops = _prefilter_chunks(
                batch, texts, context_bytes
            )
            # take() copies the key columns, so they do not keep the batch's buffers alive.
            location = {
                name: numbers(batch, name).take(candidate_rows)
                for name in _TEXT_KEY_COLUMNS
            }
            location.update(base=location["base"] + starts, size=stops - starts)
            locations.append(pa.record_batch(location))
            slices = zip(candidate_rows.tolist(), starts.tolist(), stops.tolist())
            yield b"".join(texts[row][start:stop] for row, start, stop in slices)

    if not len(data := storage.joined(iter_chunk_bytes())):
        return
    chunks = whole(iter(locations))
    offsets = lengths_to_offsets(numbers(chunks, "size"))
    starts, stops = repeated_windows(
        data, offsets, context_bytes + _HASH_BYTES, storage, keep_first
    )
    chunk_idx = np.searchsorted(offsets, starts, side="right") - 1
    shifts = numbers(chunks, "base")[chunk_idx] - offsets[chunk_idx]
    doc_keys = chunks.select(["owner", "digest"]).take(chunk_idx)
    yield doc_keys.append_column("start", pa.array(starts + shifts)).append_column(
        "stop", pa.array(stops + width - 1 + shifts)
    )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch sorted chunks so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        if last_run_start := run_bounds(numbers(batch, "anchor"))[-2]:
            yield whole([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    yield whole(pending)


def _prefilter_chunks(
    chunks: pa.RecordBatch, texts: list[bytes], context_bytes: int
) -> tuple:
    """Return the row indices of candidate chunks, and the start and stop of each candidate region.

    A candidate may share ``context_bytes`` around its anchor with other chunks, and at least one
    chunk in that group is ``open``. Each few adjacent windows have a common substring, their
    *core*, and none of them can repeat unless the core does. A core spans both sides of the anchor
    because, for a frequent anchor, either side alone almost always has a match.
    """
    offsets = lengths_to_offsets(list(map(len, texts)))
    step = context_bytes // _PREFILTER_STEPS + 1
    lead_bytes = numbers(chunks, "lead")
    trail_bytes = np.diff(offsets) - lead_bytes - _HASH_BYTES
    before = np.arange(0, context_bytes + 1, step)
    after = np.maximum(context_bytes - before - step + 1, 0)
    rows, cores = (
        (before <= lead_bytes[:, None]) & (after <= trail_bytes[:, None])
    ).nonzero()
    anchors = (offsets[:-1] + lead_bytes)[rows]
    span_hashes = SpanHashes(np.frombuffer(b"".join(texts), np.uint8))
    core_hashes = span_hashes.between(
        anchors - before[cores], anchors + _HASH_BYTES + after[cores]
    )
    _, group_ids, counts = np.unique(
        core_hashes, return_inverse=True, return_counts=True
    )
    n_open = np.bincount(
        group_ids[numbers(chunks, "open")[rows]], minlength=len(counts)
    )
    is_shared = ((counts > 1) & (n_open > 0))[group_ids]
    rows, cores = rows[is_shared], cores[is_shared]
    bounds = run_bounds(rows)
    candidate_rows = rows[bounds[:-1]]
    first_core = cores[bounds[:-1]]
    last_core = cores[bounds[1:] - 1]
    starts = np.maximum(
        lead_bytes[candidate_rows] - (context_bytes - after[last_core]), 0
    )
    stops = (
        lead_bytes[candidate_rows]
        + _HASH_BYTES
        + np.minimum(context_bytes - before[first_core], trail_bytes[candidate_rows])
    )
    return candidate_rows, starts, stops


def repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    width: int,
    storage: Storage,
    keep_first: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``[start, stop)`` runs of positions whose window fits in its chunk and occurs more
    than once. With ``keep_first``, the first occurrence of each window is excluded."""
    suffix_array, lcp = sort_suffixes(data, storage)
    has_window, is_repeated = (storage.zeros(len(data) + 1, bool) for _ in range(2))
    for start, stop in itertools.pairwise(offsets.tolist()):
        has_window[start : max(stop - width + 1, start)] = True
    # Suffixes that share their first ``width`` bytes are adjacent and form one group. The earliest
    # window of a block's last group is carried over to the next block.
    first_positions = np.empty(0, np.int64)
    group_ids = np.empty(0, np.int64)
    last_group_id = 0
    for block in storage.blocks(len(data)):
        block_group_ids = last_group_id + np.cumsum(lcp[block] < width)
        valid_idx = has_window.take(suffix_array[block]).nonzero()[0]
        windows = np.append(first_positions[-1:], suffix_array[block][valid_idx])
        group_ids = np.append(group_ids[-1:], block_group_ids[valid_idx])
        last_group_id = block_group_ids[-1]
        bounds = run_bounds(group_ids)
        sizes = np.diff(bounds)
        first_positions = np.minimum.reduceat(windows, bounds[:-1]).repeat(sizes)
        is_repeated[
            windows[
                windows > first_positions if keep_first else (sizes > 1).repeat(sizes)
            ]
            + 1
        ] = True
    edges = [
        block.start + np.flatnonzero(np.diff(is_repeated[block.start : block.stop + 1]))
        for block in storage.blocks(len(data))
    ]
    return tuple(np.concatenate(edges).reshape(-1, 2).T)
