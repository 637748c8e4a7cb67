"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute each document's compact windows under several hash functions.
2. Match each window whose min-hash occurs in an earlier document to the earliest such window.
   This keeps the number of matches linear, not quadratic, in the number of copies of a passage.
3. Use an interval join to find where enough matches with one document overlap on both sides.
4. Verify these candidates against the actual tokens.
5. A passage's votes may go to fragments of it, or to an older version that is too dissimilar.
   Any segment that shares enough windows with other documents therefore stays *unresolved*, and
   :mod:`~pricepanel.llm.passage_variants` compares it with all earlier segments that could match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    length,
    sort_array,
    struct,
    xxhash64,
)

from pricepanel.llm.arrays import lengths_to_offsets, run_bounds
from pricepanel.llm.census import SharedKeyRecords, aggregate_shared_keys
from pricepanel.llm.compact_windows import (
    compact_windows,
    find_covered_intervals,
    rehash_tokens,
    hash_text_shingles,
    word_hashes,
    word_offsets,
)
from pricepanel.llm.documents import (
    merge_spans,
    remove_spans,
    row_key,
    total_span_bytes,
    split_by_owner,
    text_bytes,
    unwrap_rows,
    join_spans,
)
from pricepanel.llm.passage_variants import MATCHES_SCHEMA, find_variant_passages
from pricepanel.llm.passages import PassageConfig, QuerySegment
from pricepanel.llm.shards import (
    Batches,
    flat_map_rows,
    chunk_by_size,
    iter_rows,
    salted_join,
    settle,
    settle_step,
)

# ``key`` is the min-hash. ``start`` and ``stop`` bound where its minimum-length passages begin.
_WINDOW_DTYPE = np.dtype(
    [("key", "<i8"), ("owner", "<i8"), ("start", "<i4"), ("stop", "<i4")]
)
_EXCERPT_KEY_COLUMNS = ["source", "source_start", "source_stop"]
_CANDIDATES_SCHEMA = "owner long, start long, stop long, source long, source_start long, source_stop long"
_EXCERPTS_SCHEMA = "source long, source_start long, source_stop long, source_digest long, tokens binary"
# Candidate ranges are widened to multiples of this so that many documents can share one excerpt.
_GRID_SIZE = 32
_BYTES_PER_CHUNK = 2**19


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller id.

    Adds ``spans`` (the byte ranges removed from the original text), ``n_removed`` (their total
    size), ``source_ids`` (the documents containing those passages) and ``repeated``, which is also
    true for the source documents. Duplicates within a single document are not detected.

    Null, empty and short texts are unchanged, and very long texts are searched in full. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Existing columns
    with the output names are overwritten, and empty input returns no rows.
    """

    def build_spans() -> DataFrame:
        matches = find_repeated_passages(docs, passages)
        sources = matches.selectExpr("source AS key").distinct()
        matches_and_sources = matches.unionByName(sources, allowMissingColumns=True)
        return merge_spans(
            matches_and_sources,
            sort_array(collect_set("source.owner")).alias("sources"),
        )

    return unwrap_rows(
        join_spans(docs, settle_step(build_spans)),
        text=remove_spans(col("row.text"), whole_characters=False),
        spans=col("spans"),
        n_removed=total_span_bytes(),
        source_ids=coalesce("sources", F.array().cast("array<long>")),
        repeated=col("sources").isNotNull(),
    )


def find_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return verified duplicate passages: the row ``key``, byte range ``start`` to ``stop``, key of
    the earlier matching ``source``, and ``similarity``. Passages may overlap."""
    texts = docs.select(row_key(), text_bytes().alias("text")).select("key.*", "text")
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    # A word plus its trailing space averages about six bytes.
    n_windows = n_bytes / 6 * 2 * passages.hashes / passages.width
    window_fn = partial(_windows, passages)
    join_fn = partial(_join_intervals, passages)
    candidates = settle(
        aggregate_shared_keys(
            texts, window_fn, _WINDOW_DTYPE, n_windows, join_fn, _CANDIDATES_SCHEMA
        )
    )
    if passages.exact:
        full_ranges = texts.selectExpr(
            "owner", "0L AS start", f"{2**31}L AS stop"
        ).distinct()
        candidates = candidates.filter("source IS NOT NULL").unionByName(
            full_ranges, True
        )
    results = settle_step(lambda: _verified(candidates, texts, passages))
    unresolved = results.filter("source IS NULL").drop(
        "source", "source_digest", "similarity"
    )
    matches = results.filter("source IS NOT NULL").drop("words", "offsets", "whole")
    return matches.union(find_variant_passages(unresolved, passages)).selectExpr(
        "struct(owner, digest) AS key",
        "start",
        "stop",
        "struct(source AS owner, source_digest AS digest) AS source",
        "similarity",
    )


def _windows(passages: PassageConfig, batches: Batches) -> Iterator[np.ndarray]:
    for chunk in chunk_by_size(
        iter_rows(batches), _BYTES_PER_CHUNK, lambda row: len(row[-1]) + 1
    ):
        owners, _, texts = zip(*chunk)
        texts = [hash_text_shingles(text, passages.shingle_words) for text in texts]
        tokens = np.concatenate(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        owners, windows_per_hash = np.array(owners), []
        for hash_index in range(passages.hashes):
            hashes = rehash_tokens(tokens, hash_index)
            nodes = compact_windows(hashes, offsets, passages.width)
            text_indices = offsets.searchsorted(nodes.centres, "right") - 1
            windows = np.empty(len(text_indices), _WINDOW_DTYPE)
            windows["key"], windows["owner"] = (
                hashes[nodes.centres],
                owners[text_indices],
            )
            windows["start"], windows["stop"] = (
                nodes.beginnings(passages.width) - offsets[text_indices]
            )
            windows_per_hash.append(windows.take(nodes.centres.argsort(kind="stable")))
        yield np.concatenate(windows_per_hash)


def _join_intervals(passages: PassageConfig, shared: SharedKeyRecords) -> Batches:
    """Yield candidate pairs of document and source token ranges. Rows with a null source are
    unresolved segments."""
    order = np.lexsort((shared.firsts["owner"], shared.records["owner"]))
    windows = shared.records.take(order)
    earliest_windows = shared.firsts.take(order)
    yield _find_unresolved_spans(passages, windows, earliest_windows)
    has_source = earliest_windows["owner"] < windows["owner"]
    yield _build_candidates(
        passages, windows.compress(has_source), earliest_windows.compress(has_source)
    )


def _group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return per-row offsets that keep intervals from different groups of sorted rows disjoint.

    The upper 32 bits hold the index of the group's first row.
    """
    bounds = np.unique(np.concatenate([run_bounds(column) for column in columns]))
    return (bounds[:-1] << 32).repeat(np.diff(bounds))


def _build_candidates(
    passages: PassageConfig, windows: np.ndarray, earliest_windows: np.ndarray
) -> pa.RecordBatch:
    owners = windows["owner"]
    sources = earliest_windows["owner"]
    group_offsets = _group_offsets(owners, sources)

    def find_regions(side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one side's regions of enough overlapping matches and each match's region or -1."""
        starts = group_offsets + side["start"]
        stops = group_offsets + side["stop"]
        low, high = find_covered_intervals(starts, stops, passages.votes)
        last_token = high + passages.width - 2
        low, high = find_covered_intervals(
            low // _GRID_SIZE * _GRID_SIZE,
            (last_token // _GRID_SIZE + 1) * _GRID_SIZE,
            1,
        )
        region = np.searchsorted(low, stops) - 1
        return low, high, np.where(np.append(high, -1)[region] > starts, region, -1)

    (starts, stops, doc_region), (source_starts, source_stops, source_region) = (
        find_regions(windows),
        find_regions(earliest_windows),
    )
    pairs, votes = np.unique(
        (doc_region << 32 | source_region)[(doc_region >= 0) & (source_region >= 0)],
        return_counts=True,
    )
    doc_region, source_region = np.divmod(pairs[votes >= passages.votes], 2**32)
    row = starts[doc_region] >> 32
    return pa.record_batch(
        {
            "owner": owners[row],
            "start": starts[doc_region] - group_offsets[row],
            "stop": stops[doc_region] - group_offsets[row],
            "source": sources[row],
            "source_start": source_starts[source_region] - group_offsets[row],
            "source_stop": source_stops[source_region] - group_offsets[row],
        }
    )


def _find_unresolved_spans(
    passages: PassageConfig, windows: np.ndarray, earliest_windows: np.ndarray
) -> pa.RecordBatch:
    """Return spans with enough shared windows, unless all those windows are first occurrences."""
    # Shift the offsets to leave room for a margin before each text's first token.
    group_offsets = _group_offsets(windows["owner"]) + _GRID_SIZE
    starts = group_offsets + windows["start"]
    stops = group_offsets + windows["stop"]
    low, high = find_covered_intervals(starts, stops, passages.votes)
    low, high = find_covered_intervals(
        low - _GRID_SIZE, high + passages.width - 1 + _GRID_SIZE, 1
    )
    is_repeat = windows != earliest_windows
    is_unresolved = np.sort(starts[is_repeat]).searchsorted(high) > np.sort(
        stops[is_repeat]
    ).searchsorted(low)
    low = low[is_unresolved]
    high = high[is_unresolved]
    row = low >> 32
    span_columns = {
        "start": np.maximum(low - group_offsets[row], 0),
        "stop": high - group_offsets[row],
    }
    null_source_columns = dict.fromkeys(
        _EXCERPT_KEY_COLUMNS, pa.nulls(len(row), pa.int64())
    )
    return pa.record_batch(
        {"owner": windows["owner"][row]} | span_columns | null_source_columns
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Join source excerpts to their candidate documents and verify each match."""

    def join_texts(requests: DataFrame) -> DataFrame:
        requested_texts, _ = split_by_owner(texts, "owner", requests.select("owner"))
        distinct_texts = requested_texts.groupBy("owner").agg(
            collect_set("text").alias("texts")
        )
        joined = distinct_texts.join(requests, "owner").withColumn(
            "text", explode("texts")
        )
        return joined.select("owner", xxhash64("text"), "text", "requests")

    by_source = candidates.filter("source IS NOT NULL").groupBy(
        col("source").alias("owner")
    )
    ranges = by_source.agg(
        expr("collect_set(array(source_start, source_stop)) AS requests")
    )
    excerpts = settle(
        flat_map_rows(
            join_texts(ranges), partial(_extract_excerpts, passages), _EXCERPTS_SCHEMA
        )
    )
    candidate_struct = struct("source", "source_digest", "start", "stop", "tokens")
    by_owner = salted_join(
        candidates, excerpts, _EXCERPT_KEY_COLUMNS, spread_by=["owner"]
    ).groupBy("owner")
    by_owner = settle(
        by_owner.agg(sort_array(collect_list(candidate_struct)).alias("requests"))
    )
    schema = f"{MATCHES_SCHEMA}, words binary, offsets binary, whole binary"
    return flat_map_rows(
        join_texts(by_owner), partial(_verify_candidates, passages), schema
    )


def _extract_excerpts(passages: PassageConfig, row: tuple) -> Iterator[tuple]:
    owner, digest, text, ranges = row
    tokens = hash_text_shingles(text, passages.shingle_words)
    return (
        (owner, start, stop, digest, tokens[start:stop].tobytes())
        for start, stop in ranges
    )


def _verify_candidates(passages: PassageConfig, row: tuple) -> Iterator[tuple]:
    """Yield a document's verified matches, then any unresolved segments that aren't exact copies."""
    owner, digest, text, candidates = row
    document = QuerySegment(passages, word_hashes(text))
    offsets = word_offsets(text)
    unresolved, exact_copies = [], set()
    for source, source_digest, first, last, tokens in map(dict.values, candidates):
        if source is None:
            unresolved.append((first, min(last, len(document.tokens))))
            continue
        source_tokens = np.frombuffer(tokens, np.uint64)
        for *span, jaccard in document.cut_like(source_tokens, first, last):
            if np.array_equal(source_tokens, document.tokens[first:last]):
                exact_copies.add(tuple(span))
            yield owner, digest, *offsets[
                span
            ], source, source_digest, jaccard, None, None, None
    for first, last in unresolved:
        stop = last + passages.shingle_words - 1
        if last - first >= passages.width and (first, stop) not in exact_copies:
            segment_offsets = offsets[first : stop + 1].astype(np.int32)
            arrays = (
                document.words[first:stop],
                segment_offsets,
                document.whole[first:last],
            )
            yield owner, digest, segment_offsets[0], segment_offsets[
                -1
            ], None, None, None, *(array.tobytes() for array in arrays)
