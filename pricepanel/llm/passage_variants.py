"""Find the sources of near duplicates among all earlier variants of a passage.

The earliest document with a given min-hash may be too dissimilar to a segment even though a later
one matches. Token frequencies are therefore computed across the unresolved segments. Most segments
are pruned because too few of their tokens occur earlier. The rest are compared with the segments
containing those tokens in rounds of increasing size, rarest token first. Once a token's posting
list is exhausted, it cannot occur in any further source, and a segment's search stops when its
remaining tokens cannot form a passage. Tokens with identical posting lists are probed once, as a
token group (the ``company`` column).

The first round also looks for sources that would extend a removed span. Unless the search is exact,
later rounds cover only passages with no verified match yet, with no limit on candidate count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    length,
    lit,
    sort_array,
    struct,
)

from pricepanel.llm.arrays import to_binary_array, lengths_to_offsets, run_bounds
from pricepanel.llm.census import SharedKeyRecords, aggregate_shared_keys
from pricepanel.llm.compact_windows import hash_shingles
from pricepanel.llm.documents import split_by_owner
from pricepanel.llm.passages import PassageConfig, QuerySegment, tokens_in
from pricepanel.llm.shards import (
    Batches,
    flat_map_rows,
    chunk_by_size,
    iter_rows,
    salted_join,
    settle,
)
from pricepanel.operators.joins import get_shuffle_partitions

_POSTING_DTYPE = np.dtype(
    [("key", "<i8"), ("owner", "<i8"), ("id", "<i8"), ("asks", "?")]
)
_TOKEN_STATS_DTYPE = np.dtype(
    [("token", "<i8"), ("holders", "<i8"), ("company", "<i8")]
)
_SEGMENT_COLUMNS = ["id", "owner", "digest", "offsets", "words", "whole"]
_QUERY_SCHEMA = (
    "id long, owner long, digest long, offsets binary, words binary, whole binary, known binary, "
    "probes array<long>"
)
MATCHES_SCHEMA = (
    "owner long, digest long, start long, stop long, source long, source_digest long, "
    "similarity double"
)
_FIRST_REACH, _WAVE_GROWTH = 16, 8
_CANDIDATES_PER_BATCH = 64
_CELLS_AT_ONCE = 2**16


def find_variant_passages(segments: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return passages that segments share with earlier segments, as ``MATCHES_SCHEMA`` rows.

    A segment is the byte range ``start`` to ``stop`` of the row keyed by ``owner`` and ``digest``.
    ``words`` and ``offsets`` hold its word hashes and offsets, and ``whole`` marks intact tokens.
    """
    segments = segments.selectExpr(
        "*",
        "xxhash64(owner, digest, start, stop) AS id",
        "unhex(md5(words)) AS wording",
        "contains(whole, X'01') AS asks",
    )
    earliest = segments.groupBy("wording").agg(
        F.min(struct("owner", "digest")).alias("first")
    )
    segments = settle(salted_join(segments, earliest, ["wording"], spread_by=["id"]))
    matches = segments.filter("first.owner < owner AND asks").selectExpr(
        "owner",
        "digest",
        "start",
        "stop",
        "first.owner AS source",
        "first.digest AS source_digest",
        "1D AS similarity",
    )
    distinct_segments = segments.filter("first.owner = owner")
    token_stats = settle(_compute_token_stats(distinct_segments, passages))
    query_stats = token_stats.filter("length(known) > 0").select("id", "known")
    queries = (
        distinct_segments.filter("asks")
        .join(query_stats, "id")
        .withColumn("cuts", lit(None).cast("binary"))
    )
    group_members = settle(
        token_stats.selectExpr("id AS partner", "owner AS source", "inline(companies)")
    )
    reach = _FIRST_REACH
    while True:
        query_fn = partial(_build_query, passages, reach)
        queries = settle(
            flat_map_rows(
                queries.select(*_SEGMENT_COLUMNS, "known", "cuts"),
                query_fn,
                _QUERY_SCHEMA,
            )
        )
        if queries.isEmpty():
            return matches
        candidates = _join_candidate_sources(
            queries, group_members, distinct_segments, reach
        )
        new_matches = settle(
            flat_map_rows(
                candidates,
                partial(_match_sources, passages),
                f"id long, {MATCHES_SCHEMA}",
            )
        )
        removed_spans = new_matches.groupBy("id").agg(
            expr("collect_set(array(start, stop)) AS cuts")
        )
        queries = queries.filter("length(known) > 0").join(removed_spans, "id", "left")
        matches = matches.union(new_matches.drop("id"))
        reach = reach * _WAVE_GROWTH


def _compute_token_stats(segments: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return each segment's token groups (``companies``) and stats for tokens seen earlier (``known``).

    In each group, a segment has a rank (``turn``) below the group's segment count. The earliest
    ranks first; the rest keep the same order in all groups, so that probing different groups
    returns largely the same candidates.
    """
    n_tokens = segments.agg(F.sum(length("whole"))).first()[0] or 0
    schema = "id long, owner long, known binary, companies array<struct<company: long, turn: long>>"
    texts = segments.select("owner", "id", "asks", "words")
    return aggregate_shared_keys(
        texts,
        partial(_build_postings, passages),
        _POSTING_DTYPE,
        n_tokens,
        _summarize_shared_tokens,
        schema,
    )


def _build_postings(passages: PassageConfig, batches: Batches) -> Iterator[np.ndarray]:
    for owner, segment_id, is_query, words in iter_rows(batches):
        tokens = np.sort(
            hash_shingles(np.frombuffer(words, np.uint64), passages.shingle_words)
        )
        tokens = tokens[run_bounds(tokens)[:-1]]
        postings = np.array([(0, owner, segment_id, is_query)], _POSTING_DTYPE).repeat(
            len(tokens)
        )
        postings["key"] = tokens
        yield postings


def _summarize_shared_tokens(shared: SharedKeyRecords) -> Batches:
    order = np.lexsort((shared.company, shared.records["id"]))
    records, earliest, segment_counts, group_ids = (
        values.take(order) for values in shared
    )
    bounds = run_bounds(records["id"])
    seen_earlier = earliest["owner"] < records["owner"]

    needs_stats = seen_earlier & records["asks"]
    token_stats = np.empty(np.count_nonzero(needs_stats), _TOKEN_STATS_DTYPE)
    token_stats["token"], token_stats["holders"] = (
        records["key"][needs_stats],
        segment_counts[needs_stats],
    )
    token_stats["company"] = group_ids[needs_stats]

    group_starts = np.union1d(bounds, run_bounds(group_ids))[:-1]
    ranks = (records["id"] % 2**32 / 2**32 * segment_counts * seen_earlier)[
        group_starts
    ].astype(np.int64)
    groups = pa.StructArray.from_arrays(
        [group_ids[group_starts], ranks], ["company", "turn"]
    )
    yield pa.record_batch(
        {
            "id": records["id"][bounds[:-1]],
            "owner": records["owner"][bounds[:-1]],
            "known": to_binary_array(
                token_stats, lengths_to_offsets(needs_stats)[bounds]
            ),
            "companies": pa.ListArray.from_arrays(
                group_starts.searchsorted(bounds), groups
            ),
        }
    )


def _join_candidate_sources(
    queries: DataFrame, group_members: DataFrame, segments: DataFrame, reach: int
) -> DataFrame:
    """Join each query to the earlier segments ranked below ``reach``, in bounded-size batches."""
    probes = queries.select("id", "owner", explode("probes").alias("company"))
    eligible_members = group_members.filter(f"turn < {reach}").join(
        probes.select("company"), "company", "semi"
    )
    candidates = salted_join(probes, eligible_members, ["company"], spread_by=["id"])
    batch_expr = f"pmod(partner, {max(reach // _CANDIDATES_PER_BATCH, 1)}) AS portion"
    pairs = settle(
        candidates.filter("source < owner")
        .selectExpr("id", "partner", batch_expr)
        .distinct()
    )
    sources = segments.selectExpr(
        "id AS partner", "struct(owner, digest, words) AS source"
    )
    sources, _ = split_by_owner(sources, "partner", pairs.select("partner"))
    query_segments = queries.select("id", struct(*_SEGMENT_COLUMNS).alias("own"))
    return (
        salted_join(pairs, sources, ["partner"], spread_by=["id"])
        .unionByName(
            pairs.drop("partner").distinct().join(query_segments, "id"),
            allowMissingColumns=True,
        )
        .repartition(get_shuffle_partitions(pairs), "id", "portion")
        .groupBy("id", "portion")
        .agg(F.first("own", True).alias("own"), collect_list("source").alias("sources"))
        .select("own.*", sort_array("sources"))
    )


def _build_query(passages: PassageConfig, reach: int, row: tuple) -> Iterator[tuple]:
    """Yield the segment if it can still match, with its remaining tokens and the groups to probe."""
    *segment_key, offsets, words, whole, token_stats, removed_spans = row
    segment = QuerySegment(passages, words, whole)
    for span in removed_spans or ():
        segment.cut(*np.frombuffer(offsets, np.int32).searchsorted(span))
    token_stats = np.frombuffer(token_stats, _TOKEN_STATS_DTYPE)
    tokens = segment.tokens.view(np.int64)
    token_stats = token_stats.take(token_stats["token"].argsort())
    aligned_stats = token_stats.take(
        token_stats["token"].searchsorted(tokens), mode="clip"
    )
    shared = aligned_stats["token"] == tokens
    if reach > _FIRST_REACH and not passages.exact:
        shared &= segment.whole
    if (
        not (shared & segment.whole).any()
        or not (viable := segment.hopeful(shared)).any()
    ):
        return
    # Trim to the viable range: tokens outside it cannot match, and dropping them tightens the bound.
    first, last = viable.nonzero()[0][[0, -1]] + (0, 1)
    stop, aligned_stats = last + passages.shingle_words - 1, aligned_stats[first:last]
    segment = QuerySegment(
        passages, segment.words[first:stop], segment.whole[first:last].tobytes()
    )
    if (viable := segment.hopeful(viable[first:last])).any():
        probes, remaining = _probes(segment, aligned_stats, viable, reach)
        segment_arrays = (
            np.frombuffer(offsets, np.int32)[first : stop + 1],
            segment.words,
            segment.whole,
        )
        yield *segment_key, *(
            array.tobytes() for array in (*segment_arrays, aligned_stats[remaining])
        ), probes


def _probes(
    segment: QuerySegment, token_stats: np.ndarray, viable: np.ndarray, reach: int
) -> tuple:
    """Select enough of the rarest token groups that probing them fully rules out further matches.
    If the groups within ``reach`` are not enough, also partially probe the rarest remaining ones.
    """
    positions = viable.nonzero()[0]
    positions = positions[
        np.lexsort(
            (token_stats["company"][positions], token_stats["holders"][positions])
        )
    ]
    bounds = run_bounds(token_stats["company"][positions])
    ranks = np.full(len(viable), -1)
    ranks[positions] = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    groups = token_stats[positions[bounds[:-1]]]

    n_within_reach = int(np.count_nonzero(groups["holders"] <= reach))
    prefix_sizes = np.unique(
        np.minimum(2 ** np.arange(n_within_reach.bit_length() + 1), n_within_reach)
    )
    remaining_masks = segment.hopeful(ranks >= prefix_sizes[:, None])
    prefix_index = np.append(remaining_masks[:-1].any(axis=1), False).argmin()
    pending_positions = np.flatnonzero(remaining_masks[prefix_index] & segment.whole)
    section_starts = run_bounds(pending_positions // segment.passages.width)[:-1]
    sampled_ranks = np.minimum.reduceat(ranks[pending_positions], section_starts)
    return (
        groups["company"][
            np.union1d(np.arange(prefix_sizes[prefix_index]), sampled_ranks)
        ],
        remaining_masks[prefix_index],
    )


def _match_sources(passages: PassageConfig, row: tuple) -> Iterator[tuple]:
    *segment_key, offsets, words, whole, sources = row
    segment = QuerySegment(passages, words, whole)
    offsets = np.frombuffer(offsets, np.int32)
    for chunk in chunk_by_size(sources, _CELLS_AT_ONCE, lambda _: len(segment.tokens)):
        texts = (np.frombuffer(source["words"], np.uint64) for source in chunk)
        source_tokens = [hash_shingles(text, passages.shingle_words) for text in texts]
        viable_masks = segment.hopeful(
            np.array([tokens_in(segment.tokens, tokens) for tokens in source_tokens])
        )
        for source, tokens, viable in zip(chunk, source_tokens, viable_masks):
            if (viable & segment.whole).any():
                first, last = viable.nonzero()[0][[0, -1]]
                for *span, jaccard in segment.cut_like(tokens, first, last + 1):
                    yield *segment_key, *offsets[span], source["owner"], source[
                        "digest"
                    ], jaccard
