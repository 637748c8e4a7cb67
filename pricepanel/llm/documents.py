"""Column expressions and join helpers shared by the document operators."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricepanel.operators.joins import lookup_join, split_by_membership_filter

MAX_FILTER_WORDS = 2**20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_WHITE_SPACE = re.compile(rb"\s")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def word_count() -> Column:
    """Return the number of words in the ``text`` column, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_lowercase_words(
    text: bytes, chunk_bytes: int = 2**20
) -> Iterator[list[bytes]]:
    """Yield the ASCII-lowercased words of a text in chunks of about ``chunk_bytes`` bytes."""
    start = 0
    while start < len(text):
        space = _WHITE_SPACE.search(text, start + chunk_bytes)
        stop = space.end() if space else len(text)
        yield text[start:stop].lower().split()
        start = stop


def row_key(*extra_columns: Column) -> Column:
    """Build the join key ``key``, which maps results to rows even with null or duplicate ids.

    ``owner`` is ``doc_id``, or the maximum long if that is null. ``digest`` is a hash of the text
    and any ``extra_columns``.
    """
    owner = coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("owner")
    return struct(owner, xxhash64(text_bytes(), *extra_columns).alias("digest")).alias(
        "key"
    )


def whole_row_key(docs: DataFrame) -> Column:
    """Build a :func:`row_key` that distinguishes rows that differ in any column."""
    other_columns = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    return row_key(to_json(struct(*other_columns)))


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``key`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), key)


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding the given columns or replacing those of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, col(f"new_{name}"))
        rows = rows.withColumn(f"new_{name}", column)
    return rows.select(row.alias("row")).select("row.*")


def split_by_owner(
    rows: DataFrame, owner: str, owners: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose document may be in ``owners`` and all the others."""
    return split_by_membership_filter(rows, owner, owners, MAX_FILTER_WORDS)


def merge_spans(raw_spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent byte ranges into maximal ``spans``.

    Each input row has a :func:`row_key`, a ``start`` and a ``stop``. ``extra_aggs`` are additional
    per-document aggregates, and rows with a null ``start`` contribute only to those.
    The data collected for a document is proportional to its length.
    """
    span = when(col("start").isNotNull(), struct("start", "stop"))
    grouped = raw_spans.groupBy("key").agg(
        collect_set(span).alias("marks"), *extra_aggs
    )
    sorted_bounds = grouped.withColumns(
        {"starts": sort_array("marks.start"), "stops": sort_array("marks.stop")}
    )
    spans = arrays_zip(
        expr("filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true))"),
        expr("filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true))"),
    )
    return sorted_bounds.withColumn("spans", spans.cast(SPANS_TYPE)).drop(
        "marks", "starts", "stops"
    )


def join_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join documents, nested as ``row``, to materialized :func:`merge_spans` output.

    Unmatched documents get an empty ``spans`` array.
    """
    candidates, unmatched = split_by_owner(
        wrap_rows_with_key(docs, row_key()), "key.owner", spans.select("key.owner")
    )
    joined = lookup_join(candidates, spans, ["key"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def total_span_bytes() -> Column:
    """Return the total number of bytes in ``spans``."""
    return expr("aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)")


def remove_spans(text: Column, *, whole_characters: bool) -> Column:
    """Remove the byte ranges in ``spans`` from a text.

    With ``whole_characters``, also remove any UTF-8 character that a span partially covers.
    """
    spans = col("spans")

    def join_segments(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            candidates = transform(
                sequence(lit(0), lit(3)), lambda i: offset + direction * i
            )
            return coalesce(get(F.filter(candidates, is_char_boundary), 0), offset)

        def is_char_boundary(offset: Column) -> Column:
            return ~substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        def extract_segment(start: Column, stop: Column) -> Column:
            start = align_offset(start.cast("int"), 1)
            stop = align_offset(stop.cast("int"), -1)
            return substring(data, start + 1, stop - start).cast("string")

        starts = array_prepend(spans["stop"], lit(0).cast("long"))
        stops = array_append(spans["start"], length(data).cast("long"))
        return array_join(zip_with(starts, stops, extract_segment), "")

    # Bind the bytes to a lambda variable so the text is cast once rather than once per segment.
    remaining_text = transform(array(text.cast("binary")), join_segments)[0]
    return when(size(spans) > 0, remaining_text).otherwise(text)
