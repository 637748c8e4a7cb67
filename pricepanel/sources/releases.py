"""Read deliveries: folders of Latin-1 files, each with a banner line, a header line and a body.

Spark's CSV reader cannot skip a banner or handle a different header per file, so the files are
read with the text source. A first pass reads only the banner and header, which is enough to
validate a delivery. The requested bodies are then read twice in *blocks* (input splits): once to
count their lines, and once to return them with line numbers. No line is copied or shuffled.

A release too large to deliver as a single file may be a folder of the same name, whose part files
are concatenated in name order.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce
from itertools import islice
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    nth_value,
    replace,
    when,
)

from pricepanel.functions.text import is_blank_line
from pricepanel.operators.deliveries import FILE_SUFFIXES
from pricepanel.operators.joins import broadcast_if_small, materialise
from pricepanel.runtime.files import HadoopFileSystem, escape_glob_path
from pricepanel.runtime.session import rebind_to_session, clone_session, create_local_df

ENCODING = "ISO-8859-1"

# line_id = file_id * LINES_PER_FILE + the line's number among the file's non-blank body lines.
LINES_PER_FILE = 2**36

# Captures a release's folder and file name from its own path or that of one of its part files.
_RELEASE_PATH_PATTERN = (
    rf"(.*)/([^/]*(?:{'|'.join(map(re.escape, FILE_SUFFIXES.values()))}))(?:/[^/]*)?$"
)
_PARTS_SCHEMA = "path string, file_id bigint, delivery_id bigint, file_name string"
_BLOCK_KEY = ["path", "start"]
_HEADER_LINE_COUNT = 2
_SMALL_FILE_BYTES = 2**20

# Force one task per file: never split a file, and set the open cost too high to combine files.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(2**40),
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class ReleaseFiles:
    """Reader for the quote and zone files in ``folders``, which must not change while in use.

    ``files`` has one row per file, with ``file_id`` assigned in order of delivery id and file name.
    """

    def __init__(self, spark: SparkSession, folders: Mapping[int, str]):
        self._spark, self._folders = spark, dict(folders)
        # Both passes over a body must see the same blocks, even if executors are added or removed.
        partition_conf = {
            "spark.sql.files.minPartitionNum": str(
                spark.sparkContext.defaultParallelism
            )
        }
        self._session = clone_session(spark, partition_conf)
        text_df = _read_lines(spark, folders.values(), FILE_SUFFIXES)
        parts = _parts(spark, folders, text_df.inputFiles()).join(
            self._heads(text_df), "path", "left"
        )
        file_window = Window.partitionBy("file_id").orderBy("path", "place")
        full_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        banner, header = (
            nth_value("line_text", n, True).over(full_window) for n in (1, 2)
        )
        parts = parts.withColumns(
            {
                "banner_line": banner,
                "header_line": header,
                "before": lag("path").over(file_window),
            }
        )
        parts = parts.filter("NOT before <=> path").withColumn(
            "opens_file", isnull("before")
        )
        self._parts = materialise(parts.drop("place", "line_text", "before").fillna(""))
        self.files = self._parts.filter("opens_file").drop("path", "opens_file")

    def lines(
        self,
        kinds: Collection[str] = tuple(FILE_SUFFIXES),
        delivery_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the non-blank body lines for the given file kinds and deliveries.

        No other files are opened. ``line_id`` is unique and increases in file order.
        """
        folders = map(
            self._folders.get, self._folders if delivery_ids is None else delivery_ids
        )
        text_df = rebind_to_session(
            _read_lines(self._session, folders, kinds), self._spark
        )
        # The id only increments when its branch is evaluated, so blank lines leave no gaps.
        non_blank_id = when(~is_blank_line("line_text"), monotonically_increasing_id())
        text_df = text_df.withColumn("filled", non_blank_id)
        lines = text_df.join(broadcast_if_small(self._blocks(text_df)), _BLOCK_KEY)
        return lines.filter("filled + shift > 0").selectExpr(
            f"file_id * {LINES_PER_FILE} + filled + shift AS line_id",
            "file_id",
            "line_text",
        )

    def _heads(self, text_df: DataFrame) -> DataFrame:
        """Return the first lines of each part file. Small files share tasks and are read fully."""
        session = clone_session(self._spark, _TASK_PER_FILE_SETTINGS)
        is_task_per_file = all(
            session.conf.get(key) == value
            for key, value in _TASK_PER_FILE_SETTINGS.items()
        )
        unsplit_df = rebind_to_session(
            _read_lines(session, self._folders.values(), FILE_SUFFIXES), self._spark
        )
        is_small = col("size") <= _SMALL_FILE_BYTES
        small_file_headers = _read_header_lines(text_df.filter(is_small), alone=False)
        return small_file_headers.union(
            _read_header_lines(unsplit_df.filter(~is_small), alone=is_task_per_file)
        )

    def _blocks(self, text_df: DataFrame) -> DataFrame:
        """Compute each block's offset (``shift``) from generated ids to body line numbers."""
        block_counts = text_df.groupBy(*_BLOCK_KEY).agg(
            F.min("filled").alias("first_filled"), F.count("filled").alias("n_filled")
        )
        header_count = sum(
            (~is_blank_line(col_name)).cast("int")
            for col_name in ("banner_line", "header_line")
        )
        parts = self._parts.select("path", "file_id", header_count.alias("in_head"))
        running_count = F.sum("n_filled").over(
            Window.partitionBy("file_id").orderBy(*_BLOCK_KEY)
        )
        offset = running_count + expr("1 - n_filled - in_head - first_filled")
        return block_counts.join(parts, "path").select(
            *_BLOCK_KEY, "file_id", offset.alias("shift")
        )


def _read_lines(
    session: SparkSession, folders: Iterable[str], kinds: Collection[str]
) -> DataFrame:
    """Read the lines of the given file kinds, with their block key and part file ``size``."""
    paths = sorted({escape_glob_path(str(folder)) for folder in folders})
    path = col("_metadata.file_path")
    # Filtering on the path alone lets Spark prune the other files without opening them.
    suffix_patterns = (rf"{re.escape(FILE_SUFFIXES[kind])}(/[^/]*)?$" for kind in kinds)
    text_df = session.read.text(paths, recursiveFileLookup=True)
    return text_df.filter(reduce(or_, map(path.rlike, suffix_patterns))).select(
        replace(path, lit(":///"), lit(":/")).alias("path"),
        col("_metadata.file_block_start").alias("start"),
        decode(col("value").cast("binary"), ENCODING).alias("line_text"),
        col("_metadata.file_size").alias("size"),
    )


def _read_header_lines(lines: DataFrame, *, alone: bool) -> DataFrame:
    """Read the first lines of each part file, stopping early if ``alone`` (one file per task)."""

    def take_header_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_path, remaining = None, 0
        for batch in islice(batches, _HEADER_LINE_COUNT if alone else None):
            offset = 0
            for path, count in map(
                dict.values, batch["path"].value_counts().to_pylist()
            ):
                remaining = remaining if path == current_path else _HEADER_LINE_COUNT
                yield batch.slice(offset, min(remaining, count))
                current_path = path
                remaining = max(remaining - count, 0)
                offset = offset + count

    lines = lines.filter("start = 0").select("path", "line_text")
    lines = lines.withColumn("place", monotonically_increasing_id())
    return lines.mapInArrow(take_header_lines, lines.schema)


def _parts(
    spark: SparkSession, folders: Mapping[int, str], paths: list[str]
) -> DataFrame:
    """Map each path in Spark's file listing, which includes empty files, to its release."""
    delivery_ids_by_uri = {}
    for delivery_id, folder in folders.items():
        uri = (
            HadoopFileSystem(spark, str(folder)).uri(str(folder)).replace(":///", ":/")
        )
        delivery_ids_by_uri.setdefault(uri, []).append(delivery_id)
    matches = filter(
        None,
        (re.match(_RELEASE_PATH_PATTERN, path.replace(":///", ":/")) for path in paths),
    )
    part_files = sorted(
        (delivery_id, unquote(match[2]), match[0])
        for match in matches
        for delivery_id in delivery_ids_by_uri.get(match[1], [])
    )
    file_ids = {}
    rows = [
        (path, file_ids.setdefault(tuple(file_key), len(file_ids) + 1), *file_key)
        for *file_key, path in part_files
    ]
    return create_local_df(spark, rows, _PARTS_SCHEMA)
