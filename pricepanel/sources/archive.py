"""Restore deliveries from the archive, which stores them in a files table and a lines table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from pricepanel.operators.deliveries import FILE_SUFFIXES, parse_file_periods
from pricepanel.operators.joins import broadcast_if_small, get_shuffle_partitions
from pricepanel.runtime.files import HadoopFileSystem
from pricepanel.runtime.session import run_concurrently
from pricepanel.sources.releases import ENCODING

# File systems limit file name length. The file id prefix keeps truncated names unique.
_MAX_NAME_LENGTH = 200

# Part file names contain a five-digit task number and must sort lexicographically.
_MAX_TASKS = 100_000


def restore_deliveries(
    files: DataFrame,
    lines: DataFrame,
    output_dir: str,
    kinds: Sequence[str] = tuple(FILE_SUFFIXES),
) -> dict[int, str]:
    """Write each delivery's releases of the given ``kinds`` as Latin-1 files in ``output_dir``.

    ``output_dir`` must not exist yet. Returns a mapping from delivery id to directory. Each
    release is written directly to its final location as a directory of part files, so a large
    one is split across tasks. Its name is the ``file_id`` followed by the end of the archived
    file name, with path-unsafe characters replaced.
    """
    spark = files.sparkSession
    id_rows, _ = run_concurrently(
        spark,
        files.select("delivery_id").distinct().collect,
        lambda: _write_parts(
            parse_file_periods(files).filter(col("kind").isin(*kinds)),
            lines,
            output_dir,
        ),
    )
    delivery_dirs = {
        row.delivery_id: f"{output_dir}/delivery_id={row.delivery_id}"
        for row in id_rows
    }
    fs = HadoopFileSystem(spark, output_dir)
    for path in delivery_dirs.values():
        fs.make_folder(path)
    return delivery_dirs


def parse_archived_file_id(name_col: str) -> Column:
    """Extract the archive ``file_id`` from a column of :func:`restore_deliveries` file names."""
    return regexp_extract(name_col, r"^release=(-?\d+)~", 1).cast("bigint")


def _write_parts(files: DataFrame, lines: DataFrame, output_dir: str) -> None:
    safe_name = (
        f"right(regexp_replace(file_name, '[^A-Za-z0-9_.]', '-'), {_MAX_NAME_LENGTH})"
    )
    key_exprs = (
        "file_id",
        "delivery_id",
        f"concat(file_id, '~', {safe_name}) AS release",
    )
    headers = files.selectExpr(
        *key_exprs, "concat(banner_line, '\\n', header_line) AS line_text"
    )
    data_lines = lines.join(broadcast_if_small(files.selectExpr(*key_exprs)), "file_id")
    (
        headers.unionByName(data_lines, allowMissingColumns=True)
        .repartitionByRange(
            min(get_shuffle_partitions(lines), _MAX_TASKS), "file_id", "line_id"
        )
        .sortWithinPartitions("delivery_id", "release", "line_id")
        # The text sink writes a string's raw bytes without re-encoding them.
        .selectExpr(
            "delivery_id",
            "release",
            f"string(encode(line_text, '{ENCODING}')) AS value",
        )
        .write.partitionBy("delivery_id", "release")
        .text(output_dir)
    )
