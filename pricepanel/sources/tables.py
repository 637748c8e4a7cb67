"""Readers for input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.runtime.files import escape_glob_path
from pricepanel.runtime.session import read_with_small_splits
from pricepanel.schema import INPUT_TABLES

BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = escape_glob_path(f"{data_dir}/{name}.parquet")
    return read_with_small_splits(
        spark, lambda session: session.read.schema(INPUT_TABLES[name]).parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of bounded size."""
    # The file stream source needs a folder or a glob; only a glob also matches single-file tables.
    pattern = f"{escape_glob_path(str(data_dir))}/{{{name}.parquet}}"

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(INPUT_TABLES[name])
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(pattern)

    return read_with_small_splits(spark, read_stream)
