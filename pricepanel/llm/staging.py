"""Run checkpointed pipeline stages so an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from pricepanel.llm.queries import read
from pricepanel.runtime.files import escape_glob_path
from pricepanel.runtime.workspace import temporary_tables
from pricepanel.sources.stored import VersionStore

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, out_dir: str
) -> DataFrame:
    """Apply the stages to ``documents`` in ``data_dir``, checkpointing each under ``out_dir``.

    A stage is skipped if its checkpoint was built from the current input files, so changing the
    documents reruns the whole pipeline. Code changes are not detected: a modified stage needs a
    new name or output directory.
    """
    docs = read(spark, data_dir, "documents")
    for name, stage in stages:
        store = VersionStore(spark, f"{out_dir}/{name}")
        input_fingerprint = _fingerprint_files(docs)
        checkpoint = store.newest()
        if checkpoint is None or checkpoint.notes.get("made_from") != input_fingerprint:
            with store.adding() as checkpoint, temporary_tables():
                stage(spark, docs, data_dir).write.parquet(f"{checkpoint.path}/rows")
                checkpoint.notes["made_from"] = input_fingerprint
        docs = spark.read.parquet(escape_glob_path(f"{checkpoint.path}/rows"))
    return docs


def _fingerprint_files(df: DataFrame) -> int:
    """Hash the path, size and mtime of each file that has rows, without reading data columns."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes_df = df.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes_df.agg(bit_xor("file")).first()[0] or 0
