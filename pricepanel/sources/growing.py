"""A table for frequent small appends, each with an amortized cost that scales with its own size."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.stored import StoredTable

KEEP_VERSIONS = 20

# A segment is compacted with all newer ones once they total this many times its row count.
_MERGE_RATIO = 3


class CompactingTable(StoredTable):
    """A table with size-tiered compaction, where each append writes a new segment directory.

    The segment count and write amplification grow only logarithmically with table size.
    ``combine`` reduces rows to one per key, and its result must not depend on how they were
    previously batched. It is applied on append, during compaction and on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        keep_versions: int = KEEP_VERSIONS,
    ):
        super().__init__(spark, root, keep_versions=keep_versions)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        metadata = self._versions.current().notes
        df = self._read_folders(metadata["folders"], metadata["schema"])
        return self._combine(df) if len(metadata["folders"]) > 1 else df

    def add(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows and commit them atomically with ``metadata``, then compact if needed."""
        previous = self.notes()
        segments = dict(
            zip(previous.get("folders", []), previous.get("sizes", []), strict=True)
        )
        segments = self._write_after(segments, df, metadata)
        names = list(segments)
        sizes = list(segments.values())
        for start, size in enumerate(sizes):
            if _MERGE_RATIO * size <= sum(sizes[start + 1 :]):
                merged_df = self._read_folders(names[start:], df.schema.jsonValue())
                self._write_after(dict(zip(names[:start], sizes)), merged_df, metadata)
                return

    def _write_after(
        self, retained_segments: dict[str, int], df: DataFrame, metadata: dict[str, Any]
    ) -> dict[str, int]:
        schema = df.schema.jsonValue()
        with self._versions.adding() as version:
            self._combine(df).write.parquet(version.path)
            num_rows = self._read_folders([version.name], schema).count()
            segments = (
                retained_segments | {version.name: num_rows}
                if num_rows
                else retained_segments
            )
            version.notes.update(metadata, schema=schema)
            version.notes.update(folders=[*segments], sizes=[*segments.values()])
        return segments
