"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricepanel.runtime.workspace import ScratchTable
from pricepanel.sources.stored import StoredTable

BatchWriter = Callable[[DataFrame, int], None]


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def make_idempotent(table: StoredTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap a batch writer so that it skips a micro-batch replayed after a restart.

    ``write_batch`` must commit the ``batch_id`` to the table's metadata along with its rows; a
    batch whose id is already recorded is skipped. Every batch is first materialized to shared
    storage. This commits the streaming state exactly once, however often ``write_batch`` reads
    the rows, and moves them to the table's own session, where joins use adaptive query execution.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch_df, table.spark) as materialized_df:
            if table.notes().get("batch_id") != batch_id:
                write_batch(materialized_df, batch_id)

    return write_once
