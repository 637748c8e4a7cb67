"""Streaming valuation and daily outcome counts for valuation requests.

A request may be resent at any time, so seen ids are kept in the state store indefinitely. On a
cluster, the state store should be RocksDB. Each micro-batch of new requests is then processed
by the same operators as in a batch job.
"""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pricepanel.operators.valuation import (
    Market,
    condition_fallback,
    add_query_struct,
    value_properties,
)
from pricepanel.schema import VALUATIONS
from pricepanel.sources.growing import KEEP_VERSIONS, CompactingTable
from pricepanel.sources.stored import StoredTable
from pricepanel.streaming.sinks import make_idempotent, start

DAILY_OUTCOMES_SCHEMA = (
    "request_day date, status string, n_requests bigint, n_fallback bigint"
)


def deduplicate_requests(requests: DataFrame) -> DataStreamWriter:
    """Return a stream writer that emits each request only in the first micro-batch containing it.

    The state holds only ids. Requests are first deduplicated within each input partition, so
    that a heavily repeated request does not skew the task that holds its id.
    """
    return (
        requests.withColumn("read_by", spark_partition_id())
        .dropDuplicates(["request_id", "read_by"])
        .drop("read_by")
        .dropDuplicates(["request_id"])
        .writeStream
    )


class RequestValuations:
    """Streaming job that appends one valuation per request to a stored table."""

    def __init__(
        self, spark: SparkSession, base_dir: str, keep_versions: int = KEEP_VERSIONS
    ):
        self._table = CompactingTable(
            spark, f"{base_dir}/valuations", keep_versions=keep_versions
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(
        self,
        requests: DataFrame,
        market: Market,
        model: Transformer,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that values requests against a static market and model."""
        market.calendar.require_trend()
        market = market.materialized()

        def append_valuations(batch_df: DataFrame, batch_id: int) -> None:
            self._table.add(
                value_properties(batch_df, market, model), batch_id=batch_id
            )

        self._table.create(StructType.fromDDL(VALUATIONS))
        writer = deduplicate_requests(requests).foreachBatch(
            make_idempotent(self._table, append_valuations)
        )
        return start(writer, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the valuations written so far."""
        return self._table.read()


class DailyOutcomes:
    """Streaming job that counts requests and condition fallbacks by day and status."""

    def __init__(
        self, spark: SparkSession, base_dir: str, keep_versions: int = KEEP_VERSIONS
    ):
        self._table = StoredTable(
            spark, f"{base_dir}/outcomes", keep_versions=keep_versions
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(
        self, requests: DataFrame, market: Market, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that resolves requests against a static market."""
        market = market.materialized()

        def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
            query_counts = batch_df.groupBy(
                to_date("requested_at").alias("day"), "question"
            ).count()
            batch_counts = condition_fallback(query_counts, market).selectExpr(
                "day AS request_day",
                "status",
                "count AS n_requests",
                "if(cond_used != cond_requested, count, 0) AS n_fallback",
            )
            totals = (
                batch_counts.unionByName(self._table.read())
                .groupBy("request_day", "status")
                .agg(
                    *(
                        F.sum(column).alias(column)
                        for column in ("n_requests", "n_fallback")
                    )
                )
            )
            self._table.replace(totals, batch_id=batch_id)

        self._table.create(StructType.fromDDL(DAILY_OUTCOMES_SCHEMA))
        dated_df = add_query_struct(requests.filter("requested_at IS NOT NULL"))
        writer = deduplicate_requests(dated_df).foreachBatch(
            make_idempotent(self._table, merge_counts)
        )
        return start(writer, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._table.read()
