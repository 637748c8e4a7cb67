"""Streaming ingestion of raw quote lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from pricepanel.functions.prices import is_valid_range
from pricepanel.operators.parsing import parse_quotes, find_undated_quote_lines
from pricepanel.runtime.files import escape_glob_path
from pricepanel.schema import QUOTATIONS, RELEASE_LINES
from pricepanel.streaming.sinks import start


class ReleaseIngest:
    """Appends parsed quotations to one table and quarantines lines from undated files in another.

    Parsing is stateless and needs no shuffle. Spark's file sink logs the files of each
    batch, which gives exactly-once appends.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, files: DataFrame, lines: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start ingesting the ``lines`` stream, using the static ``files`` table for metadata."""
        outputs = {
            "quotations": parse_quotes(files, lines).withColumnRenamed(
                "line_id", "src_row"
            ),
            "undated_lines": find_undated_quote_lines(files, lines),
        }
        return [
            start(
                df.writeStream.format("parquet").option(
                    "path", f"{self._folder}/{name}"
                ),
                f"{self._folder}/checkpoint/{name}",
                trigger_interval,
            )
            for name, df in outputs.items()
        ]

    def quotations(self) -> DataFrame:
        """Return the quotations ingested so far, with their delivery and file ids."""
        return self._read(
            "quotations", f"delivery_id bigint, file_id bigint, {QUOTATIONS}"
        )

    def undated_lines(self) -> DataFrame:
        """Return the lines from undated files quarantined so far."""
        source_schema = "delivery_id bigint, file_name string, banner_line string"
        return self._read("undated_lines", f"{RELEASE_LINES}, {source_schema}")

    def summary(self) -> DataFrame:
        """Return ingestion statistics per delivery and period."""
        return (
            self.quotations()
            .groupBy("delivery_id", "period")
            .agg(
                count("*").alias("n_rows"),
                count_if(is_valid_range()).alias("n_valid"),
                count_distinct("zone_id").alias("n_zones"),
                F.sum("sale_min").alias("sum_sale_min"),
            )
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            escape_glob_path(f"{self._folder}/{name}")
        )
