"""Tables that hold the latest state of each series, zone or province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pricepanel.functions.periods import period_ordinal
from pricepanel.operators.quotes import keep_last_per_period, filter_series_quotes
from pricepanel.operators.serving import flatten_quote_exprs, filter_trend_quotes
from pricepanel.schema import SERIES_KEY, ZONE_DESCRIPTION_COLUMNS
from pricepanel.sources.growing import KEEP_VERSIONS, CompactingTable
from pricepanel.sources.stored import StoredTable
from pricepanel.streaming.sinks import start


class SeriesState:
    """Tracks the latest two quotations per series, applying corrections and ignoring older rows.

    The table itself holds the state. Batches are reduced with standard aggregates, so a skewed
    series is combined map-side rather than sent to a single task. Only the aggregated batch is
    written, and replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int = KEEP_VERSIONS
    ):
        self._table = CompactingTable(
            spark, f"{folder}/series", self._newest_two, keep_versions
        )
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, quotes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the state from a stream of quotations."""
        quote_expr = "struct(period, src_row, sale_min, sale_max)"
        updates_df = filter_series_quotes(quotes).selectExpr(
            *SERIES_KEY, f"array({quote_expr}) AS newest"
        )
        self._table.create(updates_df.schema)
        writer = updates_df.writeStream.foreachBatch(
            lambda batch_df, _: self._table.add(batch_df)
        )
        return start(writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current state, one row per series."""
        state_df = self._table.read()
        latest_two_df = state_df.selectExpr(
            *SERIES_KEY, "newest[0] AS last", "get(newest, 1) AS prev"
        )
        return latest_two_df.selectExpr(
            *SERIES_KEY, *flatten_quote_exprs("last"), *flatten_quote_exprs("prev")
        )

    @staticmethod
    def _newest_two(df: DataFrame) -> DataFrame:
        quotes_expr = "collect_list(struct(period, src_row, sale_min, sale_max))"
        return (
            df.selectExpr(*SERIES_KEY, "inline(newest)")
            .transform(keep_last_per_period)
            .groupBy(*SERIES_KEY)
            .agg(expr(f"slice(sort_array({quotes_expr}, false), 1, 2) AS newest"))
        )


class ZoneRegister:
    """Tracks the latest description and first and last snapshot period of every zone seen."""

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int = KEEP_VERSIONS
    ):
        self._table = CompactingTable(
            spark, f"{folder}/zones", self._latest, keep_versions
        )
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, snapshots: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the register from a stream of zone snapshots."""
        updates_df = snapshots.filter("zone_id IS NOT NULL").selectExpr(
            "zone_id",
            "period AS first_period",
            "period AS last_period",
            *ZONE_DESCRIPTION_COLUMNS,
        )
        self._table.create(updates_df.schema)
        writer = updates_df.writeStream.foreachBatch(
            lambda batch_df, _: self._table.add(batch_df)
        )
        return start(writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current register, one row per zone."""
        return self._table.read()

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("zone_id")
            .agg(
                F.min("first_period").alias("first_period"),
                F.max(struct("last_period", *ZONE_DESCRIPTION_COLUMNS)).alias("latest"),
            )
            .select("zone_id", "first_period", "latest.*")
        )


class ProvinceTrend:
    """Tracks each province's mean log price per period and its change from the previous semester.

    The state is one count and sum per province and period. A late row also affects the next
    period's change, so this small table is fully overwritten after every batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int = KEEP_VERSIONS
    ):
        self._table = StoredTable(spark, f"{folder}/trend", keep_versions=keep_versions)
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, quotes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the trend from a stream of quotations."""
        means = (
            filter_trend_quotes(quotes)
            .groupBy("province", "period")
            .agg(count("*").alias("n_rows"), avg("log_mid").alias("mean_log_mid"))
        )
        self._table.create(self._with_change(means).schema)
        writer = means.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self._table.replace(self._with_change(batch_df))
        )
        return start(writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current trend, one row per province and period."""
        return self._table.read()

    @staticmethod
    def _with_change(means: DataFrame) -> DataFrame:
        province_window = Window.partitionBy("province").orderBy(
            period_ordinal("period")
        )
        delta = col("mean_log_mid") - F.max("mean_log_mid").over(
            province_window.rangeBetween(-1, -1)
        )
        return means.withColumn("delta_prov", coalesce(delta, lit(0.0)))
