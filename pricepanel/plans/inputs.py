"""Loaders for the inputs shared across queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricepanel.ml.quantile import QuantileModel
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.valuation import Market
from pricepanel.runtime.session import run_concurrently, create_local_df
from pricepanel.runtime.workspace import ScratchFolder
from pricepanel.sources.archive import restore_deliveries
from pricepanel.sources.tables import read_table


def quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quotations table."""
    return read_table(spark, data_dir, "quotations")


def zone_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-period zone snapshots."""
    return read_table(spark, data_dir, "zone_snapshots")


def valuation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the property valuation requests."""
    return read_table(spark, data_dir, "valuation_requests")


def load_production_model(spark: SparkSession, data_dir: str) -> QuantileModel:
    """Load the production quantile models."""
    return QuantileModel.from_nodes(read_table(spark, data_dir, "model_nodes"))


def load_calendar_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[Calendar, QuantileModel]:
    """Concurrently load the calendar and model needed to build a forecast query plan."""
    quotes = quotations(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: Calendar.of(quotes),
        lambda: load_production_model(spark, data_dir),
    )


def load_market_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[Market, QuantileModel]:
    """Concurrently load the market and model needed to build a valuation query plan."""
    quotes = quotations(spark, data_dir)
    return run_concurrently(
        spark, lambda: Market.of(quotes), lambda: load_production_model(spark, data_dir)
    )


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived release files and their lines."""
    files = read_table(spark, data_dir, "release_files")
    return files, read_table(spark, data_dir, "release_lines")


@contextmanager
def delivery_folders(spark: SparkSession, data_dir: str) -> Iterator[dict[int, str]]:
    """Restore archived deliveries to temporary folders of Latin-1 files, removed on exit."""
    with ScratchFolder(spark, "deliveries") as scratch_dir:
        yield restore_deliveries(
            *read_archive(spark, data_dir), f"{scratch_dir}/restored"
        )


@contextmanager
def update_folders(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[dict[int, str], dict[int, str]]]:
    """Temporarily restore archived updates; yield folders and territories by sequence number."""
    files, lines = (
        read_table(spark, data_dir, f"update_{suffix}") for suffix in ("files", "lines")
    )
    join_keys = ["delivery_id", "update_no"]
    keys_by_seq = dict(enumerate(sorted(files.select(*join_keys).distinct().collect())))
    rows = [(seq, *key) for seq, key in keys_by_seq.items()]
    seq_df = create_local_df(
        spark, rows, "number long, delivery_id long, update_no long"
    )
    files = (
        files.join(seq_df, join_keys)
        .drop(*join_keys)
        .withColumnRenamed("number", "delivery_id")
    )
    with ScratchFolder(spark, "updates") as scratch_dir:
        territory_names = {
            seq: str(key.delivery_id) for seq, key in keys_by_seq.items()
        }
        yield restore_deliveries(
            files, lines, f"{scratch_dir}/restored"
        ), territory_names


def get_stable_delivery_names(folders: dict[int, str]) -> dict[int, str]:
    """Return deterministic names for restored deliveries, whose paths vary between runs."""
    return {delivery_id: str(delivery_id) for delivery_id in folders}
