"""Read and publish *editions*: the estimates, zone directory and manifest that an app consumes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pricepanel.operators.calendar import Calendar
from pricepanel.runtime.files import escape_glob_path
from pricepanel.runtime.session import run_concurrently, create_local_df
from pricepanel.schema import ESTIMATES, MANIFEST, ZONE_DIRECTORY
from pricepanel.sources.stored import Commit, Version, VersionStore


class CorruptEditionError(ValueError):
    """Raised when an edition's files do not match its manifest."""


@dataclass(frozen=True)
class Edition:
    """An edition's three published datasets, as DataFrames."""

    estimates: DataFrame
    directory: DataFrame
    manifest: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with the manifest, the actual row counts and the sum of ``est_mid``."""
        estimate_stats = self.estimates.agg(
            count("*").alias("n_estimate_rows"), F.sum("est_mid").alias("sum_est_mid")
        )
        directory_stats = self.directory.agg(count("*").alias("n_directory_rows"))
        combined = self.manifest.unionByName(estimate_stats, True).unionByName(
            directory_stats, True
        )
        return combined.agg(
            *(F.max(column).alias(column) for column in combined.columns)
        )

    def contents_by_town(self) -> DataFrame:
        """Count the estimates and zone directory rows per town."""
        estimates = self.estimates.selectExpr("town", "true AS is_estimate")
        combined = estimates.union(self.directory.selectExpr("town", "false"))
        return combined.groupBy("town").agg(
            expr("count_if(is_estimate) AS n_estimates"),
            expr("count_if(NOT is_estimate) AS n_directory_rows"),
        )


@dataclass(frozen=True)
class DraftEdition:
    """A staged edition, which is not visible to readers until it is published."""

    edition: Edition
    _folder: str
    _version: Version

    def publish(self, commit: Commit | None = None) -> Edition:
        """Publish all three datasets atomically, either immediately or as part of ``commit``."""
        spark = self.edition.manifest.sparkSession
        VersionStore(spark, self._folder, commit=commit).complete(self._version)
        return self.edition


def write_draft_edition(
    estimates: DataFrame,
    directory: DataFrame,
    calendar: Calendar,
    root: str,
    build_date: date | None = None,
) -> DraftEdition:
    """Stage a new edition under ``root``, leaving the published one unchanged."""
    spark = estimates.sparkSession
    store = VersionStore(spark, root)
    version = store.begin()
    run_concurrently(
        spark,
        lambda: estimates.write.parquet(f"{version.path}/estimates"),
        lambda: directory.write.parquet(f"{version.path}/zone_directory"),
    )
    manifest = {
        "target_period": "{}/{}".format(*divmod(calendar.target, 10)),
        "last_period": "{}/{}".format(*divmod(calendar.last, 10)),
        "build_date": (build_date or date.today()).isoformat(),
        "n_estimates": _read_estimates(spark, version.path).count(),
    }
    store.files.write_json(f"{version.path}/manifest.json", manifest)
    return DraftEdition(_open(spark, version.path), root, version)


def load_edition_or_empty(spark: SparkSession, root: str) -> Edition:
    """Load the current edition without validation, or an empty one if none has been published."""
    version = VersionStore(spark, root).newest()
    return _open(spark, version.path) if version else empty_edition(spark)


def empty_edition(spark: SparkSession) -> Edition:
    """Return an edition with no rows, representing the state before the first publish."""
    return Edition(
        *(
            create_local_df(spark, [], schema)
            for schema in (ESTIMATES, ZONE_DIRECTORY, MANIFEST)
        )
    )


def load_edition(spark: SparkSession, root: str) -> Edition:
    """Load the current edition, raising if its estimate count does not match the manifest."""
    edition = _open(spark, VersionStore(spark, root).current().path)
    manifest, actual = run_concurrently(
        spark, edition.manifest.first, edition.estimates.count
    )
    expected = manifest and manifest.n_estimates
    if expected != actual:
        raise CorruptEditionError(
            f"{root} holds {actual} estimates, but its manifest says {expected}"
        )
    return edition


def _read_estimates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ESTIMATES).parquet(escape_glob_path(f"{path}/estimates"))


def _open(spark: SparkSession, path: str) -> Edition:
    return Edition(
        _read_estimates(spark, path),
        spark.read.schema(ZONE_DIRECTORY).parquet(
            escape_glob_path(f"{path}/zone_directory")
        ),
        spark.read.schema(MANIFEST).json(escape_glob_path(f"{path}/manifest.json")),
    )
