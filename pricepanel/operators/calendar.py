"""Period calendars and the temporal train/val/test split.

A year has two periods, so the list of periods stays small regardless of table size. It is
collected once and inlined into later query plans as literals, which enables partition pruning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when
from pyspark.sql.types import StructType

from pricepanel.functions.periods import next_period, period_label
from pricepanel.functions.prices import is_valid_range
from pricepanel.runtime.session import create_local_df
from pricepanel.runtime.workspace import materialize_if_cross_session
from pricepanel.schema import MAX_LAG_GAP

# Exclusive upper bounds on the fraction of rows preceding a train or val period, respectively.
TRAIN_LIMIT = 0.60
VAL_LIMIT = 0.80
SPLITS = ("train", "val", "test")
HOLDOUT_SPLITS = ("val", "test")


class TooFewPeriods(ValueError):
    """Raised when there are fewer than the two periods needed to compute a forecast trend."""


@dataclass(frozen=True)
class Calendar:
    """Observed periods in ascending order, indexed consecutively even if semesters are missing."""

    periods: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar from the distinct values of a DataFrame's ``period`` column."""
        return cls(
            tuple(
                sorted(row.period for row in df.select("period").distinct().collect())
            )
        )

    @property
    def last(self) -> int | None:
        """The latest period, or ``None`` if the calendar is empty."""
        return self.periods[-1] if self.periods else None

    @property
    def target(self) -> int | None:
        """The forecast target: the semester after the latest period."""
        return self.last and self.last + (1 if self.last % 10 == 1 else 9)

    def require_trend(self) -> "Calendar":
        """Return this calendar, or raise :class:`TooFewPeriods` if it has under two periods."""
        if len(self.periods) < 2:
            raise TooFewPeriods(
                f"at least two periods are needed, found {list(self.periods)}"
            )
        return self

    def among_latest(self, n_periods: int) -> Column:
        """Return a predicate matching rows whose ``period`` is among the latest ``n_periods``."""
        return (
            col("period") >= self.periods[-n_periods:][0]
            if self.periods
            else lit(False)
        )

    def index(self, period_col: str = "period") -> Column:
        """Return the zero-based index of ``period_col`` in this calendar."""
        periods_sql = f"cast(array({', '.join(map(str, self.periods))}) AS array<int>)"
        return expr(f"int(array_position({periods_sql}, {period_col})) - 1")

    def age(self, period_col: str) -> Column:
        """Return the number of calendar steps from ``period_col`` to the forecast target."""
        return len(self.periods) - self.index(period_col)


@dataclass(frozen=True)
class Timeline:
    """Per-period counts and split labels for training, collected from :func:`temporal_split`."""

    rows: Sequence[Row]
    schema: StructType

    @classmethod
    def of(cls, quotes: DataFrame) -> "Timeline":
        """Build a timeline by counting quotes per period and assigning each period to a split."""
        period_splits = temporal_split(count_by_period(quotes))
        return cls(sorted(period_splits.collect()), period_splits.schema)

    @property
    def calendar(self) -> Calendar:
        """The calendar of all periods."""
        return Calendar(tuple(row.period for row in self.rows))

    @property
    def usable(self) -> Calendar:
        """The calendar of periods with at least one valid quote."""
        return Calendar(tuple(row.period for row in self.rows if row.n_valid))

    @property
    def n_province_periods(self) -> int:
        """The number of distinct (province, period) pairs."""
        return sum(row.n_provinces for row in self.rows)

    def periods_of(self, *splits: str) -> list[int]:
        """Return the periods assigned to any of the given splits."""
        return [row.period for row in self.rows if row.split in splits]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the collected rows as a DataFrame."""
        return create_local_df(spark, self.rows, self.schema)


def count_by_period(quotes: DataFrame) -> DataFrame:
    """Count rows, valid rows and distinct provinces per period. Null counts as one province."""
    return (
        quotes.groupBy("period", "province")
        .agg(count("*").alias("n_rows"), count_if(is_valid_range()).alias("n_valid"))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_valid").alias("n_valid"),
            count("*").alias("n_provinces"),
        )
    )


def temporal_split(
    period_counts: DataFrame,
    train_limit: float = TRAIN_LIMIT,
    val_limit: float = VAL_LIMIT,
) -> DataFrame:
    """Assign each period from :func:`count_by_period` a split by the fraction of rows before it.

    Whole periods are assigned in chronological order to prevent leakage of future data.
    """
    n_prior_rows = F.sum("n_rows").over(Window.orderBy("period")) - col("n_rows")
    share = col("share_before")
    split = (
        when(share < train_limit, "train")
        .when(share < val_limit, "val")
        .otherwise("test")
    )
    with_share = period_counts.withColumn(
        "share_before", n_prior_rows / expr("sum(n_rows) OVER ()")
    )
    return with_share.withColumn("split", split)


def attach_split(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the ``split`` column. Splits are chronological, so two comparisons avoid a join."""
    train_end = max(timeline.periods_of("train"), default=0)
    val_end = max(timeline.periods_of("train", "val"), default=0)
    split_sql = (
        f"if(period <= {train_end}, 'train', if(period <= {val_end}, 'val', 'test'))"
    )
    return df.withColumn("split", expr(split_sql))


def select_split(df: DataFrame, timeline: Timeline, *splits: str) -> DataFrame:
    """Filter to the given splits, using a ``period`` predicate that supports pushdown."""
    periods_sql = ", ".join(map(str, timeline.periods_of(*splits)))
    return df.filter(f"period IN ({periods_sql})" if periods_sql else "false")


def summarise_splits(period_splits: DataFrame, lagged: DataFrame) -> DataFrame:
    """Summarise the period range, row share and usable rows of each :func:`temporal_split` split."""
    lag_counts = lagged.groupBy("period").agg(count("*").alias("n_with_lag"))
    return (
        period_splits.join(
            materialize_if_cross_session(lag_counts, period_splits), "period", "left"
        )
        .groupBy("split")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").alias("n_periods"),
            F.sum("n_rows").alias("n_rows"),
            expr("sum(n_rows) / sum(sum(n_rows)) OVER () AS row_share"),
            F.sum("n_valid").alias("n_valid"),
            expr("coalesce(sum(n_with_lag), 0) AS n_with_lag"),
        )
    )


def build_forecast_calendar(
    period_counts: DataFrame, max_lag_gap: int = MAX_LAG_GAP
) -> DataFrame:
    """Index and label the periods from :func:`count_by_period`, and append the forecast target."""
    observed = period_counts.selectExpr(
        "period",
        "n_valid > 0 AS usable",
        "row_number() OVER (ORDER BY period DESC) AS age",
    )
    target = observed.filter("age = 1").select(
        next_period("period"), lit(False), lit(0)
    )
    running_usable_count = "int(count_if(usable) OVER (ORDER BY period))"
    return observed.union(target).select(
        "period",
        period_label("period").alias("label"),
        expr("row_number() OVER (ORDER BY period) - 1 AS period_idx"),
        expr(f"if(usable, {running_usable_count} - 1, NULL) AS training_idx"),
        expr("elt(least(age, 3) + 1, 'target', 'last', 'previous', 'history') AS kind"),
        expr(f"age BETWEEN 1 AND {max_lag_gap + 1} AS is_recent"),
    )
