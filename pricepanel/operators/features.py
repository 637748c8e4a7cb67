"""Training features for the quantile models: observations with their point-in-time history.

Duplicate quotes are averaged before any window function runs. A series then has one row per
period, province and band, so its window partition stays small regardless of the raw row count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, count, expr, lag

from pricepanel.functions.periods import period_semester
from pricepanel.operators import joins
from pricepanel.operators.calendar import (
    SPLITS,
    Calendar,
    Timeline,
    attach_split,
    select_split,
)
from pricepanel.operators.quotes import (
    series_window,
    add_log_measures,
    filter_series_quotes,
)
from pricepanel.runtime.session import with_small_shuffle_partitions
from pricepanel.schema import MAX_LAG_GAP, OBSERVATION_COLUMNS

LEVEL_COLUMNS = ("log_min", "log_mid", "log_max")
LAG_COLUMNS = ("lag1_log_min", "lag1_log_mid", "lag1_log_max", "lag1_log_width")
HISTORY_FEATURES = (*LAG_COLUMNS, "delta1", "lag_gap", "delta_prov")


def average_duplicates(quotes: DataFrame) -> DataFrame:
    """Average each group of duplicate quotes on the log scale into a single *observation*."""
    return (
        with_small_shuffle_partitions(add_log_measures(filter_series_quotes(quotes)))
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            *(avg(column).alias(column) for column in LEVEL_COLUMNS),
        )
        .withColumn("log_width", expr("log_max - log_min"))
    )


def add_lag_features(observations: DataFrame) -> DataFrame:
    """Add each series' lag-1 values and lag-2 midpoint, regardless of how old they are."""
    window = series_window().orderBy("period", "province", "band")
    return observations.withColumns(
        {
            **{
                column: lag(column.removeprefix("lag1_")).over(window)
                for column in LAG_COLUMNS
            },
            "lag2_log_mid": lag("log_mid", 2).over(window),
            "lag1_period": lag("period").over(window),
        }
    )


def add_momentum_and_gap(lagged: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``delta1`` (last known change) and ``lag_gap`` (calendar steps since the previous row)."""
    return lagged.withColumns(
        {
            "delta1": expr("lag1_log_mid - lag2_log_mid"),
            "lag_gap": calendar.index("period") - calendar.index("lag1_period"),
        }
    )


def filter_fresh_rows(df: DataFrame, max_lag_gap: int = MAX_LAG_GAP) -> DataFrame:
    """Keep rows that have a previous quote at most ``max_lag_gap`` calendar steps earlier."""
    return df.filter(f"lag_gap <= {max_lag_gap}")


def compute_province_index(observations: DataFrame) -> DataFrame:
    """Compute the unweighted mean log midpoint per province and period."""
    return observations.groupBy("province", "period").agg(
        count("*").alias("n_obs"), avg("log_mid").alias("prov_mean")
    )


def add_province_trend(province_index: DataFrame) -> DataFrame:
    """Add the change in :func:`compute_province_index` since each province's previous period."""
    province_window = Window.partitionBy("province").orderBy("period")
    return province_index.withColumns(
        {
            "prev_period": lag("period").over(province_window),
            "delta_prov": col("prov_mean") - lag("prov_mean").over(province_window),
        }
    )


def attach_lagged_trend(
    df: DataFrame, trend: DataFrame, timeline: Timeline
) -> DataFrame:
    """Join each row to its province's trend from the previous period to avoid target leakage."""
    period_idx = timeline.usable.index()
    lagged_trend = trend.select(
        "province", (period_idx + 1).alias("period_idx"), "delta_prov"
    )
    if timeline.n_province_periods <= joins.BROADCAST_ROWS:
        lagged_trend = broadcast(lagged_trend)
    indexed = df.withColumn("period_idx", period_idx)
    return joins.lookup_join(indexed, lagged_trend, ["province", "period_idx"]).drop(
        "period_idx"
    )


def build_lagged_observations(
    quotes: DataFrame,
    timeline: Timeline,
    splits: Sequence[str] = SPLITS,
    max_lag_gap: int = MAX_LAG_GAP,
) -> DataFrame:
    """Build the rows of :func:`build_training_features` without computing the province trend."""
    return _build_fresh_lags(
        _get_observation_history(quotes, timeline, splits),
        timeline,
        splits,
        max_lag_gap,
    )


def build_training_features(
    quotes: DataFrame,
    splits: Sequence[str] = SPLITS,
    max_lag_gap: int = MAX_LAG_GAP,
    *,
    by_zone: bool = False,
) -> DataFrame:
    """Build targets, lags, momentum and province trend for fresh observations in the given splits.

    First and stale observations are dropped only at the end, so they still serve as history.

    With ``by_zone``, the averaging and the lags share one shuffle, which moves raw prices instead
    of their much bulkier log values. The province means are then summed in a different order,
    which can change their least significant bit.
    """
    timeline = Timeline.of(quotes)
    subsets = [quotes]
    if by_zone:
        subsets = joins.repartition_by_skew(
            quotes.filter("zone_id IS NOT NULL"), ["zone_id"]
        )
    # The dropna removes no rows. It prevents column pruning from giving the lags and the trend
    # different projections, so both reuse the same scan and shuffle of the quotes.
    histories = [
        _get_observation_history(df, timeline, splits).dropna(subset=LEVEL_COLUMNS)
        for df in subsets
    ]
    lagged_subsets = [
        _build_fresh_lags(history, timeline, splits, max_lag_gap)
        for history in histories
    ]
    observations = reduce(DataFrame.union, histories)
    lagged = reduce(DataFrame.union, lagged_subsets)
    with_trend = attach_lagged_trend(
        lagged, add_province_trend(compute_province_index(observations)), timeline
    )
    semester = period_semester("period").alias("semester")
    with_split = attach_split(with_trend, timeline)
    return with_split.select(
        *OBSERVATION_COLUMNS, semester, "split", *LEVEL_COLUMNS, *HISTORY_FEATURES
    )


def _get_observation_history(
    quotes: DataFrame, timeline: Timeline, splits: Sequence[str]
) -> DataFrame:
    """Return observations through the splits' last period. Lags never need later periods."""
    last_period = max(timeline.periods_of(*splits), default=0)
    return average_duplicates(quotes.filter(f"period <= {last_period}"))


def _build_fresh_lags(
    observations: DataFrame, timeline: Timeline, splits: Sequence[str], max_lag_gap: int
) -> DataFrame:
    lagged = add_momentum_and_gap(add_lag_features(observations), timeline.usable)
    return select_split(filter_fresh_rows(lagged, max_lag_gap), timeline, *splits)
