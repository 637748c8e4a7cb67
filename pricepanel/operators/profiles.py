"""Profile the distributions of prices and features. Approximations use mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    expr,
    percentile_approx,
    spark_partition_id,
    stddev_pop,
)

from pricepanel.functions.prices import midpoint
from pricepanel.operators.joins import get_shuffle_partitions
from pricepanel.operators.quotes import fill_categories, filter_valid_quotes
from pricepanel.runtime.workspace import materialize
from pricepanel.schema import CATEGORIES

# The rank error of an approximate quantile is at most the row count divided by this.
QUANTILE_ACCURACY = 5000

_SKETCH_TASKS_PER_CORE = 2

# HyperLogLog distinct counts use 2**15 registers, for a standard error of about 0.6%.
SKETCH_BITS = 15

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
CATEGORICAL_COLUMNS = (*CATEGORIES, "zone_code", "town_code", "zone_id")
DRIFT_FEATURES = ("lag1_log_mid", "lag1_log_width", "delta1", "lag_gap", "delta_prov")

# Floating-point tolerance when checking whether a value is within the training range.
_TOLERANCE = 1e-9


def approx_price_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute approximate quantiles of valid midpoints, up to p99, per period and property type."""
    percentiles = percentile_approx(
        midpoint(), list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"found[{index}] AS {name}" for index, name in enumerate(PRICE_QUANTILES)
    )
    return (
        fill_categories(filter_valid_quotes(quotes))
        .groupBy("period", "type_code")
        .agg(count("*").alias("n"), percentiles.alias("found"))
        .selectExpr("period", "type_code", "n", *quantile_exprs)
    )


def approx_change_quantiles(
    changes: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Compute an approximate quantile of each column, per province and overall (null province)."""
    percentiles = (
        percentile_approx(c, q, QUANTILE_ACCURACY).alias(c)
        for c, q in quantiles.items()
    )
    return (
        _limit_sketch_partitions(changes)
        .rollup("province")
        .agg(count("*").alias("n"), *percentiles)
        .unpivot(["province", "n"], list(quantiles), "model_name", "log_change")
        .select("model_name", "province", "n", "log_change")
    )


def estimate_category_cardinality(labelled_quotes: DataFrame) -> DataFrame:
    """Estimate the distinct count of each categorical column, per split and overall (``all``)."""

    def summarise_column(column: str) -> Column:
        # Hash the values first, because the HLL sketch skips empty strings.
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
        )
        return expr(
            f"struct(count({column}) AS n_values, {sketch} AS sketch) AS {column}"
        )

    return (
        fill_categories(filter_valid_quotes(labelled_quotes))
        .groupBy("split")
        .agg(*map(summarise_column, CATEGORICAL_COLUMNS))
        .unpivot("split", list(CATEGORICAL_COLUMNS), "feature", "summary")
        .withColumn("split", expr("explode(array(split, 'all'))"))
        .groupBy("feature", "split")
        .agg(
            F.sum("summary.n_values").alias("n_values"),
            expr("hll_sketch_estimate(hll_union_agg(summary.sketch)) AS n_distinct"),
        )
    )


def compute_feature_drift(training: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute summary statistics of the numeric features in each split and at forecast time.

    ``n_outside`` counts values outside the train split's range, where tree models cannot
    extrapolate.
    """
    feature_exprs = [f"double({feature})" for feature in DRIFT_FEATURES]
    combined = training.selectExpr("split AS frame", *feature_exprs).union(
        forecast.selectExpr("'forecast'", *feature_exprs)
    )
    feature_values = materialize(combined).unpivot(
        "frame", list(DRIFT_FEATURES), "feature", "value"
    )
    # Safe to broadcast: one row for each of the five features.
    train_ranges = (
        feature_values.filter("frame = 'train'")
        .groupBy("feature")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    is_out_of_range = f"value NOT BETWEEN low - {_TOLERANCE}D AND high + {_TOLERANCE}D"
    return (
        feature_values.join(broadcast(train_ranges), "feature", "left")
        .groupBy("feature", "frame")
        .agg(
            count("*").alias("n"),
            expr("count_if(value IS NULL) AS n_missing"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_value"),
            expr(f"count_if({is_out_of_range}) AS n_outside"),
        )
    )


def _limit_sketch_partitions(changes: DataFrame) -> DataFrame:
    """Cap the partition count at a limit that is independent of the data size.

    One task merges all the partial sketches of a group, so its load grows with the partition
    count, whereas a single sketch stays small regardless of its row count. Range partitioning
    gives each task few provinces and spreads a large province across many tasks.
    """
    max_partitions = (
        _SKETCH_TASKS_PER_CORE * changes.sparkSession.sparkContext.defaultParallelism
    )
    if get_shuffle_partitions(changes) <= max_partitions:
        return changes
    with_partition_id = changes.withColumn("_source", spark_partition_id())
    return with_partition_id.repartitionByRange(
        max_partitions, "province", "_source"
    ).drop("_source")
