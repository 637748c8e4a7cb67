"""Row numbers and exact quantiles within groups of any size.

A plain window, like Spark's exact ``percentile``, processes a whole group in one task. Here the
rows are range-partitioned into partitions of about equal size. Each partition is counted
independently and offset by the totals of the preceding ones, so a task never holds more than one
partition. The partitions are materialized first, because range boundaries differ between
evaluations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from pricepanel.operators.joins import broadcast_if_small
from pricepanel.runtime.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str = "position",
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group.

    ``order_by`` sorts ascending with nulls first, and must have no ties within a group.
    """
    sorted_df = _with_run_ids(df, group_by, order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = materialize(sorted_df.withColumn("_index", monotonically_increasing_id()))
    runs = indexed.groupBy("_run").agg(
        count("*").alias("_size"), F.min("_index").alias("_first")
    )
    index_offsets = _with_run_offsets(runs, group_by).selectExpr(
        "_run", "_offset - _first + 1 AS _shift"
    )
    return (
        indexed.join(broadcast_if_small(index_offsets), "_run")
        .withColumn(output_column, expr("_index + _shift"))
        .drop("_run", "_index", "_shift")
    )


def rank_distinct_values(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with ``n_below`` and the group's ``n``.

    ``n_below`` counts the group's rows with a smaller value. Duplicate values are aggregated
    before sorting, since most prices do not change.
    """
    value_counts = (
        df.filter(f"{value_column} IS NOT NULL")
        .groupBy(*group_by, value_column)
        .count()
    )
    partitioned = materialize(_with_run_ids(value_counts, group_by, [value_column]))
    runs = _with_run_offsets(
        partitioned.groupBy("_run").agg(F.sum("count").alias("_size")), group_by
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_run").orderBy(value_column)
    )
    n_below = col("_offset") + cumulative_count - col("count")
    return partitioned.join(runs, "_run").select(
        *group_by, value_column, n_below.alias("n_below"), "n"
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of ``value_column``.

    A quantile ``q`` is interpolated linearly at position ``q * (n - 1)`` of the sorted values.
    The result also includes the count ``n``.
    """

    def value_at(position: str) -> str:
        return f"max(if(n_below <= {position}, {value_column}, NULL))"

    def interpolate_quantile(q: float) -> Column:
        position = f"{q!r}D * (n - 1)"
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        return expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    return (
        rank_distinct_values(df, group_by, value_column)
        .groupBy(*group_by)
        .agg(
            F.max("n").alias("n"),
            *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
        )
    )


def _with_run_ids(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add ``_run``, identifying a group's rows in one partition."""
    run_id = struct(spark_partition_id().alias("_slice"), *group_by)
    return df.repartitionByRange(*group_by, *order_by).withColumn("_run", run_id)


def _with_run_offsets(runs: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add ``_offset``, the total ``_size`` of a group's preceding runs, and its total ``n``."""
    group_window = Window.partitionBy(*(f"_run.{column}" for column in group_by))
    cumulative_size = F.sum("_size").over(group_window.orderBy("_run._slice"))
    return runs.withColumns(
        {
            "_offset": cumulative_size - col("_size"),
            "n": F.sum("_size").over(group_window),
        }
    )
