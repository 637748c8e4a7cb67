"""Scalability tests for large and skewed tables, based on query plans and partition sizes."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from pricepanel.operators import joins, ranking
from pricepanel.operators.parsing import parse_quotes
from pricepanel.operators.serving import get_last_two_quotes
from pricepanel.plans import evaluation, features, valuation, zones
from pricepanel.runtime.session import create_local_df
from pricepanel.sources.panel import Panel
from pricepanel.sources.releases import ReleaseFiles
from tests.builders import (
    make_quote,
    quote_line,
    make_quotes_df,
    semester,
    values,
    write_release,
)
from tests.comparison import assert_same_rows, collect_tuples

N_ROWS = 30_000


@pytest.fixture
def without_shortcuts(configure):
    """Disable auto-broadcast and partition coalescing so small tables are planned as large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the keys are '0' and a third are null."""
    return spark.range(N_ROWS).selectExpr(
        "id", "elt(id % 3 + 1, '0', NULL, string(id)) AS key"
    )


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def max_partition_fraction(df):
    sizes_df = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count"), F.sum("count"))
    )
    largest, total = sizes_df.first()
    return largest / total


def test_salted_lookup_matches_plain_join_and_balances_partitions(
    facts, without_shortcuts
):
    lookup_df = (
        facts.where("id % 2 = 0").groupBy("key").count().withColumnRenamed("count", "n")
    )
    hot_keys = joins.find_hot_keys(facts, ["key"])
    salted_df = joins.lookup_join(
        facts, lookup_df, ["key"], spread_by=["id"], hot=hot_keys
    ).checkpoint()
    unsalted_df = facts.join(lookup_df, "key", "left").checkpoint()
    assert_same_rows(collect_tuples(salted_df), collect_tuples(unsalted_df))
    assert (
        max_partition_fraction(salted_df)
        < 0.2
        < 1 / 3
        < max_partition_fraction(unsalted_df)
    )


def test_aqe_splits_skewed_partitions_of_unsalted_lookup(
    facts, configure, without_shortcuts, final_plan
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = facts.withColumn("key", expr("if(id % 100 = 0, key, '0')"))
    assert "skew=true" in final_plan(
        joins.lookup_join(skewed_df, facts.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_broadcasts_only_tables_within_size_limits(
    spark, facts, monkeypatch, without_shortcuts, final_plan, limit
):
    assert "BroadcastHashJoin" in final_plan(
        facts.join(joins.broadcast_if_small(facts), "id")
    )
    monkeypatch.setattr(joins, limit, 1000)
    joined_df = facts.join(joins.broadcast_if_small(facts), "id")
    assert "BroadcastHashJoin" not in final_plan(joined_df)
    assert joined_df.count() == N_ROWS


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_local_dataframe_size_check_triggers_no_spark_job(spark, monkeypatch, limit):
    local_df = create_local_df(spark, zip(range(20)), "id long").where("id > 4")
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    job_ids_before = get_job_ids()
    assert len(joins.try_broadcast(local_df).collect()) == 15
    monkeypatch.setattr(joins, limit, 14)
    assert joins.try_broadcast(local_df) is None
    assert get_job_ids() <= job_ids_before


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_function_and_span_partitions(
    facts, without_shortcuts, group
):
    df = facts.withColumn("rank_by", expr("if(id = 3, NULL, xxhash64(id))"))
    numbered_df = ranking.add_row_numbers(df, group, ["rank_by"]).checkpoint()
    window = Window.partitionBy(*group).orderBy("rank_by")
    assert_same_rows(
        collect_tuples(numbered_df),
        collect_tuples(df.withColumn("n", row_number().over(window))),
    )
    hot_key_df = numbered_df.where("key = '0'")
    assert hot_key_df.select(spark_partition_id()).distinct().count() > 1


def test_exact_quantiles_match_numpy_with_many_ties(spark, without_shortcuts):
    df = spark.range(5001).selectExpr(
        "elt(least(id, 3) + 1, 'one', 'two', 'two', 'many') AS key",
        "if(id % 4 = 3, 0D, sin(id)) AS x",
    )
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "greatest": 1.0}
    actual_df = ranking.exact_quantiles(df, ["key"], "x", quantiles)
    expected = [
        (
            key,
            len(group_values),
            *np.quantile(group_values, list(quantiles.values())).tolist(),
        )
        for key, group_values in df.toPandas().groupby("key").x
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


def test_lags_and_trend_share_one_column_pruned_scan(spark, small_dir, final_plan):
    plan = final_plan(features.training_features(spark, small_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "rent_min" not in plan and "town" not in plan


def test_held_out_predictions_shuffle_quotations_once(spark, small_dir, final_plan):
    plan = final_plan(evaluation.predict_quantiles(spark, small_dir))
    shuffles = [
        line for line in plan.splitlines() if "- Exchange" in line and "zone_id" in line
    ]
    assert len(shuffles) == plan.count("FileScan") == 1
    assert "rent_min" not in plan and "town" not in plan


@pytest.mark.parametrize("query", [valuation.recent_history, evaluation.largest_misses])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, final_plan, query):
    plan = final_plan(query(spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_valuation_uses_only_equi_joins_and_scores_once(spark, small_dir, final_plan):
    plan = final_plan(valuation.value_properties(spark, small_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("score_trees(") == 1


def test_release_files_are_parsed_without_shuffle(spark, tmp_path, final_plan):
    release_files = ReleaseFiles(
        spark, {1: write_release(tmp_path, "A_VALORI.csv", 20041, quote_line())}
    )
    plan = final_plan(parse_quotes(release_files.files, release_files.lines()))
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [
        (valuation.value_properties, "quotations", 3),
        (features.baseline_features, "quotations", 3),
        (zones.town_zones, "zone_snapshots", 1),
    ],
)
def test_large_table_scan_count_is_bounded(spark, small_dir, query, table, most):
    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return [executions.apply(n) for n in range(executions.size())]

    ids_before = {execution.executionId() for execution in get_recent_executions()}
    query(spark, small_dir).collect()
    status_store = spark._jsparkSession.sharedState().statusStore()
    n_scans = 0
    for execution_id in {
        execution.executionId() for execution in get_recent_executions()
    } - ids_before:
        nodes = status_store.planGraph(execution_id).allNodes()
        n_scans += sum(
            f"/{table}.parquet" in nodes.apply(n).desc() for n in range(nodes.size())
        )
    assert 0 < n_scans <= most


def test_features_are_unchanged_when_encodings_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = collect_tuples(features.baseline_features(spark, awkward_dir))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(
        collect_tuples(features.baseline_features(spark, awkward_dir)), expected
    )


def test_forecasting_prunes_old_period_partitions(spark, tmp_path):
    panel = Panel(spark, str(tmp_path))
    panel.replace_quotations(
        make_quotes_df(spark, *(make_quote(semester(step)) for step in range(6)))
    )
    (oldest_file,) = tmp_path.glob(f"quotations/*/period={semester(0)}/*.parquet")
    # Corrupt the file so the test fails if its partition is read.
    oldest_file.write_bytes(b"not parquet")
    latest_df = get_last_two_quotes(panel.quotations.read(), panel.calendar())
    assert values(latest_df, "last_period", "prev_period") == [
        (semester(5), semester(4))
    ]
