"""Tests that each task reads a bounded share of the quotations. All data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from pricepanel.plans import features, forecasts, steps, valuation
from pricepanel.runtime import session
from pricepanel.sources import tables
from tests.builders import make_quote, make_quotes_df, semester
from tests.comparison import assert_same_rows, collect_tuples

N_FILES = 12
QUERIES = [
    features.collapse_duplicates,
    features.lag_features,
    steps.momentum_and_gap,
    valuation.recent_history,
    features.approx_change_quantiles,
    forecasts.constant_quantile_forecast,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("many_files")
    rows = [
        make_quote(semester(n % 6), 100.0 + n, zone_id=f"Z{n // 6}") for n in range(96)
    ]
    repartitioned_df = make_quotes_df(spark, *rows).coalesce(1).repartition(N_FILES)
    repartitioned_df.write.parquet(str(base_dir / "quotations.parquet"))
    return str(base_dir)


@pytest.fixture(autouse=True)
def one_task_by_default(configure):
    configure({"spark.sql.files.minPartitionNum": "1"})


def max_tasks_per_stage(spark, job_group):
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_scan_task_count_scales_with_table_size(spark, data_dir, monkeypatch, query):
    expected = collect_tuples(query(spark, data_dir))
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 6000, raising=False)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        assert_same_rows(collect_tuples(query(spark, data_dir)), expected)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_tasks_per_stage(spark, query.__name__) >= N_FILES


def test_small_splits_work_in_session_with_different_checkpoint_dir(
    spark, data_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 6000)
    new_session = spark.newSession()
    new_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    assert tables.read_table(new_session, data_dir, "quotations").count() == 96


def test_stream_task_count_scales_with_micro_batch_size(
    spark, data_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 6000, raising=False)
    partition_ids = []
    stream_df = tables.stream_table(spark, data_dir, "quotations")
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path)
    ).foreachBatch(
        lambda batch_df, _: partition_ids.extend(
            batch_df.select(spark_partition_id()).collect()
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(partition_ids) == 96 and len(set(partition_ids)) == N_FILES
