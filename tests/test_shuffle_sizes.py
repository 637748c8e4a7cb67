"""Tests that post-shuffle tasks stay small in a session with too few partitions. All data is synthetic."""

import uuid

import pytest

from pricepanel.operators.features import average_duplicates
from pricepanel.operators.profiles import approx_change_quantiles
from pricepanel.plans import features, forecasts, steps, valuation
from pricepanel.runtime import session
from pricepanel.schema import VALUATION_REQUESTS
from tests.builders import make_df, make_quote, make_quotes_df, semester
from tests.comparison import assert_same_rows, collect_tuples

N_SERIES = 1000
QUERIES = [
    features.lag_features,
    features.split_summary,
    steps.momentum_and_gap,
    valuation.recent_history,
    valuation.condition_fallback,
    features.approx_change_quantiles,
    forecasts.constant_quantile_forecast,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("many_series")
    indices = range(4 * N_SERIES)
    rows = [
        make_quote(semester(n % 4), 100.0 + n % 7, zone_id=f"Z{n // 4}")
        for n in indices
    ]
    make_quotes_df(spark, *rows).coalesce(1).write.parquet(
        str(base_dir / "quotations.parquet")
    )
    request_rows = [dict(request_id=1, town="ALTO", zone_code="B1", type_query="20")]
    requests_df = make_df(spark, request_rows, VALUATION_REQUESTS)
    requests_df.write.parquet(str(base_dir / "valuation_requests.parquet"))
    return base_dir


def max_task_shuffle_rows(spark, job_group):
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = spark._jsc.sc().statusStore()
    max_rows = 0
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        for tasks in (store.taskList(stage_id, 0, 1000) for stage_id in job.stageIds):
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            max_rows = max(
                [
                    max_rows,
                    *(m.shuffleReadMetrics().recordsRead() for m in task_metrics),
                ]
            )
    return max_rows


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_shuffle_task_count_scales_with_table_size(
    spark, data_dir, configure, monkeypatch, query
):
    configure({"spark.sql.shuffle.partitions": "1"})
    # The whole table is under the default 1 MB minimum, so AQE would coalesce all its partitions.
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
    expected = collect_tuples(query(spark, str(data_dir)))
    job_group = uuid.uuid4().hex
    (parquet_file,) = data_dir.glob("quotations.parquet/*.parquet")
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", parquet_file.stat().st_size // 8)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_same_rows(collect_tuples(query(spark, str(data_dir))), expected)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max_task_shuffle_rows(spark, job_group) < N_SERIES * 0.6
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_merged_sketch_count_does_not_grow_with_partition_count(spark, configure):
    n_cores = spark.sparkContext.defaultParallelism
    job_group = uuid.uuid4().hex
    configure({"spark.sql.shuffle.partitions": str(8 * n_cores)})
    ids_df = spark.range(0, 20_000, numPartitions=8 * n_cores)
    changes_df = ids_df.selectExpr(
        "if(id % 2 = 0, 'AA', 'BB') AS province", "double(id) AS high"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        quantiles = approx_change_quantiles(changes_df, {"high": 0.9}).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {row.province: row.n for row in quantiles} == {
        "AA": 10_000,
        "BB": 10_000,
        None: 20_000,
    }
    assert [row.log_change for row in quantiles] == pytest.approx([18_000] * 3, abs=20)

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = spark._jsc.sc().statusStore()
    merge_stage_id = max(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
    )
    assert (
        0
        < store.lastStageAttempt(merge_stage_id).shuffleReadRecords()
        <= 3 * 2 * n_cores
    )


def test_small_and_unknown_size_inputs_keep_original_session(spark):
    small_df = make_quotes_df(spark, make_quote(20201))
    for df in small_df, spark.createDataFrame(small_df.rdd, small_df.schema):
        assert average_duplicates(df).sparkSession is spark
