"""Helpers for counting the rows Spark reads, shuffles and writes in a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskRowMetrics:
    """Row totals across all tasks, plus the largest shuffle read of any single task."""

    read: int = 0
    shuffled: int = 0
    written: int = 0
    largest_task: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[TaskRowMetrics]:
    """Yield a :class:`TaskRowMetrics` that is populated when the block exits."""
    row_metrics = TaskRowMetrics()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 1000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            row_metrics.read += task_metrics.inputMetrics().recordsRead()
            row_metrics.shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
            row_metrics.written += task_metrics.outputMetrics().recordsWritten()
            row_metrics.largest_task = max(
                row_metrics.largest_task,
                task_metrics.shuffleReadMetrics().recordsRead(),
            )
