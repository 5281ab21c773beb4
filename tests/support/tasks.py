"""Helpers for collecting Spark task metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def measure_max_shuffle_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the maximum shuffle bytes read by a single task."""
    return max(
        (
            task.shuffleReadMetrics().localBytesRead()
            for task in _collect_task_metrics(spark, action)
        ),
        default=0,
    )


def measure_total_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the total shuffle bytes written by its tasks."""
    return sum(
        task.shuffleWriteMetrics().bytesWritten()
        for task in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 10_000)
        for index in range(tasks.size()):
            if (metrics := tasks.apply(index).taskMetrics()).isDefined():
                yield metrics.get()
