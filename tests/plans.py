"""Capture query plans and job metrics for a block of test code from Spark's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    n_jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit with the physical plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        _wait_for_listeners(spark)
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    plans, previous_id = [], get_latest_execution_id()
    yield plans
    for execution in map(
        store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    ):
        if execution.isDefined():
            plans.append(execution.get().physicalPlanDescription())


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics``, populated on exit with totals for all jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    vars(metrics).update(vars(get_job_group_metrics(spark, group_id)))


def get_job_group_metrics(spark: SparkSession, group_id: str) -> JobMetrics:
    """Return aggregate metrics for a job group. A streaming query's group ID is its run ID."""
    sc, metrics = spark.sparkContext, JobMetrics()
    _wait_for_listeners(spark)
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group_id)]
    metrics.n_jobs = len(jobs)
    # The status store evicts skipped stages first; they never ran, so totals are unaffected.
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
    return metrics


def get_max_task_shuffle_rows(spark: SparkSession, group_id: str) -> int:
    """Return the maximum number of shuffle records read by a single task in a job group."""
    sc = spark.sparkContext
    _wait_for_listeners(spark)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    max_quantile = sc._gateway.new_array(sc._jvm.double, 1)
    max_quantile[0] = 1.0
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    summaries = (store.taskSummary(stage_id, 0, max_quantile) for stage_id in stage_ids)
    records_read = (
        s.get().shuffleReadMetrics().readRecords() for s in summaries if s.isDefined()
    )
    return int(max(quantiles.head() for quantiles in records_read))


def _wait_for_listeners(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
