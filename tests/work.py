"""Helpers that measure Spark task counts and input rows for a callable."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of tasks in the Spark jobs triggered by ``action``."""
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        _collect_stage_ids(spark, action),
    )
    return sum(stage.numTasks for stage in stages if stage)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the Spark jobs triggered by ``action``."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = map(status_store.lastStageAttempt, set(_collect_stage_ids(spark, action)))
    return sum(stage.inputRecords() for stage in stages)


def _collect_stage_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    return [
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    ]
