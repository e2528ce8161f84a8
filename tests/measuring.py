"""Collect shuffle and spill metrics for a Spark action."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int
    spilled: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run an action and sum shuffle write rows, bytes and disk spill bytes across its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    stages = [sc._jsc.sc().statusStore().lastStageAttempt(stage) for stage in stage_ids]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.diskBytesSpilled() for stage in stages),
    )
