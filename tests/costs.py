"""Collect shuffle and input metrics for the Spark jobs run by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0
    rows_read: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffle rows, shuffle bytes and input rows. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_info = sc.statusTracker().getStageInfo(stage_id)
        if stage_info and stage_info.numCompletedTasks:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.size += stage.shuffleWriteBytes()
            metrics.rows_read += stage.inputRecords()
