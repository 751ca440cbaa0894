"""Helpers for collecting Spark's input and shuffle metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_job_group_metrics(spark: SparkSession, job_group: str) -> Counter:
    """Return `rows_read` and `rows_shuffled` for a job group. A streaming query's job group is its run ID."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    assert stages
    return Counter(
        rows_read=sum(stage.inputRecords() for stage in stages),
        rows_shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with the metrics of the Spark jobs run in the block."""
    job_group, metrics = uuid.uuid4().hex, Counter()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    metrics.update(get_job_group_metrics(spark, job_group))
