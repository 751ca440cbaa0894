"""Starting positions for new jobs that read a topic. An existing checkpoint takes precedence."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import list_files
from txnrisk.sources.topics import POSITIONS, KafkaTopic, Position, Topic
from txnrisk.streaming.runner import StreamJob


def build_job_from_position(
    spark: SparkSession,
    topic: Topic,
    starting: Position,
    job_factory: Callable[[DataFrame], StreamJob],
) -> StreamJob:
    """Build a job on the topic's messages with `job_factory`. For file sources, the first call pins the position.

    File sources cannot seek to the end. A job that starts at `latest` records the newest file's modification time,
    then runs once to checkpoint the files up to that cutoff without reading them. If that run crashes, the next
    start repeats it with the same cutoff, so files that arrived in between are not skipped.
    """
    if starting not in POSITIONS:
        raise ValueError(f"starting must be one of {POSITIONS}, not {starting!r}")
    if isinstance(topic, KafkaTopic):
        return job_factory(topic.stream(spark, starting))

    messages = topic.stream(spark)
    job = job_factory(messages)
    checkpoint = Folder(spark, job.stages[0][0].checkpoint)
    positioned_marker = checkpoint / "positioned"
    backlog_end_dir = checkpoint / "backlog_end"
    if positioned_marker.exists():
        return job
    if starting == "latest" and job.is_new() and not backlog_end_dir.names():
        latest_mtime = (
            list_files(spark, topic.path)
            .agg(F.unix_micros(F.max("modificationTime")))
            .first()[0]
        )
        (backlog_end_dir / str(-1 if latest_mtime is None else latest_mtime)).create()
    for cutoff_micros in backlog_end_dir.names():
        is_after_cutoff = F.col(
            "_metadata.file_modification_time"
        ) > F.timestamp_micros(F.lit(int(cutoff_micros)))
        StreamJob(
            spark, job_factory(messages.filter(is_after_cutoff)).stages[:1]
        ).drain()
    positioned_marker.create()
    return job
