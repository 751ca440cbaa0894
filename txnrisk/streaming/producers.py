"""Producers that publish archived or synthetic payments to the transaction topic."""

import json
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.messages import (
    decode_published,
    encode_transactions,
    with_event_time,
)
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.session import shuffle_partitions
from txnrisk.sources.folders import Folder
from txnrisk.sources.synthetic import (
    DEFAULT_SEED,
    FIRST_EVENT_TIME,
    generate_payments_from_sequence,
)
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.sources.topics import JsonLinesTopic, WritableTopic
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import RunReport, StreamJob

DEFAULT_RATE = 5.0
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 250_000


def publish(transactions: DataFrame, topic: WritableTopic) -> None:
    """Publish a table of payments in the topic's JSON format."""
    topic.write(encode_transactions(transactions))


def publishing_job(
    transactions: DataFrame, topic: WritableTopic, checkpoints: str
) -> StreamJob:
    """Build a job that publishes a stream of payments in the topic's JSON format."""
    output = OutputFactory(checkpoints).topic(
        "transactions", encode_transactions(transactions), topic
    )
    return StreamJob.fan_out(transactions.sparkSession, output)


def publish_synthetic(
    spark: SparkSession,
    topic: WritableTopic,
    checkpoints: str,
    rate: float = DEFAULT_RATE,
    total: int = 0,
    seed: int = DEFAULT_SEED,
    start: datetime | None = FIRST_EVENT_TIME,
    run_seconds: float | None = None,
) -> RunReport:
    """Publish `rate` synthetic payments per second, up to `total`. A restart resumes from the checkpoint.

    A rate of 0 or less disables throttling, and a total of 0 or less makes the stream unbounded.
    """
    outputs = OutputFactory(checkpoints)
    _check_total_unchanged(
        Folder(spark, outputs.checkpoint("synthetic_total")), max(total, 0)
    )
    # An autoscaling cluster starts with few cores; the shuffle partition count indicates its intended parallelism.
    parallelism = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    rows_per_batch = math.ceil(rate) if rate > 0 else parallelism * _MAX_TASK_ROWS
    if total > 0:
        rows_per_batch = min(rows_per_batch, total)
    num_partitions = min(parallelism, math.ceil(rows_per_batch / _MIN_TASK_ROWS))
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=rows_per_batch, numPartitions=num_partitions)
        .load()
    )
    sequence_numbers = rate_stream.select(F.col("value").alias("sequence_no"))
    if total > 0:
        sequence_numbers = sequence_numbers.filter(F.col("sequence_no") < total)

    messages = encode_transactions(
        generate_payments_from_sequence(sequence_numbers, seed, start)
    )
    job = StreamJob.fan_out(spark, outputs.topic("transactions", messages, topic))
    # Batch sizes are integers, so lengthen the trigger interval to achieve a fractional rate.
    scheduled_job = job.every(rows_per_batch / rate) if rate > 0 else job
    return scheduled_job.run(
        run_seconds, until=lambda query: 0 < total <= _get_committed_count(query)
    )


def _check_total_unchanged(marker_dir: Folder, total: int) -> None:
    """Record the total and reject changes. The rate source overshoots it, so raising it later would leave a gap."""
    if (recorded_totals := marker_dir.names()) and recorded_totals != [str(total)]:
        raise ValueError(
            f"These checkpoints belong to a total of {recorded_totals[0]}; a total of {total} needs new ones"
        )
    (marker_dir / str(total)).create()


def _get_committed_count(query: StreamingQuery) -> int:
    """Return the rate source's end offset for the last completed batch."""
    progress = query.lastProgress
    return (
        json.loads(progress.json)["sources"][0]["endOffset"]["offset"]
        if progress
        else 0
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a transaction topic, and return each message with its decoded fields."""
    topic = JsonLinesTopic(new_scratch_path(spark, "transaction-topic"))
    publish(read_table(spark, data_dir, "transactions"), topic)
    return decode_published(topic.read_payloads(spark)).withColumnRenamed(
        "timestamp", "timestamp_text"
    )


def stream_archive_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a transaction topic as a resumable stream, and read the payments back."""
    root = new_scratch_path(spark, "transaction-topic")
    topic = JsonLinesTopic(f"{root}/topic")
    publishing_job(
        stream_table(spark, data_dir, "transactions"), topic, f"{root}/checkpoints"
    ).drain()
    return with_event_time(decode_published(topic.read_payloads(spark))).drop("message")


def synthetic_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one synthetic payment per archive row to a topic, unthrottled, and read the payments back."""
    root = new_scratch_path(spark, "synthetic-topic")
    topic = JsonLinesTopic(Folder(spark, f"{root}/topic").create().path)
    total = read_table(spark, data_dir, "transactions").count()
    if total:
        publish_synthetic(spark, topic, f"{root}/checkpoints", rate=0, total=total)
    return with_event_time(decode_published(topic.read_payloads(spark))).drop("message")
