"""Jobs that consume the alert topic to queue alerts for labelling, archive them, or deduplicate them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.alerts import decode_alerts, filter_alerts_with_id
from txnrisk.operators.deliveries import TOPIC_ORDER
from txnrisk.operators.queue_records import alerts_to_records
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.schemas import (
    ALERT_SCHEMA,
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from txnrisk.sources.batch_tables import BatchTable
from txnrisk.sources.queue_files import read_queue
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.positions import build_job_from_position
from txnrisk.streaming.replay import replay
from txnrisk.streaming.runner import StreamJob
from txnrisk.streaming.scorer import Scorer, build_replay_scorer

ARCHIVED_ALERT = build_schema(
    build_schema(message_id=LONG, broker_ts=TIMESTAMP, is_valid=BOOLEAN), ALERT_SCHEMA
)
FIRST_ALERT = build_schema(
    transaction_id=STRING,
    message_id=LONG,
    broker_ts=TIMESTAMP,
    card_id=STRING,
    amount=DOUBLE,
    score=DOUBLE,
)


def queueing_job(
    messages: DataFrame, queue_path: str, checkpoints: str, run_id: str | None = None
) -> StreamJob:
    """Build a job that appends a record to the label queue for each message that is a JSON object."""
    path = f"{queue_path}/{run_id}" if run_id else queue_path
    queue_output = OutputFactory(checkpoints, run_id).queue(
        "label_queue", alerts_to_records(messages), path
    )
    return StreamJob.fan_out(messages.sparkSession, queue_output)


def scoring_and_queueing_job(scorer: Scorer, queue_path: str) -> StreamJob:
    """Build the end-to-end job: the scorer, followed by a consumer of the alerts it publishes.

    A new consumer starts from the earliest offsets, so it cannot miss the scorer's first alerts. On Kafka, runs with
    their own run IDs share the topic, so each checkpoints the latest offsets before it publishes anything.
    """
    if scorer.alerts is None:
        raise ValueError("The scorer needs an alert topic for the queue to consume")
    is_shared = scorer.run_id is not None and scorer.alert_topic == scorer.alerts
    build_consumer = partial(
        queueing_job,
        queue_path=queue_path,
        checkpoints=scorer.checkpoints,
        run_id=scorer.run_id,
    )
    scoring_job = scorer.job()
    consumer = build_job_from_position(
        scorer.spark,
        scorer.alert_topic,
        "latest" if is_shared else "earliest",
        build_consumer,
    )
    if is_shared and consumer.is_new():
        consumer.drain()
    return scoring_job.then(consumer)


def archiving_job(messages: DataFrame, table_path: str, checkpoints: str) -> StreamJob:
    """Build a job that appends every message, valid or not, to a typed Parquet table."""
    alerts = decode_alerts(messages).select(*ARCHIVED_ALERT.names)
    return StreamJob.fan_out(
        messages.sparkSession,
        OutputFactory(checkpoints).table("alert_archive", alerts, table_path),
    )


def first_alerts_job(
    messages: DataFrame, table_path: str, checkpoints: str
) -> StreamJob:
    """Build a job that appends the first alert per transaction, keeping state indefinitely to drop late duplicates.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all of them to one task.
    An aggregation keeps the earliest and combines duplicates map-side, before the shuffle.
    """
    spark = messages.sparkSession
    alerts = filter_alerts_with_id(messages, "card_id", "amount", "score").withColumn(
        "batch_time", F.current_timestamp()
    )
    dedup_state = alerts.groupBy("transaction_id").agg(
        F.min(F.struct(*TOPIC_ORDER, "card_id", "amount", "score")).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("new_in_this_batch"),
    )
    first_alerts = dedup_state.filter("new_in_this_batch").select(
        "transaction_id", "first.*"
    )
    table = BatchTable(spark, table_path, FIRST_ALERT)
    return StreamJob.fan_out(
        spark,
        OutputFactory(checkpoints).changed_groups("first_alerts", first_alerts, table),
    )


def alerts_to_label_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topic into the CSV queue that analysts label from, and return the queue."""
    return read_queue(spark, replay(spark, data_dir, "alert_messages", queueing_job))


def messages_to_label_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw messages through scores and alerts to the label queue, and return the queue."""
    queue_path = new_scratch_path(spark, "label-queue")
    scoring_and_queueing_job(build_replay_scorer(spark, data_dir), queue_path).drain()
    numeric_columns = {
        name: F.col(name).try_cast("double") for name in ("amount", "score")
    }
    return read_queue(spark, queue_path).withColumns(numeric_columns)


def archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topic into a typed table, which keeps alerts beyond the broker's retention period."""
    return spark.read.schema(ARCHIVED_ALERT).parquet(
        replay(spark, data_dir, "alert_messages", archiving_job)
    )


def stream_dedup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert topic, keeping the first alert for each transaction."""
    return BatchTable(
        spark, replay(spark, data_dir, "alert_messages", first_alerts_job), FIRST_ALERT
    ).read()
