"""Ingest live topics into the tables of a data directory, for replays and batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.messages import decode_messages, payload_text
from txnrisk.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from txnrisk.sources.topics import LandedTopic
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.replay import replay
from txnrisk.streaming.runner import StreamJob


def landing_job(messages: DataFrame, table_path: str, checkpoints: str) -> StreamJob:
    """Build a job that appends every raw message and its position to a Parquet copy of the topic."""
    output = OutputFactory(checkpoints).table(
        "landed", messages.select(*MESSAGE_SCHEMA.names), table_path
    )
    return StreamJob.fan_out(messages.sparkSession, output)


def payment_archive_job(
    messages: DataFrame, table_path: str, checkpoints: str
) -> StreamJob:
    """Build a job that appends every message, decoded but not scored, to a table with the `transactions` schema."""
    archive_columns = {
        "record_id": F.col("message_id"),
        "labels": F.from_json("labels", "array<string>"),
        "received_at": F.col("broker_ts"),
    }
    payments = (
        decode_messages(messages)
        .withColumns(archive_columns)
        .select(*TABLE_SCHEMAS["transactions"].names)
    )
    return StreamJob.fan_out(
        messages.sparkSession,
        OutputFactory(checkpoints).table("payment_archive", payments, table_path),
    )


def _land_topic(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    landed_topic = LandedTopic(replay(spark, data_dir, table_name, landing_job))
    return landed_topic.read(spark).withColumn("text", payload_text()).drop("payload")


def land_transaction_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic into a Parquet copy, and return each message's position and text."""
    return _land_topic(spark, data_dir, "raw_messages")


def land_alert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topic into a Parquet copy, and return each message's position and text."""
    return _land_topic(spark, data_dir, "alert_messages")


def archive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic into a payment archive that any batch job can use as input."""
    path = replay(spark, data_dir, "raw_messages", payment_archive_job)
    return spark.read.schema(TABLE_SCHEMAS["transactions"]).parquet(path)
