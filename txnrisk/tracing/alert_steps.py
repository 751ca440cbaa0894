"""Trace the steps from a scored row to an alert message and then to a label queue CSV line."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.alerts import alert_json, filter_alerts
from txnrisk.operators.messages import payload_text
from txnrisk.operators.queue_records import (
    alerts_to_records,
    filter_valid_alerts,
    queued_at,
    with_alert_fields,
)
from txnrisk.schemas import QUEUE_RECORD_SCHEMA
from txnrisk.sources.queue_files import format_csv_line
from txnrisk.sources.tables import SNAPSHOT_TIME, read_table
from txnrisk.tracing.transaction_steps import scored_messages


def alerting_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored rows from the transaction topic that meet the alert threshold."""
    return filter_alerts(scored_messages(spark, data_dir))


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON alert that the streaming scorer would publish for each alerting message."""
    return alerting_messages(spark, data_dir).select(
        "message_id", alert_json().alias("message")
    )


def valid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of the alert messages that pass queue validation."""
    valid = filter_valid_alerts(read_table(spark, data_dir, "alert_messages"))
    return valid.select("message_id", payload_text().alias("text"))


def extracted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven string fields that the queue extracts from each valid alert."""
    valid = filter_valid_alerts(read_table(spark, data_dir, "alert_messages"))
    return with_alert_fields(valid).select("message_id", *QUEUE_RECORD_SCHEMA.names[1:])


def queue_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid alert's broker timestamp and the `queued_at` timestamp assigned on replay."""
    valid = filter_valid_alerts(read_table(spark, data_dir, "alert_messages"))
    return valid.select(
        "message_id", "broker_ts", queued_at(SNAPSHOT_TIME).alias("queued_at")
    )


def queue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight-field queue record for each valid alert."""
    return alerts_to_records(
        read_table(spark, data_dir, "alert_messages"),
        SNAPSHOT_TIME,
        carry=["message_id"],
    )


def queue_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the escaped CSV line that the queue stores for each valid alert."""
    return queue_records(spark, data_dir).select(
        "message_id", format_csv_line().alias("line")
    )
