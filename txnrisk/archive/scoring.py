"""Run the streaming pipeline's decoding, scoring and alerting steps in batch over stored data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.alerts import alert_json, to_alerts
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.sources.tables import SNAPSHOT_TIME, read_table


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw message into a typed payment; unparseable values become null."""
    return decode_messages(
        read_table(spark, data_dir, "raw_messages").select("message_id", "payload")
    ).drop("payload")


def score_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score every archived payment with the standard rules, including each rule's contribution."""
    return to_scored_rows(
        read_table(spark, data_dir, "transactions"), as_of=as_of, carry=["record_id"]
    )


def alert_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the archived payments that raise an alert, with their scores."""
    return to_alerts(score_transactions(spark, data_dir, as_of), carry=["record_id"])


def encode_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Add the alert topic's JSON message to each archived payment that raises an alert."""
    return alert_rows(spark, data_dir, as_of).withColumn("message", alert_json())
