"""Trace the steps from a raw payload on the transaction topic to a scored row."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.scoring import base_score, high_risk_flag, large_amount_flag
from txnrisk.operators.messages import (
    decode_messages,
    flatten_body,
    parse_payload,
    payload_text,
    transaction_json,
)
from txnrisk.operators.scoring import to_scored_rows, with_ingest_time, with_score
from txnrisk.schemas import TRANSACTION_PAYLOAD_SCHEMA
from txnrisk.sources.tables import SNAPSHOT_TIME, read_table


def wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived transaction to the JSON that a producer would send."""
    return read_table(spark, data_dir, "transactions").select(
        "record_id", transaction_json().alias("message")
    )


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload as text, returning null for invalid UTF-8."""
    return read_table(spark, data_dir, "raw_messages").select(
        "message_id", payload_text().alias("text")
    )


def parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message is a JSON object and how many of the eleven parsed fields are non-null."""
    parsed = parse_payload(
        read_table(spark, data_dir, "raw_messages"), TRANSACTION_PAYLOAD_SCHEMA
    )
    non_null_count = sum(
        parsed.body[key].isNotNull().cast("int")
        for key in TRANSACTION_PAYLOAD_SCHEMA.names
    )
    return parsed.select(
        "message_id",
        parsed.body.isNotNull().alias("is_object"),
        non_null_count.alias("filled_fields"),
    )


def parsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's eleven parsed fields, with the timestamp still a string."""
    parsed = parse_payload(
        read_table(spark, data_dir, "raw_messages"), TRANSACTION_PAYLOAD_SCHEMA
    )
    return flatten_body(parsed.select("message_id", "body"))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and broker timestamp."""
    messages = read_table(spark, data_dir, "raw_messages")
    return decode_messages(messages, "timestamp").select(
        "message_id", "broker_ts", "ts"
    )


def base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base score from the amount rule for each archived transaction."""
    return read_table(spark, data_dir, "transactions").select(
        "record_id", "amount", base_score().alias("base_score")
    )


def high_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-risk country flag for each archived transaction."""
    transactions = read_table(spark, data_dir, "transactions")
    return transactions.select(
        "record_id", "is_high_risk_country", high_risk_flag().alias("high_risk_flag")
    )


def large_amount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large-amount flag for each archived transaction."""
    transactions = read_table(spark, data_dir, "transactions")
    return transactions.select(
        "record_id", "amount", large_amount_flag().alias("large_amount_flag")
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived transaction's risk score and the two columns it is computed from."""
    return with_score(
        read_table(spark, data_dir, "transactions").select(
            "record_id", "amount", "is_high_risk_country"
        )
    )


def ingest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time, arrival time and replay ingestion time of each archived transaction."""
    timestamps = read_table(spark, data_dir, "transactions").select(
        "record_id", "ts", "received_at"
    )
    return with_ingest_time(timestamps, SNAPSHOT_TIME)


def scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that the streaming scorer would store for each message, computed in batch mode."""
    decoded = decode_messages(read_table(spark, data_dir, "raw_messages"))
    return to_scored_rows(decoded, as_of=SNAPSHOT_TIME, carry=["message_id"])
