"""Quarantine invalid messages that the scorer would otherwise store with misleading zero scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.values import empty_to_null, null_to_empty, null_to_zero
from txnrisk.operators.messages import flatten_body, parse_payload, with_event_time
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.schemas import CURRENCIES, MESSAGE_SCHEMA, TRANSACTION_PAYLOAD_SCHEMA
from txnrisk.sources.tables import read_table, write_routed_tables


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded payment columns, `payload_bytes` and `status` (the first failed validation check, or `ok`)."""
    parsed = parse_payload(messages, TRANSACTION_PAYLOAD_SCHEMA).withColumn(
        "is_object", F.isnotnull("body")
    )
    decoded = with_event_time(flatten_body(parsed)).withColumn(
        "payload_bytes", F.length("payload")
    )
    status = (
        F.when(null_to_zero("payload_bytes") == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(empty_to_null("transaction_id").isNull(), "no_id")
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("amount"), "bad_amount")
        .when(~null_to_empty("currency").isin(*CURRENCIES), "bad_currency")
        .otherwise("ok")
    )
    return decoded.withColumn("status", status).drop("is_object")


def split_messages(messages: DataFrame, path: str) -> dict[str, DataFrame]:
    """Append to two tables under `path`: decoded valid rows to `clean`, and raw invalid messages to `quarantine`."""
    validated = validate_messages(messages)
    columns_by_table = {
        "clean": validated.drop("payload").columns,
        "quarantine": [
            *MESSAGE_SCHEMA.names,
            "status",
            "transaction_id",
            "payload_bytes",
        ],
    }
    return write_routed_tables(
        validated,
        path,
        F.when(F.col("status") == "ok", "clean").otherwise("quarantine"),
        columns_by_table,
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Route raw messages to the clean or quarantine table, and return each message's validation status."""
    tables = split_messages(
        read_table(spark, data_dir, "raw_messages"),
        path or new_scratch_path(spark, "validated"),
    )
    columns = ["message_id", "status", "transaction_id", "payload_bytes"]
    return tables["clean"].select(*columns).union(tables["quarantine"].select(*columns))
