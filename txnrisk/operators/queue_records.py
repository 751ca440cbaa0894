"""Build label queue records from alerts, or recover them from the legacy unescaped queue file."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import format_seconds, now, parse_seconds
from txnrisk.functions.values import (
    evaluate_once,
    decimal_number,
    empty_to_null,
    null_to_empty,
)
from txnrisk.operators.messages import parse_payload
from txnrisk.schemas import QUEUE_RECORD_SCHEMA, STRING, build_schema

# Queue column -> source key in the alert payload.
_ALERT_KEYS = {
    "tx_id": "transaction_id",
    "user_id": "user_id",
    "card_id": "card_id",
    "amount": "amount",
    "currency": "currency",
    "merchant": "merchant",
    "score": "score",
}
_NUMBER_KEYS = ("amount", "score")


def filter_valid_alerts(messages: DataFrame) -> DataFrame:
    """Return the messages whose payload is a JSON object, with the queue's keys parsed as strings into `body`."""
    string_schema = build_schema(**dict.fromkeys(_ALERT_KEYS.values(), STRING))
    return parse_payload(messages, string_schema).filter(F.col("body").isNotNull())


def with_alert_fields(valid_alerts: DataFrame) -> DataFrame:
    """Add the seven queue fields as strings. Null and missing values become empty strings."""
    return valid_alerts.withColumns(
        {name: null_to_empty(_raw_json_value(key)) for name, key in _ALERT_KEYS.items()}
    )


def _raw_json_value(key: str) -> Column:
    """Return a `body` value in its original formatting; the JSON parser would normalize 800.50 to 800.5."""
    parsed = F.col("body")[key]
    if key not in _NUMBER_KEYS:
        return parsed
    token = F.regexp_extract(
        F.col("payload").cast("string"), rf'"{key}"\s*:\s*(-?\d[\d.eE+-]*)', 1
    )
    return F.when(
        token.try_cast("double") == parsed.try_cast("double"), token
    ).otherwise(parsed)


def queued_at(as_of: datetime | None = None) -> Column:
    """Return the enqueue time as a UTC string with second precision."""
    return format_seconds(now(as_of))


def alerts_to_records(
    messages: DataFrame, as_of: datetime | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Build one queue record per valid alert message, with the `carry` columns first."""
    fields = with_alert_fields(filter_valid_alerts(messages))
    return fields.withColumn("queued_at", queued_at(as_of)).select(
        *carry, *QUEUE_RECORD_SCHEMA.names
    )


def entries_to_records(entries: DataFrame) -> DataFrame:
    """Format typed queue entries as string records."""
    formatted = entries.withColumn("queued_at", format_seconds("queued_at"))
    return formatted.select(
        *(
            null_to_empty(F.col(name).cast("string")).alias(name)
            for name in QUEUE_RECORD_SCHEMA.names
        )
    )


def records_to_entries(records: DataFrame) -> DataFrame:
    """Parse string records into typed entries, dropping those without a transaction id."""
    parsers = {
        "queued_at": parse_seconds,
        **dict.fromkeys(_NUMBER_KEYS, decimal_number),
    }
    typed_columns = (
        parsers.get(name, empty_to_null)(name).alias(name)
        for name in QUEUE_RECORD_SCHEMA.names
    )
    return records.filter(F.col("tx_id") != "").select(*typed_columns)


def parse_queue_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the typed entry to each `queue_line` of an unescaped queue file.

    Only the merchant name can contain commas, so extra fields are merged into it and the line is marked `repaired`.
    A line with too few fields or no leading timestamp is marked `broken`, and its entry is null.
    """
    num_fields = len(QUEUE_RECORD_SCHEMA)
    fields = F.col("fields")
    num_extra = F.size("fields") - num_fields
    split_lines = lines.withColumn("fields", evaluate_once(F.split("queue_line", ",")))
    timestamped = split_lines.withColumn(
        "queued_at", evaluate_once(F.when(num_extra >= 0, parse_seconds(fields[0])))
    )
    is_parseable = F.col("queued_at").isNotNull()
    entry = {
        "tx_id": empty_to_null(fields[1]),
        "user_id": empty_to_null(fields[2]),
        "card_id": empty_to_null(fields[3]),
        "amount": decimal_number(fields[4]),
        "currency": empty_to_null(fields[5]),
        "merchant": empty_to_null(F.array_join(F.slice(fields, 7, num_extra + 1), ",")),
        "score": decimal_number(F.element_at(fields, -1)),
    }
    return timestamped.select(
        *lines.columns,
        F.when(~is_parseable, "broken")
        .when(num_extra == 0, "ok")
        .otherwise("repaired")
        .alias("status"),
        "queued_at",
        *(F.when(is_parseable, value).alias(name) for name, value in entry.items()),
    )


def parse_queue_entries(lines: DataFrame) -> DataFrame:
    """Parse an unescaped queue file into typed entries, dropping those without a transaction id."""
    return (
        parse_queue_lines(lines)
        .filter(F.col("tx_id").isNotNull())
        .select(*QUEUE_RECORD_SCHEMA.names)
    )
