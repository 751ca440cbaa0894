"""Serialize scored rows to alert messages, and deserialize alert messages to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from txnrisk.functions.clock import parse_iso
from txnrisk.functions.scoring import STANDARD_RULES, Rules, is_alert
from txnrisk.functions.values import is_present
from txnrisk.operators.messages import flatten_body, parse_payload, payload_text
from txnrisk.schemas import (
    ALERT_SCHEMA,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
    select_fields,
)

_ALERT_PAYLOAD_SCHEMA = build_schema(ALERT_SCHEMA[:-1], ingest_ts=STRING)


def filter_alerts(scored: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    return scored.filter(is_alert(rules=rules))


def to_alerts(
    scored: DataFrame, rules: Rules = STANDARD_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter to rows that trigger an alert and select the `carry` columns followed by the alert fields."""
    return filter_alerts(scored, rules).select(*carry, *ALERT_SCHEMA.names)


def alert_json(columns: Sequence[str] = tuple(ALERT_SCHEMA.names)) -> Column:
    """Serialize `columns` as compact JSON, omitting null fields. Timestamps are UTC with millisecond precision."""
    return F.to_json(
        F.struct(*columns), {"timeZone": "UTC", "ignoreNullFields": "true"}
    )


def to_alert_messages(alerts: DataFrame) -> DataFrame:
    """Serialize all columns of each alert into a `value` column for publishing to a topic."""
    return alerts.select(alert_json(alerts.columns).alias("value"))


def decode_published_alerts(
    messages: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Losslessly deserialize the output of `to_alert_messages`. Assumes only this library writes to the topic."""
    schema = build_schema(select_fields(MESSAGE_SCHEMA, *carry), ALERT_SCHEMA)
    return messages.select(F.inline(F.array(F.from_json(payload_text(), schema))))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add `is_valid` and the typed alert fields to every message."""
    parsed = parse_payload(messages, _ALERT_PAYLOAD_SCHEMA)
    return _parse_ingest_time(
        flatten_body(parsed.withColumn("is_valid", F.col("body").isNotNull()))
    )


def filter_alerts_with_id(messages: DataFrame, *keys: str) -> DataFrame:
    """Return messages whose `transaction_id` is a non-empty JSON string, with that id and the alert fields in `keys`."""
    # Parse the id as a variant: a string field could not distinguish the number 7 from the string "7".
    schema = build_schema(
        select_fields(_ALERT_PAYLOAD_SCHEMA, *keys), transaction_id=VariantType()
    )
    string_id = F.when(
        F.schema_of_variant("transaction_id") == "STRING",
        F.col("transaction_id").cast("string"),
    )
    decoded = flatten_body(parse_payload(messages, schema)).withColumn(
        "transaction_id", string_id
    )
    return _parse_ingest_time(decoded).filter(is_present("transaction_id"))


def _parse_ingest_time(decoded: DataFrame) -> DataFrame:
    return (
        decoded.withColumn("ingest_ts", parse_iso("ingest_ts"))
        if "ingest_ts" in decoded.columns
        else decoded
    )
