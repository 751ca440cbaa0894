"""Shared message and table schemas. Column order is part of each format."""

from itertools import chain

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    return StructType(
        [
            *chain(*base_schemas),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# Supported payment currencies.
CURRENCIES = ("USD", "EUR", "GBP", "EGP")

_DETAIL_FIELDS = {
    "user_id": STRING,
    "card_id": STRING,
    "amount": DOUBLE,
    "currency": STRING,
    "merchant": STRING,
    "device_id": STRING,
    "ip": STRING,
}

# Message envelope for all topics, including partition and offset.
MESSAGE_SCHEMA = build_schema(
    message_id=LONG,
    topic_partition=INT,
    topic_offset=LONG,
    broker_ts=TIMESTAMP,
    payload=BINARY,
)

# JSON payload of the transaction topic. `labels` is reserved and read as a raw JSON string.
TRANSACTION_PAYLOAD_SCHEMA = build_schema(
    transaction_id=STRING,
    timestamp=STRING,
    **_DETAIL_FIELDS,
    is_high_risk_country=BOOLEAN,
    labels=STRING
)

# JSON payload of the alert topic.
ALERT_SCHEMA = build_schema(
    transaction_id=STRING, **_DETAIL_FIELDS, score=DOUBLE, ingest_ts=TIMESTAMP
)

# Persisted fields of a decoded payment.
PAYMENT_SCHEMA = build_schema(
    transaction_id=STRING, ts=TIMESTAMP, **_DETAIL_FIELDS, is_high_risk_country=BOOLEAN
)

# Parquet table of all scored payments.
SCORED_SCHEMA = build_schema(
    PAYMENT_SCHEMA,
    base_score=DOUBLE,
    high_risk_flag=INT,
    large_amount_flag=INT,
    score=DOUBLE,
    ingest_ts=TIMESTAMP,
)

# One record of the headerless CSV queue that analysts label from.
QUEUE_RECORD_SCHEMA = build_schema(
    queued_at=STRING,
    tx_id=STRING,
    user_id=STRING,
    card_id=STRING,
    amount=STRING,
    currency=STRING,
    merchant=STRING,
    score=STRING,
)

# Schemas of the input tables in a data directory.
TABLE_SCHEMAS = {
    "transactions": build_schema(
        build_schema(record_id=LONG),
        PAYMENT_SCHEMA,
        labels=ArrayType(STRING),
        received_at=TIMESTAMP,
    ),
    "raw_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "label_queue": build_schema(queue_line=STRING),
    "verdicts": build_schema(
        verdict_id=LONG,
        transaction_id=STRING,
        is_fraud=BOOLEAN,
        origin=STRING,
        decided_at=TIMESTAMP,
    ),
    "rule_sets": build_schema(
        rule_set_id=LONG,
        rule_name=STRING,
        valid_from=TIMESTAMP,
        amount_scale=DOUBLE,
        base_cap=DOUBLE,
        risk_weight=DOUBLE,
        large_weight=DOUBLE,
        large_above=DOUBLE,
        alert_threshold=DOUBLE,
    ),
    "fx_rates": build_schema(
        rate_id=LONG, currency=STRING, rate_date=DATE, usd_per_unit=DOUBLE
    ),
    "scorer_runs": build_schema(run_id=STRING, started_at=TIMESTAMP, run_seconds=INT),
}
