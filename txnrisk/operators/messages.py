"""Convert between JSON payloads and typed rows. Malformed payloads never fail a job or drop a row here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from txnrisk.functions.clock import format_iso, parse_iso
from txnrisk.functions.values import ColumnOrName, as_column, evaluate_once
from txnrisk.schemas import (
    BOOLEAN,
    STRING,
    TRANSACTION_PAYLOAD_SCHEMA,
    build_schema,
    select_fields,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(payload: ColumnOrName = "payload") -> Column:
    """Decode the payload bytes as a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def parse_payload(messages: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Add `body`: the payload parsed with `schema`, or null unless the payload is exactly one JSON object.

    This validity check is independent of the schema. A type mismatch nulls only the affected field.
    """
    # Spark ignores trailing content after the first JSON value, so parse the text wrapped in an object and in an array:
    # no trailing content can pass both. The object's schema omits the payload field because the parser treats a syntax
    # error in a converted value as a type mismatch and continues, but aborts on a syntax error in a skipped value.
    wrapped = F.concat(
        F.lit('{"skipped":'), F.col("payload").cast("string"), F.lit(',"reached":true}')
    )
    is_well_formed = F.from_json(
        wrapped, build_schema(reached=BOOLEAN), _STRICT_JSON_OPTIONS
    )["reached"]
    elements = F.from_json(
        F.concat(F.lit("["), payload_text(), F.lit(",{}]")),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )
    parsed = messages.withColumn(
        "body", evaluate_once(F.when(is_well_formed, elements))
    )
    return parsed.withColumn("body", F.when(F.size("body") == 2, F.get("body", 0)))


def flatten_body(parsed: DataFrame) -> DataFrame:
    """Flatten `body` into top-level columns, all of which are null for a null body."""
    return parsed.select("*", "body.*").drop("body")


def with_event_time(df: DataFrame) -> DataFrame:
    """Replace the string column `timestamp` with the parsed timestamp `ts`, which is null if parsing fails."""
    return df.withColumn("timestamp", parse_iso("timestamp")).withColumnRenamed(
        "timestamp", "ts"
    )


def decode_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Add the transaction fields from each payload. Pass only the required JSON `keys` to reduce parsing cost."""
    schema = (
        select_fields(TRANSACTION_PAYLOAD_SCHEMA, *keys)
        if keys
        else TRANSACTION_PAYLOAD_SCHEMA
    )
    decoded = flatten_body(parse_payload(messages, schema))
    return with_event_time(decoded) if "timestamp" in schema.names else decoded


def transaction_json() -> Column:
    """Serialize a payment as single-line JSON with all eleven keys, including explicit nulls."""
    body = F.struct(
        *(
            format_iso("ts").alias(key) if key == "timestamp" else key
            for key in TRANSACTION_PAYLOAD_SCHEMA.names
        )
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize each payment into a `value` column for publishing to a topic."""
    return transactions.select(transaction_json().alias("value"))


def decode_published(messages: DataFrame) -> DataFrame:
    """Losslessly decode `encode_transactions` output, including NaN amounts and label lists. Keep the raw `message`."""
    schema = build_schema(TRANSACTION_PAYLOAD_SCHEMA[:-1], labels=ArrayType(STRING))
    raw_json = messages.select(payload_text().alias("message"))
    return raw_json.select("message", F.inline(F.array(F.from_json("message", schema))))
