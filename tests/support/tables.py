"""Build small test tables from Python rows. Omitted columns default to null."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 10, 6, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME` (a Monday at 00:00 UTC)."""
    return START_TIME + timedelta(**offset)


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a StructType or the name of an input table."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def payment(record_id: int, **fields) -> dict:
    """Build an archived payment row with default values and no arrival delay, unless overridden by `fields`."""
    ts = fields.get("ts", START_TIME)
    defaults = {
        "transaction_id": f"tx_{record_id}",
        "user_id": "user_1",
        "card_id": "card_1",
        "amount": 50.0,
        "currency": "USD",
        "merchant": "store_A",
        "is_high_risk_country": False,
    }
    return {
        "record_id": record_id,
        "ts": ts,
        "received_at": ts or START_TIME,
        **defaults,
        **fields,
    }


def message(message_id: int, payload: Mapping | str | bytes | None, **fields) -> dict:
    text = json.dumps(payload) if isinstance(payload, Mapping) else payload
    defaults = {
        "topic_partition": 0,
        "topic_offset": message_id,
        "broker_ts": at(seconds=message_id),
    }
    return {
        "message_id": message_id,
        "payload": text.encode() if isinstance(text, str) else text,
        **defaults,
        **fields,
    }


def make_verdict(
    verdict_id: int,
    transaction_id: str,
    is_fraud: bool | None,
    decided_at: datetime = START_TIME,
) -> dict:
    return {
        "verdict_id": verdict_id,
        "transaction_id": transaction_id,
        "is_fraud": is_fraud,
        "decided_at": decided_at,
    }


def append_data_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically append a file to a table. Modification times increase so that streams read the files in order."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / f"_{file_index}"
    pq.write_table(arrow_table(rows, TABLE_SCHEMAS[table]), staging_path)
    os.utime(staging_path, (START_TIME.timestamp() + file_index,) * 2)
    staging_path.rename(table_dir / f"part-{file_index:04}.parquet")


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables not provided are written empty."""
    for table in TABLE_SCHEMAS:
        append_data_file(data_dir, table, tables.get(table, []))
    return str(data_dir)
