"""The input tables of a data folder: one Parquet file or folder, `NAME.parquet`, per table."""

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.schemas import TABLE_SCHEMAS
from txnrisk.sources.folders import Folder

# The assumed snapshot time of a data folder, and the default current time for replays.
SNAPSHOT_TIME = datetime(2025, 11, 1, 12, tzinfo=UTC)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files=max_files
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of the data files at a path without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder or a single file as a stream, from the beginning.

    Each micro-batch is limited by `max_files` if set, otherwise by `max_bytes`, but includes at least one file.
    """
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if Folder(spark, path).is_file():
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.load(path)


def write_routed_tables(
    df: DataFrame, path: str, route: Column, tables: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Append each row to the table `path/table=NAME` selected by `route` in a single pass, and read the tables back.

    `tables` maps each table name to its columns. Other columns are stored as nulls, which take no space.
    """
    routed_df = df.withColumn("table", route)
    tables_by_column = {
        name: [table for table, columns in tables.items() if name in columns]
        for name in df.columns
    }
    masked_columns = [
        F.when(F.col("table").isin(targets), F.col(name)).alias(name)
        for name, targets in tables_by_column.items()
        if targets
    ]
    projected_df = routed_df.select(*masked_columns, "table")
    projected_df.write.partitionBy("table").mode("append").parquet(path)
    stored_df = df.sparkSession.read.schema(projected_df.schema).parquet(path)
    return {
        table: stored_df.filter(F.col("table") == table).select(*columns)
        for table, columns in tables.items()
    }
