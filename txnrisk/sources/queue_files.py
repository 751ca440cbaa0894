"""Label queue storage: a folder of headerless CSV files with minimal quoting.

Batch jobs append to the folder itself. The alert topic consumer writes to the `streamed` subfolder, because a
streaming sink's commit log hides all other files in its folder from readers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.operators.queue_records import parse_queue_entries, records_to_entries
from txnrisk.schemas import QUEUE_RECORD_SCHEMA
from txnrisk.sources.folders import COMMIT_LOG, Folder
from txnrisk.sources.tables import read_table

# By default Spark escapes quotes with a backslash, trims spaces and writes an empty field as "".
_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# If unset, `charToEscapeQuoteEscaping` defaults to NUL, and the reader would drop NULs next to a quote.
_READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
}


def format_csv_line() -> Column:
    """Serialize a queue record to its stored CSV line."""
    return F.to_csv(F.struct(*QUEUE_RECORD_SCHEMA.names), _WRITE_OPTIONS)


def append_to_queue(records: DataFrame, path: str) -> None:
    Folder(records.sparkSession, path).check_appendable()
    records.select(*QUEUE_RECORD_SCHEMA.names).write.options(**_WRITE_OPTIONS).mode(
        "append"
    ).csv(path)


def queue_stream_writer(records: DataFrame, path: str) -> DataStreamWriter:
    return (
        records.select(*QUEUE_RECORD_SCHEMA.names)
        .writeStream.format("csv")
        .options(path=path, **_WRITE_OPTIONS)
    )


def resolve_stream_folder(spark: SparkSession, path: str) -> Folder:
    """Return the streaming sink's folder: the queue root if it already has a commit log, otherwise `streamed`."""
    queue_folder = Folder(spark, path)
    return (
        queue_folder
        if (queue_folder / COMMIT_LOG).exists()
        else queue_folder / "streamed"
    )


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read all queue records as strings, with empty fields as empty strings rather than nulls."""
    reader = spark.read.schema(QUEUE_RECORD_SCHEMA).options(**_READ_OPTIONS)
    stream_folder = resolve_stream_folder(spark, path)
    records = reader.csv(path)
    if stream_folder.path != path and stream_folder.exists():
        records = records.union(reader.csv(stream_folder.path))
    return records.fillna("")


def read_queue_entries(
    spark: SparkSession, data_dir: str, queue_path: str | None
) -> DataFrame:
    """Read typed entries that have a transaction ID from `queue_path`, or from the data folder's legacy file."""
    if queue_path:
        return records_to_entries(read_queue(spark, queue_path))
    return parse_queue_entries(read_table(spark, data_dir, "label_queue"))
