"""Message topics backed by Kafka, or by files when no broker is available.

Reads return the columns of `schemas.MESSAGE_SCHEMA`. Writes take keyless messages in a string column `value`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from math import ceil
from typing import Literal, get_args
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.schemas import MESSAGE_SCHEMA, STRING, build_schema
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import list_files, stream_files, table_path

Position = Literal["earliest", "latest"]
POSITIONS = get_args(Position)

_PARTITION_BITS = 16
# A Kafka partition with more new messages than this is split across several tasks.
_MESSAGES_PER_TASK = 500_000
# Approximate size of a message in Parquet. Kafka batches can only be limited by message count.
_STORED_MESSAGE_BYTES = 100
# Files in a file-backed topic are read whole, so producers roll over to a new file after this many messages.
_FILE_LIMIT_OPTIONS = {"maxRecordsPerFile": "100000"}
_BYTE_ORDER_MARK = "\xef\xbb\xbf"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    max_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, starting_offsets: Position = "earliest") -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_per_batch)}
            if self.max_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self.to_messages(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, spark: SparkSession, starting_offsets: Position = "earliest"
    ) -> DataFrame:
        return self.to_messages(
            spark.readStream.format("kafka")
            .options(**self.read_options(starting_offsets))
            .load()
        )

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving the message ID from the offset and partition."""
        return records.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("value").alias("payload"),
        )

    def write(self, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("kafka").options(**self.write_options())

    def for_run(self, run_id: str) -> "KafkaTopic":
        """Return the same topic for every run, since Kafka supports concurrent producers."""
        return self


@dataclass(frozen=True)
class JsonLinesTopic:
    """A folder of text files with one message per line; `max_per_batch` counts files.

    Each file is read whole by a single task so that its lines can be numbered.
    """

    path: str
    max_per_batch: int | None = None
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._to_messages(spark.read.text(self.path, wholetext=True))

    def read_payloads(self, spark: SparkSession) -> DataFrame:
        """Read only `payload`. Line numbers are not needed, so a file can be split across tasks."""
        return spark.read.text(self.path, lineSep="\n").select(
            F.col("value").cast("binary").alias("payload")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        limits = self.max_per_batch, self.max_batch_bytes
        files = stream_files(
            spark,
            self.path,
            build_schema(value=STRING),
            "text",
            *limits,
            wholetext="true",
        )
        return self._to_messages(files)

    @staticmethod
    def _to_messages(files: DataFrame) -> DataFrame:
        """Split files into one message per line.

        The offset is the line number and the timestamp is the file's modification time. IDs increase within a file,
        starting from a hash of its path.
        """
        # Latin-1 maps every byte to a character, so lines that are not valid UTF-8 round-trip unchanged.
        content = F.ltrim(
            F.decode(F.col("value").cast("binary"), "ISO-8859-1"),
            F.lit(_BYTE_ORDER_MARK),
        )
        trailing_newline = F.when(
            F.endswith("value", F.lit("\n")) | (F.col("value") == ""), ""
        ).otherwise("\n")
        # Mark the end of the file, after the final newline, with a sentinel character that no byte decodes to.
        lines = F.posexplode(
            F.split(F.concat(content, trailing_newline, F.lit("\u0100")), "\n")
        ).alias("number", "line")
        lines_df = files.select(
            "_metadata",
            F.shiftright(F.xxhash64("_metadata.file_path"), 1).alias("first"),
            lines,
        )
        return lines_df.filter(F.col("line") != "\u0100").select(
            (F.col("first") + F.col("number")).alias("message_id"),
            F.lit(0).alias("topic_partition"),
            F.col("number").cast("long").alias("topic_offset"),
            F.col("_metadata.file_modification_time").alias("broker_ts"),
            F.encode("line", "ISO-8859-1").alias("payload"),
        )

    def write(self, messages: DataFrame) -> None:
        Folder(messages.sparkSession, self.path).check_appendable()
        messages.write.options(**_FILE_LIMIT_OPTIONS).mode("append").text(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("text").options(
            path=self.path, **_FILE_LIMIT_OPTIONS
        )

    def for_run(self, run_id: str) -> "JsonLinesTopic":
        """Return a topic in a per-run subfolder, since a folder supports only one streaming writer."""
        return replace(self, path=f"{self.path}/{run_id}")


@dataclass(frozen=True)
class LandedTopic:
    """A read-only Parquet copy of a topic that preserves partitions and offsets; `max_per_batch` counts files."""

    path: str
    max_per_batch: int | None = None
    max_batch_bytes: int | None = None

    @classmethod
    def in_data_folder(
        cls, data_dir: str, table: str, max_per_batch: int | None = None
    ) -> "LandedTopic":
        return cls(table_path(data_dir, table), max_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark,
            self.path,
            MESSAGE_SCHEMA,
            "parquet",
            self.max_per_batch,
            self.max_batch_bytes,
        )

    def in_small_files(
        self, spark: SparkSession, file_bytes: int, chunks_path: str
    ) -> "LandedTopic":
        """Return a topic of the current messages, with files over `file_bytes` split into chunks at `chunks_path`."""
        large_bytes = (
            list_files(spark, self.path)
            .filter(F.col("length") > file_bytes)
            .agg(F.sum("length"))
            .first()[0]
        )
        if not large_bytes:
            return self
        large_df = self.read(spark).filter(F.col("_metadata.file_size") > file_bytes)
        large_df.write.option(
            "maxRecordsPerFile", max(1, large_df.count() * file_bytes // large_bytes)
        ).parquet(chunks_path)
        return _ChunkedTopic(
            **vars(self), file_bytes=file_bytes, pieces=replace(self, path=chunks_path)
        )


@dataclass(frozen=True, kw_only=True)
class _ChunkedTopic(LandedTopic):
    file_bytes: int
    pieces: LandedTopic

    def stream(self, spark: SparkSession) -> DataFrame:
        small_df = (
            super()
            .stream(spark)
            .filter(F.col("_metadata.file_size") <= self.file_bytes)
        )
        return small_df.union(self.pieces.stream(spark))


WritableTopic = KafkaTopic | JsonLinesTopic
Topic = WritableTopic | LandedTopic


def resolve_topic(
    location: str, max_per_batch: int | None = None, max_batch_bytes: int | None = None
) -> Topic:
    """`kafka://SERVERS/TOPIC?OPTION=VALUE`, a landed copy named `*.parquet`, or else a folder of JSON lines."""
    if location.startswith("kafka://"):
        url = urlsplit(location)
        name = url.path.strip("/")
        if not url.netloc or not name:
            raise ValueError(f"Expected kafka://SERVERS/TOPIC, not {location}")
        max_per_batch = (
            max_per_batch
            or max_batch_bytes
            and ceil(max_batch_bytes / _STORED_MESSAGE_BYTES)
        )
        return KafkaTopic(url.netloc, name, max_per_batch, dict(parse_qsl(url.query)))
    if location.rstrip("/").endswith(".parquet"):
        return LandedTopic(location, max_per_batch, max_batch_bytes)
    return JsonLinesTopic(location, max_per_batch, max_batch_bytes)
