"""Tests for topic resolution, Kafka options and message reading. Addresses are fake; no test connects to a broker."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import START_TIME, create_df
from txnrisk.schemas import BINARY, INT, LONG, MESSAGE_SCHEMA, TIMESTAMP, build_schema
from txnrisk.sources.topics import (
    JsonLinesTopic,
    KafkaTopic,
    LandedTopic,
    resolve_topic,
)


def test_resolves_topic_type_from_address():
    ssl_topic = KafkaTopic(
        "a:9092,b:9092", "payments", 100, {"kafka.security.protocol": "SSL"}
    )
    assert (
        resolve_topic("kafka://a:9092,b:9092/payments?kafka.security.protocol=SSL", 100)
        == ssl_topic
    )
    assert resolve_topic("hdfs:///data/raw_messages.parquet/") == LandedTopic(
        "hdfs:///data/raw_messages.parquet/"
    )
    assert (
        resolve_topic("kafka://a:9092/payments", max_batch_bytes=1000).max_per_batch
        == 10
    )
    assert resolve_topic("/data/alerts") == JsonLinesTopic("/data/alerts")


@pytest.mark.parametrize("address", ["kafka://broker:9092", "kafka:///payments"])
def test_kafka_address_requires_servers_and_topic(address):
    with pytest.raises(ValueError, match="kafka://SERVERS/TOPIC"):
        resolve_topic(address)


def test_kafka_options_use_read_committed_and_limit_batch_size():
    topic = KafkaTopic("broker:9092", "alerts", max_per_batch=10_000)
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.isolation.level": "read_committed",
        "subscribe": "alerts",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "10000",
    }
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "alerts",
    }


@pytest.mark.parametrize(
    ("content", "lines"),
    [
        (b"", []),
        (b"a", [b"a"]),
        (b"\xef\xbb\xbfa\n\na\n", [b"a", b"", b"a"]),
        (b"\xff\n\xc4\x80", [b"\xff", b"\xc4\x80"]),
    ],
)
def test_json_lines_topic_preserves_bytes_and_assigns_increasing_ids(
    spark, tmp_path, content, lines
):
    (tmp_path / "part").write_bytes(content)
    messages = (
        JsonLinesTopic(str(tmp_path))
        .read(spark)
        .dropDuplicates(["message_id"])
        .orderBy("message_id")
    )
    assert [
        (row["topic_offset"], row["payload"]) for row in collect_rows(messages)
    ] == list(enumerate(lines))
    assert [
        row["payload"]
        for row in collect_rows(JsonLinesTopic(str(tmp_path)).read_payloads(spark))
    ] == lines


def test_converts_kafka_records_to_messages_with_unique_ids(spark):
    partition_offsets = [(0, 0), (1, 0), (0, 1), (65_535, 2**40)]
    records = [
        {"partition": p, "offset": offset, "timestamp": START_TIME, "value": b"{}"}
        for p, offset in partition_offsets
    ]
    kafka_schema = build_schema(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    messages = KafkaTopic.to_messages(create_df(spark, records, kafka_schema))
    expected = [
        {
            "topic_partition": p,
            "topic_offset": offset,
            "broker_ts": START_TIME,
            "payload": b"{}",
        }
        for p, offset in partition_offsets
    ]
    assert messages.schema == MESSAGE_SCHEMA
    assert_same_rows(collect_rows(messages), expected)
    assert len({row["message_id"] for row in collect_rows(messages)}) == len(
        partition_offsets
    )
