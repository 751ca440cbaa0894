"""Publish every scored transaction to a topic, for consumers that need more than the alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import STANDARD_RULES, Rules
from txnrisk.operators.messages import decode_messages, payload_text
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources.topics import JsonLinesTopic, WritableTopic
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.replay import replay
from txnrisk.streaming.runner import StreamJob

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


def scored_topic_job(
    messages: DataFrame,
    topic: WritableTopic,
    checkpoints: str,
    rules: Rules = STANDARD_RULES,
) -> StreamJob:
    """Build a job that publishes each scored row as JSON, with null fields omitted and microsecond timestamps."""
    payloads = to_scored_rows(decode_messages(messages), rules).select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value")
    )
    return StreamJob.fan_out(
        messages.sparkSession,
        OutputFactory(checkpoints).topic("scored_topic", payloads, topic),
    )


def decode_scored(messages: DataFrame) -> DataFrame:
    """Parse scored topic messages into rows, keeping the raw JSON in `message`."""
    payloads = messages.select(payload_text().alias("message"))
    return payloads.select(
        F.inline(F.array(F.from_json("message", SCORED_SCHEMA, _JSON_OPTIONS))),
        "message",
    )


def publish_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transaction topic, publish the results to a scored topic, and return the published rows."""

    def build_job(messages: DataFrame, path: str, checkpoints: str) -> StreamJob:
        return scored_topic_job(messages, JsonLinesTopic(path), checkpoints)

    return decode_scored(
        JsonLinesTopic(replay(spark, data_dir, "raw_messages", build_job)).read(spark)
    )
