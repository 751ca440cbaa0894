"""Merge the outputs of short runs into one scored table, deduplicating overlaps and recovering missed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.alerts import (
    decode_published_alerts,
    to_alert_messages,
    to_alerts,
)
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.schemas import LONG, SCORED_SCHEMA, STRING, build_schema
from txnrisk.sources.batch_tables import BatchTable, KeyedTable
from txnrisk.sources.topics import WritableTopic
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import StreamJob

_MESSAGE_KEY = ["message_id"]
_SCORED_MESSAGE_SCHEMA = build_schema(build_schema(message_id=LONG), SCORED_SCHEMA)


class ConsolidatedScores:
    """Maintain the `merged` table under `path`, with one row per message, and publish alerts that every run missed.

    Recovered rows are first written to a separate table and published from there by a checkpointed stream. This makes
    consolidation idempotent: rerunning it, or resuming after a crash, adds no duplicate rows or alerts.
    """

    def __init__(self, spark: SparkSession, path: str, alerts: WritableTopic):
        self._spark = spark
        self._alerts = alerts
        self._outputs = OutputFactory(f"{path}/checkpoints")
        self._recovered = BatchTable(spark, f"{path}/recovered", _SCORED_MESSAGE_SCHEMA)
        self._merged = KeyedTable(
            spark,
            f"{path}/merged",
            build_schema(_SCORED_MESSAGE_SCHEMA, run_id=STRING, copies=LONG),
            _MESSAGE_KEY,
        )

    def consolidate(
        self, run_outputs: DataFrame, runs: DataFrame, messages: DataFrame
    ) -> None:
        """Merge the scored `run_outputs`, and score and alert on any `messages` missing from them.

        `run_outputs` must include `message_id` and `run_id`. Deduplication keeps the row from the run with the
        earliest `started_at` in `runs`, breaking ties by lowest `run_id`.
        """
        batch_id = len(self._recovered.batch_ids())
        processed_ids = run_outputs.select(*_MESSAGE_KEY).union(
            self._recovered.read().select(*_MESSAGE_KEY)
        )
        self._recovered.write(
            to_scored_rows(
                decode_messages(
                    messages.join(processed_ids, _MESSAGE_KEY, "left_anti")
                ),
                carry=_MESSAGE_KEY,
            ),
            batch_id,
        )

        outputs_with_start = run_outputs.join(
            runs.select("run_id", "started_at"), "run_id", "left"
        )
        by_message = outputs_with_start.unionByName(
            self._recovered.read(), allowMissingColumns=True
        ).groupBy(*_MESSAGE_KEY)
        earliest_row = F.min(
            F.struct(
                F.isnull("run_id"),
                F.isnull("started_at"),
                "started_at",
                "run_id",
                *SCORED_SCHEMA.names,
            )
        )
        deduplicated = by_message.agg(
            earliest_row.alias("first"), F.count("run_id").alias("copies")
        ).select(*_MESSAGE_KEY, "copies", "first.*")
        change_key = F.struct(*_MESSAGE_KEY, "run_id", "copies").alias("state")
        changes = deduplicated.select("*", change_key).join(
            self._merged.read().select(change_key), "state", "left_anti"
        )
        self._merged.write(changes, batch_id)

        alerts = to_alert_messages(
            to_alerts(self._recovered.stream(), carry=_MESSAGE_KEY)
        )
        StreamJob.fan_out(
            self._spark, self._outputs.topic("recovery_alerts", alerts, self._alerts)
        ).drain()

    def read(self) -> DataFrame:
        """Return each message's scored row with `run_id` (null if recovered), `copies` and `recovery_alerts`."""
        published = decode_published_alerts(
            self._alerts.read(self._spark), _MESSAGE_KEY
        )
        alert_counts = published.groupBy(*_MESSAGE_KEY).agg(
            F.count("*").alias("recovery_alerts")
        )
        return (
            self._merged.read()
            .join(alert_counts, _MESSAGE_KEY, "left")
            .fillna({"recovery_alerts": 0})
        )
