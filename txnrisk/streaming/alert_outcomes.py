"""Incrementally join the alert stream with the verdict stream.

A watermarked stream-stream join would drop out-of-order rows and delay the most recent unmatched alerts.
Instead, both sides are stored as tables, and each batch joins only the other side's week partitions that it can match.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import seconds_between, add_duration, utc_week
from txnrisk.operators.alerts import filter_alerts_with_id
from txnrisk.plans.joins import interval_join
from txnrisk.plans.scratch import materialize, new_scratch_path, get_checkpoint_folder
from txnrisk.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import BatchTable, LayeredTable, distinct_partitions
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import stream_table
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import StreamJob

VERDICT_WINDOW = timedelta(days=7)
ALERT_VERDICT_PAIR = build_schema(
    message_id=LONG,
    verdict_id=LONG,
    transaction_id=STRING,
    is_fraud=BOOLEAN,
    seconds_to_verdict=DOUBLE,
)
_ALERT = build_schema(message_id=LONG, transaction_id=STRING, broker_ts=TIMESTAMP)
_VERDICT = build_schema(
    verdict_id=LONG, transaction_id=STRING, is_fraud=BOOLEAN, decided_at=TIMESTAMP
)
_JOIN_KEYS = ["transaction_id"]


class AlertOutcomes:
    """Maintains the `alerts`, `verdicts` and `pairs` tables under `path`."""

    def __init__(
        self, spark: SparkSession, path: str, verdict_window: timedelta = VERDICT_WINDOW
    ):
        self._within = verdict_window
        self._alerts = LayeredTable(
            spark,
            f"{path}/alerts",
            _ALERT,
            _JOIN_KEYS,
            _week_partition(F.col("broker_ts")),
        )
        self._verdicts = LayeredTable(
            spark,
            f"{path}/verdicts",
            _VERDICT,
            _JOIN_KEYS,
            _week_partition(F.col("decided_at")),
        )
        self._pairs = BatchTable(spark, f"{path}/pairs", ALERT_VERDICT_PAIR)

    def job(
        self, alert_messages: DataFrame, verdicts: DataFrame, checkpoints: str
    ) -> StreamJob:
        alerts = filter_alerts_with_id(alert_messages).select(*_ALERT.names)
        events = alerts.unionByName(
            verdicts.select(*_VERDICT.names), allowMissingColumns=True
        )
        output = OutputFactory(checkpoints).batches(
            "alert_outcomes", events, self._add, self._verdicts.batch_log
        )
        return StreamJob.fan_out(verdicts.sparkSession, output)

    def read(self) -> DataFrame:
        """Return all pairs so far, plus a row with null verdict columns for each unmatched alert."""
        pairs = self._pairs.read()
        unmatched_alerts = self._alerts.read().join(
            pairs.select("message_id").distinct(), "message_id", "left_anti"
        )
        return pairs.unionByName(
            unmatched_alerts.drop("broker_ts"), allowMissingColumns=True
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, writing pairs first and verdicts last so a replay never joins with its own output."""
        if self._verdicts.has(batch_id):
            return
        with get_checkpoint_folder(events.sparkSession).temporary_child() as scratch:
            events = materialize(events, scratch)
            alerts = events.filter("verdict_id IS NULL").select(*_ALERT.names)
            verdicts = events.filter("verdict_id IS NOT NULL").select(*_VERDICT.names)
            stored_verdicts = _read_join_candidates(
                self._verdicts, verdicts, F.col("decided_at"), F.col("decided_at")
            )
            verdicts = materialize(
                verdicts.distinct().join(stored_verdicts, "verdict_id", "left_anti"),
                scratch,
            )
            if not self._pairs.has(batch_id):
                self._pairs.write(self._new_pairs(alerts, verdicts, scratch), batch_id)
            self._alerts.write(alerts, batch_id)
            self._verdicts.write(verdicts, batch_id)

    def _new_pairs(
        self, alerts: DataFrame, verdicts: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Join new alerts with all verdicts, and new verdicts with alerts from earlier batches."""
        bounds = F.col("broker_ts"), add_duration("broker_ts", self._within)
        id_columns = {"interval_id": "message_id", "point_id": "verdict_id"}
        join_verdicts = partial(
            interval_join,
            keys=_JOIN_KEYS,
            bounds=bounds,
            time="decided_at",
            scratch=scratch,
            **id_columns,
        )
        pairs = join_verdicts(
            alerts,
            verdicts.unionByName(
                _read_join_candidates(self._verdicts, alerts, *bounds)
            ),
        )
        if self._alerts.last_batch_id() is not None:
            stored_alerts = _read_join_candidates(
                self._alerts,
                verdicts,
                add_duration("decided_at", -self._within),
                F.col("decided_at"),
            )
            pairs = pairs.unionByName(join_verdicts(stored_alerts, verdicts))
        return pairs.withColumn(
            "seconds_to_verdict", seconds_between("broker_ts", "decided_at")
        )


def _week_partition(ts: Column) -> Column:
    return F.unix_date(utc_week(ts))


def _read_join_candidates(
    table: LayeredTable, batch_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Read stored rows for the transactions in `batch_df`, pruned to weeks overlapping any row's `start` to `end`."""
    if table.last_batch_id() is None:
        return table.read().limit(0)
    weeks = distinct_partitions(
        batch_df,
        F.explode(F.sequence(_week_partition(start), _week_partition(end), F.lit(7))),
    )
    return table.read(weeks).join(
        batch_df.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
    )


def stream_alert_verdict_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each alert with its verdicts from the next seven days; unmatched alerts have null verdict columns."""
    root = new_scratch_path(spark, "alert-outcomes")
    outcomes = AlertOutcomes(spark, f"{root}/outcomes")
    alerts, verdicts = (
        stream_table(spark, data_dir, name) for name in ("alert_messages", "verdicts")
    )
    outcomes.job(alerts, verdicts, f"{root}/checkpoints").drain()
    return outcomes.read()
