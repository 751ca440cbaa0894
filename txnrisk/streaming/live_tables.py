"""Tables maintained incrementally by streaming aggregations.

Rows are partially aggregated before the shuffle and per-group state has a fixed size, so hot merchant or user keys
cause no skew. All aggregates are order-independent: arrival order and batch boundaries do not affect the results.
No watermark is set, because a single future-dated row would advance it and cause all later rows to be dropped.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.clock import seconds_between, add_duration, utc_hour
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import is_present, null_to_zero
from txnrisk.operators.labels import VERDICT_ORDER, filter_decided_verdicts
from txnrisk.operators.scoring import score_messages, with_score
from txnrisk.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import KeyedTable
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.replay import replay
from txnrisk.streaming.runner import StreamJob

# A payment is late if it arrives at least this long after the end of its event-time hour.
ALLOWED_LATENESS = timedelta(minutes=10)
# Start offsets of the sliding merchant windows within each hour.
_WINDOW_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 15, 30, 45)]


@dataclass(frozen=True)
class LiveTable:
    """The name, key schema and value schema of a table maintained by a streaming aggregation."""

    name: str
    keys: StructType
    values: StructType

    def at(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(
            spark, path, build_schema(self.keys, self.values), self.keys.names
        )

    def job(self, aggregated: DataFrame, path: str, checkpoints: str) -> StreamJob:
        spark = aggregated.sparkSession
        output = OutputFactory(checkpoints).changed_groups(
            self.name, aggregated, self.at(spark, path)
        )
        return StreamJob.fan_out(spark, output)


MERCHANT_WINDOWS = LiveTable(
    "merchant_windows",
    build_schema(merchant=STRING, window_start=TIMESTAMP),
    build_schema(row_count=LONG, alert_count=LONG, alert_rate=DOUBLE, max_score=DOUBLE),
)
HOURLY_TOTALS = LiveTable(
    "hourly_totals",
    build_schema(hour_start=TIMESTAMP),
    build_schema(
        on_time_count=LONG, on_time_alerts=LONG, late_count=LONG, late_alerts=LONG
    ),
)
USER_PROFILES = LiveTable(
    "user_profiles",
    build_schema(user_id=STRING),
    build_schema(
        row_count=LONG,
        alert_count=LONG,
        max_score=DOUBLE,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        last_device_id=STRING,
    ),
)
CURRENT_LABELS = LiveTable(
    "current_labels",
    build_schema(transaction_id=STRING),
    build_schema(
        verdict_id=LONG,
        is_fraud=BOOLEAN,
        origin=STRING,
        decided_at=TIMESTAMP,
        first_decided_at=TIMESTAMP,
        disputed=BOOLEAN,
    ),
)
TOPIC_HEALTH = LiveTable(
    "topic_health",
    build_schema(topic_partition=INT, hour_start=TIMESTAMP),
    build_schema(
        message_count=LONG,
        no_amount_count=LONG,
        alert_count=LONG,
        payload_bytes=LONG,
        max_delay_seconds=DOUBLE,
    ),
)


def _window_totals(window_start: Column) -> Column:
    """Aggregate the hour from `window_start`. `max_score` covers only alerts, since they outscore all other rows."""
    in_window = (F.col("ts") >= window_start) & (
        F.col("ts") < add_duration(window_start, timedelta(hours=1))
    )
    is_window_alert = in_window & is_alert()
    return F.struct(
        window_start.alias("window_start"),
        F.count_if(in_window).alias("row_count"),
        F.count_if(is_window_alert).alias("alert_count"),
        F.max(F.when(is_window_alert, F.col("score"))).alias("max_score"),
    )


def merchant_windows_job(payments: DataFrame, path: str, checkpoints: str) -> StreamJob:
    """Build a job that maintains one-hour merchant windows, sliding every 15 minutes, that contain an alert.

    Windows that start in the same hour share a group, so each payment maps to one or two groups. With `F.window` it
    would map to four, each costing a shuffled row and a state store entry.
    """
    scored = with_score(payments.filter(F.isnotnull("ts") & is_present("merchant")))
    start_hours = F.array_distinct(
        F.array(utc_hour(add_duration("ts", -_WINDOW_OFFSETS[-1])), utc_hour("ts"))
    )
    by_merchant_hour = scored.withColumn("start_hour", F.explode(start_hours)).groupBy(
        "merchant", "start_hour"
    )
    totals = F.array(
        *(
            _window_totals(add_duration("start_hour", offset))
            for offset in _WINDOW_OFFSETS
        )
    )
    windows = by_merchant_hour.agg(totals.alias("windows")).select(
        "merchant", F.inline("windows")
    )
    alert_windows = windows.filter("alert_count > 0").withColumn(
        "alert_rate", F.try_divide("alert_count", "row_count")
    )
    return MERCHANT_WINDOWS.job(alert_windows, path, checkpoints)


def _is_late(grace: timedelta) -> Column:
    """Flag late rows by their own arrival time; a watermark would make the result depend on batch boundaries."""
    return F.col("received_at") >= add_duration(
        utc_hour("ts"), timedelta(hours=1) + grace
    )


def hourly_totals_job(
    payments: DataFrame,
    path: str,
    checkpoints: str,
    grace: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Build a job that maintains `totals` per event-time hour and appends late or null-`ts` payments to `set_aside`."""
    is_late = F.col("late")
    scored = with_score(payments).withColumn("late", _is_late(grace))
    by_hour = scored.filter(F.isnotnull("ts")).groupBy(
        utc_hour("ts").alias("hour_start")
    )
    totals = by_hour.agg(
        F.count_if(~is_late).alias("on_time_count"),
        F.count_if(~is_late & is_alert()).alias("on_time_alerts"),
        F.count_if(is_late).alias("late_count"),
        F.count_if(is_late & is_alert()).alias("late_alerts"),
    )
    side_output = OutputFactory(checkpoints).table(
        "set_aside", scored.filter(is_late | F.isnull("ts")), f"{path}/set_aside"
    )
    side_output_job = StreamJob.fan_out(payments.sparkSession, side_output)
    return HOURLY_TOTALS.job(totals, f"{path}/totals", checkpoints).beside(
        side_output_job
    )


def user_profiles_job(payments: DataFrame, path: str, checkpoints: str) -> StreamJob:
    """Build a job that maintains each user's payment and alert counts, max score, active period and last device."""
    device_event = F.when(
        F.isnotnull("ts") & is_present("device_id"),
        F.struct("ts", "record_id", "device_id"),
    )
    scored = with_score(payments.filter(is_present("user_id")))
    profiles = scored.groupBy("user_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_alert()).alias("alert_count"),
        F.max("score").alias("max_score"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(device_event)["device_id"].alias("last_device_id"),
    )
    return USER_PROFILES.job(profiles, path, checkpoints)


def current_labels_job(verdicts: DataFrame, path: str, checkpoints: str) -> StreamJob:
    """Build a job that tracks each transaction's latest verdict, first decision time and whether verdicts conflict."""
    by_transaction = filter_decided_verdicts(verdicts).groupBy("transaction_id")
    labels = by_transaction.agg(
        F.max(F.struct(*VERDICT_ORDER, "is_fraud", "origin")).alias("latest"),
        F.min("decided_at").alias("first_decided_at"),
        (F.min("is_fraud") != F.max("is_fraud")).alias("disputed"),
    )
    return CURRENT_LABELS.job(
        labels.select("*", "latest.*").drop("latest"), path, checkpoints
    )


def topic_health_job(messages: DataFrame, path: str, checkpoints: str) -> StreamJob:
    """Build a job that maintains hourly counts of messages, unreadable amounts and alerts per topic partition."""
    scored = score_messages(messages, "timestamp")
    hourly_metrics = scored.groupBy(
        "topic_partition", utc_hour("broker_ts").alias("hour_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(F.isnull("amount")).alias("no_amount_count"),
        F.count_if(is_alert()).alias("alert_count"),
        null_to_zero(F.sum(F.length("payload"))).alias("payload_bytes"),
        F.max(seconds_between("ts", "broker_ts")).alias("max_delay_seconds"),
    )
    return TOPIC_HEALTH.job(hourly_metrics, path, checkpoints)


def stream_merchant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's alert rate over sliding one-hour windows to reveal spikes."""
    return MERCHANT_WINDOWS.at(
        spark, replay(spark, data_dir, "transactions", merchant_windows_job)
    ).read()


def stream_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals, counting late payments separately and writing them to a side table."""
    path = replay(spark, data_dir, "transactions", hourly_totals_job)
    return HOURLY_TOTALS.at(spark, f"{path}/totals").read()


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a risk profile per user from the payment stream."""
    return USER_PROFILES.at(
        spark, replay(spark, data_dir, "transactions", user_profiles_job)
    ).read()


def stream_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each transaction's current label from the verdict stream, regardless of arrival order."""
    return CURRENT_LABELS.at(
        spark, replay(spark, data_dir, "verdicts", current_labels_job)
    ).read()


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for the transaction topic to quickly reveal idle partitions and faulty producers."""
    return TOPIC_HEALTH.at(
        spark, replay(spark, data_dir, "raw_messages", topic_health_job)
    ).read()
