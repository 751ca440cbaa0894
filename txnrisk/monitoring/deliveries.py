"""Delivery monitoring for payments and alerts: latency, duplicates and reconciliation with the label queue."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import seconds_between, utc_date
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import is_present
from txnrisk.operators.alerts import filter_alerts_with_id
from txnrisk.operators.deliveries import (
    ARRIVAL_ORDER,
    TOPIC_ORDER,
    earliest_per_key,
    latest_per_key,
)
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import with_score
from txnrisk.plans.ranking import binned_percentiles
from txnrisk.plans.scratch import materialize
from txnrisk.schemas import PAYMENT_SCHEMA
from txnrisk.sources.queue_files import read_queue_entries
from txnrisk.sources.tables import read_table, read_tables

LATENESS_THRESHOLD = timedelta(minutes=10)
DELAY_PERCENTILES = {"p50_seconds": 50, "p99_seconds": 99}


def daily_delays(
    transactions: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute counts and exact percentiles of the event-to-arrival delay, in seconds, per arrival date.

    The first pass builds a histogram with bins about 1% wide, at most a few thousand per day. It identifies
    the bin containing each percentile, so only the rows in those bins are shuffled.
    """
    delay = F.col("delay")
    bin_keys = ["received_date", "band"]
    delays = transactions.select(
        utc_date("received_at").alias("received_date"),
        seconds_between("ts", "received_at").alias("delay"),
    ).withColumn("band", F.floor(F.asinh(delay) * 100))
    counts = delays.groupBy(*bin_keys).agg(
        F.count("*").alias("row_count"),
        F.count(delay).alias("timed"),
        F.count_if(delay < 0).alias("early_count"),
        F.count_if(delay > lateness_threshold.total_seconds()).alias("late_count"),
        F.max(delay).alias("max_seconds"),
    )
    histogram = materialize(counts)
    percentiles = binned_percentiles(
        delays, histogram, ["received_date"], "delay", "timed", DELAY_PERCENTILES
    )
    by_date = histogram.unionByName(percentiles, allowMissingColumns=True).groupBy(
        "received_date"
    )
    return by_date.agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("row_count") - F.sum("timed")).alias("no_time_count"),
        *(F.sum(name).alias(name) for name in ("early_count", "late_count")),
        *(F.max(name).alias(name) for name in (*DELAY_PERCENTILES, "max_seconds")),
    )


def find_redeliveries(transactions: DataFrame) -> DataFrame:
    """Return duplicated transaction ids with their distinct version count and score range."""
    rows_with_id = transactions.filter(is_present("transaction_id"))
    versions = rows_with_id.groupBy(*PAYMENT_SCHEMA.names).agg(
        F.count("*").alias("copies"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    scored = with_score(versions)
    per_id = scored.groupBy("transaction_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return per_id.filter("deliveries > 1").withColumn(
        "alert_differs", is_alert("min_score") != is_alert("max_score")
    )


def find_corrections(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return archived payments whose latest message on the topic differs from their latest archived version."""

    def score_latest_versions(
        payments: DataFrame, order_by: Sequence[str], alias: str
    ) -> DataFrame:
        versions = payments.filter(is_present("transaction_id")).select(
            *PAYMENT_SCHEMA.names, *order_by
        )
        scored = with_score(latest_per_key(versions, ["transaction_id"], order_by))
        return scored.select("transaction_id", F.struct("*").alias(alias))

    archived = score_latest_versions(transactions, ARRIVAL_ORDER, "old")
    incoming = score_latest_versions(decode_messages(messages), TOPIC_ORDER, "new")
    changed_fields = (
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in PAYMENT_SCHEMA.names
    )
    diffs = archived.join(incoming, "transaction_id").select(
        "transaction_id",
        "old.record_id",
        "new.message_id",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        F.col("old.score").alias("archived_score"),
        F.col("new.score").alias("corrected_score"),
        (is_alert("old.score") != is_alert("new.score")).alias("alert_changed"),
    )
    return diffs.filter(is_present("changed_fields"))


def reconcile_alerts(alert_messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the alert count, queue count and reconciliation status of each transaction id in either source.

    An alert missing from the queue is `lost` if the latest `queued_at` has reached its timestamp, else `pending`.
    """
    alerts = filter_alerts_with_id(alert_messages).select(
        F.col("transaction_id").alias("tx_id"), "broker_ts"
    )
    queued = materialize(entries.select("tx_id", "queued_at"))
    combined = alerts.unionByName(queued, allowMissingColumns=True)
    per_id = combined.groupBy("tx_id").agg(
        F.count("broker_ts").alias("alert_count"),
        F.count("queued_at").alias("queue_count"),
        F.min("broker_ts").alias("first_alert_ts"),
        F.min("queued_at").alias("first_queued_at"),
    )
    alert_count = F.col("alert_count")
    queue_count = F.col("queue_count")
    status = (
        F.when(alert_count == queue_count, "matched")
        .when(alert_count == 0, "queue_only")
        .when(queue_count > 0, "count_differs")
        .when(
            F.col("first_alert_ts") <= queued.agg(F.max("queued_at")).scalar(), "lost"
        )
        .otherwise("pending")
    )
    return per_id.withColumn("status", status)


def daily_alert_latency(alert_messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute daily scorer-to-topic and topic-to-queue latency, using each transaction's first alert."""
    alerts = filter_alerts_with_id(alert_messages, "ingest_ts").withColumnRenamed(
        "transaction_id", "tx_id"
    )
    first_alerts = earliest_per_key(
        alerts.select("tx_id", *TOPIC_ORDER, "ingest_ts"), ["tx_id"], TOPIC_ORDER
    )
    joined = first_alerts.join(
        entries.groupBy("tx_id").agg(F.min("queued_at").alias("queued_at")),
        "tx_id",
        "left",
    )
    topic_latency = seconds_between("ingest_ts", "broker_ts")
    queue_latency = seconds_between("broker_ts", "queued_at")
    return joined.groupBy(utc_date("broker_ts").alias("alert_date")).agg(
        F.count("*").alias("alert_count"),
        F.count("queued_at").alias("queued_count"),
        F.avg(topic_latency).alias("mean_seconds_to_topic"),
        F.max(topic_latency).alias("max_seconds_to_topic"),
        F.avg(queue_latency).alias("mean_seconds_to_queue"),
        F.max(queue_latency).alias("max_seconds_to_queue"),
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily payment arrival delays, which indicate how long a stream must wait for late data."""
    return daily_delays(read_table(spark, data_dir, "transactions"))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments delivered more than once, and whether the alert decision differs between their versions."""
    return find_redeliveries(read_table(spark, data_dir, "transactions"))


def corrected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that topic messages would make to archived payments, for review before merging."""
    return find_corrections(
        *read_tables(spark, data_dir, "transactions", "raw_messages")
    )


def alert_queue_reconciliation(
    spark: SparkSession, data_dir: str, queue: str | None = None
) -> DataFrame:
    """Reconcile the alert topic with the label queue to find lost, pending or duplicate alerts."""
    return reconcile_alerts(
        read_table(spark, data_dir, "alert_messages"),
        read_queue_entries(spark, data_dir, queue),
    )


def alert_latency(
    spark: SparkSession, data_dir: str, queue: str | None = None
) -> DataFrame:
    """Report daily alert latency from the scorer to the label queue, broken down by hop."""
    return daily_alert_latency(
        read_table(spark, data_dir, "alert_messages"),
        read_queue_entries(spark, data_dir, queue),
    )
