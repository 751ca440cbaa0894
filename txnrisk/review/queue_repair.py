"""Migrate the legacy, unescaped queue file and backfill its missing alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import now
from txnrisk.operators.alerts import filter_alerts_with_id
from txnrisk.operators.deliveries import TOPIC_ORDER, earliest_per_key
from txnrisk.operators.queue_records import (
    entries_to_records,
    parse_queue_lines,
    parse_queue_entries,
)
from txnrisk.plans.scratch import materialize, new_scratch_path
from txnrisk.sources.folders import Folder
from txnrisk.sources.queue_files import append_to_queue, read_queue
from txnrisk.sources.tables import (
    SNAPSHOT_TIME,
    read_table,
    read_tables,
    write_routed_tables,
)

_ALERT_FIELDS = ("user_id", "card_id", "amount", "currency", "merchant", "score")


def import_queue_lines(lines: DataFrame, path: str) -> dict[str, DataFrame]:
    """Append to two tables under `path`: parsed rows to `entries`, and raw malformed lines to `quarantine`."""
    parsed = parse_queue_lines(lines)
    route = F.when(F.col("status") == "broken", "quarantine").otherwise("entries")
    return write_routed_tables(
        parsed,
        path,
        route,
        {"entries": parsed.columns, "quarantine": ["queue_line", "status"]},
    )


def initialize_queue(lines: DataFrame, path: str) -> None:
    """If no queue exists at `path`, create it from the legacy queue file's entries, written as valid CSV."""
    queue_dir = Folder(lines.sparkSession, path)
    if not queue_dir.exists():
        with queue_dir.drafted() as staging_dir:
            append_to_queue(
                entries_to_records(parse_queue_entries(lines)), staging_dir.path
            )


def queue_missing_alerts(
    alert_messages: DataFrame, queue_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Append the first alert of each transaction missing from the queue, and return the appended entries."""
    alerts = filter_alerts_with_id(alert_messages, *_ALERT_FIELDS).withColumnRenamed(
        "transaction_id", "tx_id"
    )
    first_alerts = earliest_per_key(
        alerts.select("tx_id", *TOPIC_ORDER, *_ALERT_FIELDS), ["tx_id"], TOPIC_ORDER
    )
    queued_ids = (
        read_queue(alert_messages.sparkSession, queue_path).select("tx_id").distinct()
    )
    missing_alerts = first_alerts.join(queued_ids, "tx_id", "left_anti")
    # Materialize before appending: re-evaluating the anti join afterwards would return no rows.
    entries = materialize(
        missing_alerts.select(
            "tx_id", "message_id", now(as_of).alias("queued_at"), *_ALERT_FIELDS
        )
    )
    if not entries.isEmpty():
        append_to_queue(entries_to_records(entries), queue_path)
    return entries.fillna("")


def read_label_queue(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the unescaped queue file into a typed table, repairing fields shifted by a comma in a name."""
    lines = read_table(spark, data_dir, "label_queue")
    tables = import_queue_lines(lines, path or new_scratch_path(spark, "queue-import"))
    return tables["entries"].unionByName(tables["quarantine"], allowMissingColumns=True)


def label_queue_catch_up(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    path: str | None = None,
) -> DataFrame:
    """Idempotently backfill the alerts missing from the queue at `path` after a consumer outage."""
    alert_messages, lines = read_tables(
        spark, data_dir, "alert_messages", "label_queue"
    )
    path = path or new_scratch_path(spark, "label-queue")
    initialize_queue(lines, path)
    return queue_missing_alerts(alert_messages, path, as_of)
