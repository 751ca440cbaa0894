"""Analyst worklist and backlog reports. A case groups all queue entries for one transaction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import now, seconds_between, utc_date
from txnrisk.functions.values import null_to_zero
from txnrisk.operators.labels import filter_decided_verdicts
from txnrisk.plans.running import (
    agg_following,
    running_row_number,
    agg_cumulative,
    with_running_aggregates,
)
from txnrisk.plans.scratch import materialize
from txnrisk.sources.queue_files import read_queue_entries
from txnrisk.sources.tables import SNAPSHOT_TIME, read_table


def build_queue_cases(entries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate queue entries into one row per case; `first_decided_at` is null for open cases."""
    cases = entries.groupBy("tx_id").agg(
        F.max("score").alias("score"),
        F.max("amount").alias("amount"),
        F.min("queued_at").alias("first_queued_at"),
        F.count("*").alias("line_count"),
    )
    decisions = filter_decided_verdicts(verdicts).groupBy(
        F.col("transaction_id").alias("tx_id")
    )
    return cases.join(
        decisions.agg(F.min("decided_at").alias("first_decided_at")), "tx_id", "left"
    )


def prioritize_open_cases(cases: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Rank open cases starting at 1, by highest score and then by longest wait."""
    open_cases = materialize(cases.filter("first_decided_at IS NULL"))
    sortable_df = open_cases.withColumns(
        {"unscored": F.isnull("score"), "descending": -F.col("score")}
    )
    ranked_df = with_running_aggregates(
        sortable_df,
        [],
        ["unscored", "descending", "first_queued_at", "tx_id"],
        {"place": running_row_number()},
    )
    waiting_seconds = (
        F.unix_seconds(now(as_of)) - F.unix_seconds("first_queued_at")
    ).alias("waiting_seconds")
    return ranked_df.select(
        "tx_id",
        "place",
        "score",
        "amount",
        "first_queued_at",
        waiting_seconds,
        "line_count",
    )


def daily_backlog(cases: DataFrame) -> DataFrame:
    """Count the cases opened, closed and still open on each date, including dates with no activity."""
    closed_at = F.when(
        F.isnotnull("first_decided_at"),
        F.greatest("first_queued_at", "first_decided_at"),
    )
    hours_open = seconds_between("first_queued_at", closed_at) / 3600
    open_event = (utc_date("first_queued_at"), F.lit(None))
    close_event = (utc_date(closed_at), hours_open)
    events = cases.select(
        F.stack(F.lit(2), *open_event, *close_event).alias("day", "hours")
    ).dropna(subset=["day"])
    active_days = events.groupBy("day").agg(
        F.count_if(F.isnull("hours")).alias("opened"),
        F.count("hours").alias("closed"),
        F.avg("hours").alias("hours"),
    )
    aggregates = {
        "backlog": agg_cumulative(F.sum, F.col("opened") - F.col("closed")),
        "next_busy_day": agg_following(F.min, "day"),
    }
    backlog_df = with_running_aggregates(
        materialize(active_days), [], ["day"], aggregates
    )

    fill_dates = F.sequence("day", F.coalesce(F.date_sub("next_busy_day", 1), "day"))
    is_active_day = F.col("queue_date") == F.col("day")
    return backlog_df.withColumn("queue_date", F.explode(fill_dates)).select(
        "queue_date",
        *(
            null_to_zero(F.when(is_active_day, F.col(name))).alias(name)
            for name in ("opened", "closed")
        ),
        "backlog",
        F.when(is_active_day, F.col("hours")).alias("mean_hours_to_close"),
    )


def _read_cases(spark: SparkSession, data_dir: str, queue: str | None) -> DataFrame:
    return build_queue_cases(
        read_queue_entries(spark, data_dir, queue),
        read_table(spark, data_dir, "verdicts"),
    )


def review_worklist(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    queue: str | None = None,
) -> DataFrame:
    """Rank the queued alerts awaiting a decision, highest risk first."""
    return prioritize_open_cases(_read_cases(spark, data_dir, queue), as_of)


def review_backlog(
    spark: SparkSession, data_dir: str, queue: str | None = None
) -> DataFrame:
    """Report daily queue metrics: new cases, decisions, backlog and mean time to close."""
    return daily_backlog(_read_cases(spark, data_dir, queue))
