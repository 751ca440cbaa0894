"""Incremental sessionization of payments by card.

Spark's `session_window` drops rows behind the watermark and withholds each card's last session. This job uses
the session table as its state, so an arbitrarily late payment can still extend a session or merge two sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import add_duration, utc_date
from txnrisk.functions.scoring import is_alert, risk_score
from txnrisk.functions.values import is_present, null_to_zero, spend
from txnrisk.plans.scratch import materialize, get_checkpoint_folder
from txnrisk.plans.sessions import merge_sessions
from txnrisk.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import KeyedTable, distinct_partitions
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.replay import replay
from txnrisk.streaming.runner import StreamJob

SESSION_GAP = timedelta(minutes=30)
SESSION = build_schema(
    card_id=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    row_count=LONG,
    alert_count=LONG,
    spend=DOUBLE,
)

_KEY = ["card_id", "first_ts"]
_TOTALS = ["row_count", "alert_count", "spend"]

# Sessions are partitioned by start date. The few that last longer than this limit share one partition.
_SHORT_SESSION_LIMIT = timedelta(days=1)
_LONG_SESSION_PARTITION = 10**9


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    partition = F.when(
        F.col("last_ts") <= add_duration("first_ts", _SHORT_SESSION_LIMIT),
        _day_partition(F.col("first_ts")),
    ).otherwise(_LONG_SESSION_PARTITION)
    return KeyedTable(spark, path, SESSION, _KEY, part=partition)


def card_sessions_job(
    payments: DataFrame, path: str, checkpoints: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Build a job that upserts card sessions. Each batch reads only the partitions its payments could affect."""
    spark = payments.sparkSession
    table = session_table(spark, path)
    single_payment_sessions = payments.filter(
        F.isnotnull("ts") & is_present("card_id")
    ).select(
        "card_id",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("row_count"),
        is_alert(risk_score()).cast("int").alias("alert_count"),
        null_to_zero(spend("amount")).alias("spend"),
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = merge_sessions(batch_df, ["card_id"], gap, _TOTALS)
        if table.last_batch_id() is None:
            table.write(new_sessions, batch_id)
        elif not table.has(batch_id):
            with get_checkpoint_folder(spark).temporary_child() as scratch:
                new_sessions = materialize(new_sessions, scratch)
                candidates = materialize(
                    _read_merge_candidates(table, new_sessions, gap), scratch
                )
                merged = materialize(
                    merge_sessions(
                        candidates.unionByName(new_sessions), ["card_id"], gap, _TOTALS
                    ),
                    scratch,
                )
                table.write(merged, batch_id, removed=candidates)

    return StreamJob.fan_out(
        spark,
        OutputFactory(checkpoints).batches(
            "card_sessions", single_payment_sessions, upsert_sessions, table.batch_log
        ),
    )


def _day_partition(ts: Column) -> Column:
    return F.unix_date(utc_date(ts))


def _read_merge_candidates(
    table: KeyedTable, new_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    day_partitions = F.explode(
        F.sequence(
            _day_partition(add_duration("first_ts", -gap - _SHORT_SESSION_LIMIT)),
            _day_partition(add_duration("last_ts", gap)),
        )
    )
    stored_sessions = table.read(
        distinct_partitions(new_sessions, day_partitions) | {_LONG_SESSION_PARTITION}
    )
    merge_bounds = new_sessions.groupBy("card_id").agg(
        add_duration(F.min("first_ts"), -gap).alias("reach_from"),
        add_duration(F.max("last_ts"), gap).alias("reach_to"),
    )
    candidates = stored_sessions.join(merge_bounds, "card_id").filter(
        "last_ts >= reach_from AND first_ts <= reach_to"
    )
    return candidates.select(*SESSION.names)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payments by card with a 30-minute inactivity gap, and return spend and alert counts per session."""
    return session_table(
        spark, replay(spark, data_dir, "transactions", card_sessions_job)
    ).read()
