"""Build the scored table from the archive, partitioned by event date, and backfill date ranges."""

import uuid
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.scoring import RULE_CONSTANTS, STANDARD_RULES, Rules
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.schemas import DATE, DOUBLE, LONG, SCORED_SCHEMA, build_schema
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import read_table

# Each row also records the rule constants that it was last scored with.
DAILY_SCORED_SCHEMA = build_schema(
    SCORED_SCHEMA,
    record_id=LONG,
    **dict.fromkeys(RULE_CONSTANTS, DOUBLE),
    event_date=DATE,
)
LOWER_LIMIT_RULES = Rules(large_above=600.0)


def build_daily_table(
    transactions: DataFrame, path: str, rules: Rules = STANDARD_RULES
) -> None:
    """Score transactions and write them to a new table partitioned by `event_date`.

    The rebalance hint produces one file per small partition and splits skewed partitions across tasks.
    """
    scored = to_scored_rows(transactions, rules, carry=["record_id"]).withColumn(
        "event_date", utc_date("ts")
    )
    rule_columns = {name: F.lit(float(getattr(rules, name))) for name in RULE_CONSTANTS}
    scored.hint("rebalance", "event_date").withColumns(rule_columns).write.partitionBy(
        "event_date"
    ).parquet(path)


def rescore_days(
    transactions: DataFrame, path: str, start_date: date, end_date: date, rules: Rules
) -> None:
    """Rescore the partitions from `start_date` to `end_date` inclusive, without reading or writing other dates.

    All new partitions are staged before any is swapped in. Old partitions are moved to `_replaced`, which readers
    ignore, so a backfill can be rolled back. Rerun the backfill if it is interrupted.
    """
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty")
    start_ts, end_ts = (
        datetime.combine(day, time(), UTC)
        for day in (start_date, end_date + timedelta(days=1))
    )
    table_dir = Folder(transactions.sparkSession, path)
    backup_dir = (
        table_dir
        / f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    with table_dir.temporary_child() as temp_dir:
        staging_dir = temp_dir / "draft"
        build_daily_table(
            transactions.filter((F.col("ts") >= start_ts) & (F.col("ts") < end_ts)),
            staging_dir.path,
            rules,
        )
        old_partitions = {
            name
            for name in table_dir.names()
            if f"event_date={start_date}" <= name <= f"event_date={end_date}"
        }
        new_partitions = set(staging_dir.names())
        for partition in sorted(old_partitions | new_partitions):
            if partition in old_partitions:
                (table_dir / partition).move_to(backup_dir / partition)
            if partition in new_partitions:
                (staging_dir / partition).move_to(table_dir / partition)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCORED_SCHEMA).parquet(path)


def backfill_scored_table(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2025, 10, 7),
    rules: Rules = LOWER_LIMIT_RULES,
) -> DataFrame:
    """Score the full archive into daily partitions, then backfill one week with a lower large-amount threshold."""
    transactions = read_table(spark, data_dir, "transactions")
    path = new_scratch_path(spark, "daily-scores")
    build_daily_table(transactions, path)
    rescore_days(transactions, path, start_date, end_date, rules)
    return read_daily_table(spark, path).select(
        "record_id", "transaction_id", "event_date", "large_above", "score"
    )
