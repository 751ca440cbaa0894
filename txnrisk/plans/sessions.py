"""Sessionize events using an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import period_start, add_duration


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`first_ts` to `last_ts`) that are at most `gap` apart, summing `sum_cols`.

    An interval is a single event or an existing session. Intervals that start in the same time bucket of length `gap`
    always share a session, so they are pre-aggregated before the shuffle. Even for a hot key, the window then holds
    at most one row per bucket.
    """
    aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = intervals.groupBy(
        *keys, period_start("first_ts", gap).alias("_period")
    ).agg(*aggs)

    window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_after_gap", F.col("first_ts") > add_duration(previous_end, gap)
    )
    with_session_id = flagged.withColumn(
        "_session", F.count_if("_after_gap").over(window)
    )
    return with_session_id.groupBy(*keys, "_session").agg(*aggs).drop("_session")
