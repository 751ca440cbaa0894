"""Exact reports that break down alerts by currency, day, merchant and user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import (
    empty_to_null,
    is_present,
    null_to_zero,
    spend,
    sum_where,
)
from txnrisk.operators.alerts import filter_alerts
from txnrisk.operators.scoring import with_score
from txnrisk.sources.tables import read_table

TOP_USERS = 10
BASELINE_DAYS = 14
# A spike requires both a minimum alert count and a minimum z-score against the baseline rate.
SPIKE_MIN_ALERTS = 5
SPIKE_Z_THRESHOLD = 3.0


def roll_up_risk(scored_df: DataFrame) -> DataFrame:
    """Aggregate volume, alerts and spend by currency, day and merchant, with subtotals per day and per currency."""
    merchant_totals = scored_df.groupBy(
        "currency", utc_date("ts").alias("event_date"), "merchant"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_alert()).alias("alert_count"),
        null_to_zero(F.sum(spend("amount"))).alias("spend"),
        sum_where(is_alert(), spend("amount")).alias("alerted_spend"),
        F.max("score").alias("max_score"),
    )
    # Grouping sets replicate their input once per level, so apply them to merchant totals rather than raw payments.
    keys = ["currency", "event_date", "merchant"]
    sum_cols = ["row_count", "alert_count", "spend", "alerted_spend"]
    level = F.when(F.grouping("event_date") == 1, "currency").when(
        F.grouping("merchant") == 1, "day"
    )
    rollup_df = merchant_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("merchant").alias("level"),
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("max_score").alias("max_score"),
    )
    return rollup_df.select("level", *keys, *sum_cols, "max_score")


def rank_users_by_alerts(scored_df: DataFrame, top_n: int = TOP_USERS) -> DataFrame:
    """Return each day's `top_n` users by alert count. Each task keeps its local top N before the shuffle by day."""
    alerts = filter_alerts(scored_df).filter(F.isnotnull("ts") & is_present("user_id"))
    user_stats = alerts.groupBy(utc_date("ts").alias("event_date"), "user_id").agg(
        F.count("*").alias("alert_count"),
        F.max("score").alias("max_score"),
        F.count_distinct(empty_to_null("card_id")).alias("card_count"),
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("alert_count"), F.desc("max_score"), "user_id"
    )
    ranked_df = user_stats.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked_df.select(
        "event_date", "place", "user_id", "alert_count", "max_score", "card_count"
    )


def compare_with_baseline_alert_rate(
    scored_df: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute a z-score for each merchant-day with alerts, against the merchant's rate over the preceding `days`.

    The window processes one row per day regardless of merchant volume. Days with no baseline are excluded.
    """
    daily = scored_df.filter(is_present("merchant")).groupBy(
        "merchant", utc_date("received_at").alias("received_date")
    )
    counts = daily.agg(
        F.count("*").alias("row_count"), F.count_if(is_alert()).alias("alert_count")
    )
    baseline_window = (
        Window.partitionBy("merchant")
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-days, -1)
    )
    # Laplace smoothing keeps the rate away from 0 and 1 when the history is short.
    baseline_rate = (F.sum("alert_count").over(baseline_window) + 1) / (
        F.sum("row_count").over(baseline_window) + 2
    )
    expected = F.col("row_count") * F.col("usual_rate")
    return (
        counts.withColumn("usual_rate", baseline_rate)
        .filter("alert_count > 0 AND usual_rate IS NOT NULL")
        .withColumn(
            "deviations",
            (F.col("alert_count") - expected)
            / F.sqrt(expected * (1 - F.col("usual_rate"))),
        )
        .withColumn(
            "is_spike",
            (F.col("deviations") >= SPIKE_Z_THRESHOLD)
            & (F.col("alert_count") >= SPIKE_MIN_ALERTS),
        )
    )


def daily_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments, alerts and alerted spend by currency, day and merchant, with subtotals."""
    return roll_up_risk(with_score(read_table(spark, data_dir, "transactions")))


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten users by alert count, as a starting point for investigations."""
    return rank_users_by_alerts(with_score(read_table(spark, data_dir, "transactions")))


def merchant_alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a merchant's alert count is far above its baseline, which may indicate an attack."""
    return compare_with_baseline_alert_rate(
        with_score(read_table(spark, data_dir, "transactions"))
    )
