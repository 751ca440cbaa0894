"""Approximate reports using Spark's mergeable sketches. Sketch size is bounded regardless of group size."""

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.scoring import large_amount_flag
from txnrisk.functions.values import empty_to_null, is_present, spend
from txnrisk.operators.alerts import filter_alerts
from txnrisk.operators.scoring import with_score
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.sources.tables import read_table

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 16 KB.
_DISTINCT_SKETCH_BITS = 14
# Quantile rank error is at most n / 2000.
_QUANTILE_ACCURACY = 2000
# Top-k count error is at most about n / 1000.
_MAX_TRACKED_ITEMS = 3000
# For a hot key, every task emits a sketch and a single task merges them. Tables with more input splits than this
# are coalesced, which keeps that merge below a few gigabytes.
_MAX_SKETCHING_TASKS = 10_000

IDENTIFIER_COLUMNS = ("user_id", "card_id", "device_id", "ip", "merchant")
# Allowing for sketch error, this threshold reports every value in at least 1% of alerts and none below 0.5%.
HEAVY_HITTER_SHARE = 0.0075


def build_daily_reach_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of distinct cards and devices per merchant and day."""
    merchant_txns = transactions.filter(is_present("merchant")).coalesce(
        _MAX_SKETCHING_TASKS
    )
    return merchant_txns.groupBy(
        "merchant", utc_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(empty_to_null("card_id"), _DISTINCT_SKETCH_BITS).alias(
            "cards"
        ),
        F.hll_sketch_agg(empty_to_null("device_id"), _DISTINCT_SKETCH_BITS).alias(
            "devices"
        ),
    )


def estimate_reach_per_period(
    daily_sketches: DataFrame, period: str = "week"
) -> DataFrame:
    """Merge daily sketches by week, month, quarter or year; a card seen on several days counts once."""
    return daily_sketches.groupBy(
        "merchant", F.trunc("received_date", period).alias(f"{period}_start")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of purchase amounts per merchant and currency."""
    percentiles = [50, 95, 99]
    purchases = transactions.filter(spend("amount").isNotNull()).coalesce(
        _MAX_SKETCHING_TASKS
    )
    quantiles_df = purchases.groupBy("merchant", "currency").agg(
        F.count("*").alias("amount_count"),
        F.sum(large_amount_flag()).alias("large_count"),
        F.percentile_approx(
            "amount", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    percentile_cols = {
        f"p{pct}": F.col("quantiles")[i] for i, pct in enumerate(percentiles)
    }
    return quantiles_df.withColumns(percentile_cols).drop("quantiles")


def find_heavy_hitters(
    alerts: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find identifiers in roughly `min_share` or more of the alerts, in a single pass that shuffles only sketches."""
    top_k = F.lit(int(1 / min_share) + 1)
    max_tracked = F.lit(_MAX_TRACKED_ITEMS)
    call = F.call_function
    # Merge the per-task sketches in two stages, so that no task merges more than about a hundred.
    groups = alerts.coalesce(_MAX_SKETCHING_TASKS).groupBy(
        F.spark_partition_id() % isqrt(_MAX_SKETCHING_TASKS)
    )
    sketches = (
        call("approx_top_k_accumulate", empty_to_null(c), max_tracked).alias(c)
        for c in IDENTIFIER_COLUMNS
    )
    partial_sketches = groups.agg(F.count("*").alias("alerts"), *sketches).groupBy(
        F.lit(True).alias("all")
    )
    top_k_cols = (
        call(
            "approx_top_k_estimate",
            call("approx_top_k_combine", F.col(c), max_tracked),
            top_k,
        ).alias(c)
        for c in IDENTIFIER_COLUMNS
    )
    top_k_df = partial_sketches.agg(
        F.sum("alerts").alias("total_alerts"), *top_k_cols
    ).drop("all")
    unpivoted_df = top_k_df.unpivot("total_alerts", None, "kind", "top")
    candidates = unpivoted_df.select(
        "kind", F.inline("top").alias("identifier", "approx_alerts"), "total_alerts"
    )
    return candidates.filter(
        is_present("identifier")
        & (F.col("approx_alerts") >= F.col("total_alerts") * min_share)
    )


def approx_merchant_reach(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily sketches per merchant, then estimate weekly distinct cards and devices from the sketches alone."""
    daily_sketches = build_daily_reach_sketches(
        read_table(spark, data_dir, "transactions")
    )
    path = path or new_scratch_path(spark, "merchant-reach")
    daily_sketches.write.parquet(path)
    return estimate_reach_per_period(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant and currency, as a basis for replacing the single global threshold."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "transactions"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, cards, devices, IPs and merchants that each account for about 1% or more of all alerts."""
    return find_heavy_hitters(
        filter_alerts(with_score(read_table(spark, data_dir, "transactions")))
    )
