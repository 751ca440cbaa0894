"""Detect suspicious charge sequences per card. Redeliveries are deduplicated so they never count as another charge."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import seconds_between, add_duration
from txnrisk.functions.scoring import STANDARD_RULES, is_alert, risk_score
from txnrisk.functions.values import is_present, null_to_zero, spend
from txnrisk.operators.deliveries import first_deliveries
from txnrisk.plans.running import agg_following, agg_preceding, with_running_aggregates
from txnrisk.plans.sessions import merge_sessions
from txnrisk.sources.tables import read_table

_PURCHASE_KEYS = ["card_id", "merchant", "currency"]


def find_card_testing(
    transactions: DataFrame,
    max_probe_amount: float = 5.0,
    charge_threshold: float = 100.0,
    min_probes: int = 3,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return charges made shortly after several probes: small charges used to check that a stolen card works."""
    is_probe = spend("amount") <= max_probe_amount
    is_charge = spend("amount") > charge_threshold
    delta = F.col("step")
    is_relevant = F.isnotnull("ts") & is_present("card_id") & (is_probe | is_charge)
    # A probe emits +1 just after it occurs and -1 just after it expires. A charge emits 0 and only reads the count.
    deltas = F.explode(F.when(is_probe, F.lit([1, -1])).otherwise(F.lit([0])))
    sort_cols = {
        "at": F.when(delta < 0, add_duration("ts", lookback)).otherwise(F.col("ts")),
        "is_probe": delta != 0,
    }

    def to_events(payments: DataFrame) -> DataFrame:
        return (
            payments.filter(is_relevant)
            .withColumn("step", deltas)
            .withColumns(sort_cols)
        )

    deliveries = first_deliveries(
        transactions, "card_id", "ts", "amount", "is_high_risk_country"
    )
    aggs = {
        "probe_count": agg_preceding(F.sum, delta),
        "first_probe_ts": agg_following(F.min, F.when(delta < 0, F.col("ts"))),
    }
    order_by = [*sort_cols, "record_id"]
    with_counts = with_running_aggregates(
        to_events(deliveries),
        ["card_id"],
        order_by,
        aggs,
        shaped_like=to_events(transactions),
    )
    return with_counts.filter(
        (delta == 0) & (F.col("probe_count") >= min_probes)
    ).select(
        "record_id",
        "card_id",
        "ts",
        "amount",
        *aggs,
        is_alert(risk_score()).alias("already_alerted"),
    )


def find_split_purchases(
    transactions: DataFrame,
    limit: float = STANDARD_RULES.large_above,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return sessions of payments at one merchant where each amount is within `limit` but the total exceeds it."""
    deliveries = first_deliveries(transactions, *_PURCHASE_KEYS, "ts", "amount")
    payments = deliveries.filter(
        F.isnotnull("ts") & is_present(*_PURCHASE_KEYS) & (spend("amount") <= limit)
    ).select(
        *_PURCHASE_KEYS,
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("piece_count"),
        (F.col("amount").cast("decimal(15, 2)") * 100)
        .cast("long")
        .alias("total_cents"),
    )
    sessions = merge_sessions(
        payments, _PURCHASE_KEYS, gap, ["piece_count", "total_cents"]
    )
    return sessions.filter(F.col("total_cents") > round(limit * 100))


def find_double_charges(
    transactions: DataFrame, lookback: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return payments with the same card, merchant, currency and amount as one made at most `lookback` earlier."""
    keys = [*_PURCHASE_KEYS, "amount"]
    order_by = ["ts", "record_id"]
    deliveries = first_deliveries(
        transactions.filter(is_present("transaction_id")), *keys, "ts"
    )
    charges = deliveries.filter(
        F.isnotnull("ts") & is_present(*_PURCHASE_KEYS) & spend("amount").isNotNull()
    )
    aggs = {"previous": agg_preceding(F.max, F.struct(*order_by))}
    with_previous = with_running_aggregates(
        charges, keys, order_by, aggs, shaped_like=transactions
    )
    return with_previous.filter(
        F.col("ts") <= add_duration("previous.ts", lookback)
    ).select(
        "record_id",
        F.col("previous.record_id").alias("previous_record_id"),
        *keys,
        seconds_between("previous.ts", "ts").alias("gap_seconds"),
    )


def find_unmatched_refunds(transactions: DataFrame) -> DataFrame:
    """Return refunds that exceed every earlier purchase with the same card, merchant and currency."""
    deliveries = first_deliveries(transactions, *_PURCHASE_KEYS, "ts", "amount")
    payments = deliveries.filter(F.isnotnull("ts") & is_present(*_PURCHASE_KEYS))
    aggs = {"largest_purchase": agg_preceding(F.max, spend("amount"))}
    with_max = with_running_aggregates(
        payments, _PURCHASE_KEYS, ["ts", "record_id"], aggs, shaped_like=transactions
    )
    refunds = with_max.select(
        "record_id", *_PURCHASE_KEYS, "ts", (-F.col("amount")).alias("refunded"), *aggs
    )
    return refunds.filter(
        ~F.isnan("refunded") & (F.col("refunded") > null_to_zero("largest_purchase"))
    )


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges above 100 that follow three or more charges of up to 5 on the card within ten minutes."""
    return find_card_testing(read_table(spark, data_dir, "transactions"))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were split into smaller payments to stay under the large-amount limit."""
    return find_split_purchases(read_table(spark, data_dir, "transactions"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were charged again within a minute under a different transaction id."""
    return find_double_charges(read_table(spark, data_dir, "transactions"))


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds with no matching purchase. Their risk score is negative, so the rules would never flag them."""
    return find_unmatched_refunds(read_table(spark, data_dir, "transactions"))
