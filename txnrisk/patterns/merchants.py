"""Merchant fraud metrics derived from verdicts."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import add_duration
from txnrisk.functions.values import is_present, null_to_zero
from txnrisk.operators.labels import filter_confirmed_fraud, label_changes
from txnrisk.plans.joins import as_of_join, salted_join
from txnrisk.plans.running import agg_preceding, agg_cumulative, with_running_aggregates
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_tables

EXPOSURE_PERIOD = timedelta(days=14)
# A label with more changes than this is not automatically fanned out to every merchant of its transaction.
HIGH_FANOUT_THRESHOLD = 32

_DELTA_COLUMNS = ("known_step", "fraud_step")
_ONE_MICROSECOND = timedelta(microseconds=1)


def fraud_rate_on_arrival(
    transactions: DataFrame,
    verdicts: DataFrame,
    fanout_threshold: int = HIGH_FANOUT_THRESHOLD,
) -> DataFrame:
    """For each row, compute the merchant's labelled count, fraud count and fraud rate as known before it arrived.

    Each label change is a delta in the merchant's timeline, and each arrival sums the deltas that precede it.
    """
    records = transactions.filter(is_present("merchant"))
    arrivals = records.select("merchant", F.col("received_at").alias("at"), "record_id")
    # Shift by one microsecond so a verdict is not visible to a payment that arrives at the same timestamp.
    changes = materialize(
        label_changes(verdicts)
        .withColumn("at", add_duration("decided_at", _ONE_MICROSECOND))
        .drop("decided_at")
    )
    deltas = _merchant_label_deltas(records, arrivals, changes, fanout_threshold)
    net_deltas = materialize(
        deltas.groupBy("merchant", "at").agg(
            *(F.sum(c).alias(c) for c in _DELTA_COLUMNS)
        )
    )

    # Deltas have a null record id, so they sort before arrivals with the same timestamp.
    timeline = arrivals.unionByName(net_deltas, allowMissingColumns=True)
    aggs = {
        "known": agg_preceding(F.sum, "known_step"),
        "fraud": agg_preceding(F.sum, "fraud_step"),
    }
    with_counts = with_running_aggregates(
        timeline, ["merchant"], ["at", "record_id"], aggs
    )
    return with_counts.dropna(subset=["record_id"]).select(
        "record_id",
        "merchant",
        null_to_zero("known").alias("known_count"),
        null_to_zero("fraud").alias("fraud_count"),
        F.try_divide("fraud", "known").alias("fraud_rate"),
    )


def _merchant_label_deltas(
    records: DataFrame, arrivals: DataFrame, changes: DataFrame, fanout_threshold: int
) -> DataFrame:
    """Join each label change to the merchants of its transaction.

    An id with many merchants and many label changes would produce their cross product. To avoid that, a merchant with
    fewer arrivals than the label has changes uses an as-of lookup at each arrival instead, which gives the same sums.
    """
    payments = records.select("merchant", "transaction_id").distinct()
    change_counts = changes.groupBy("transaction_id").agg(F.count("*").alias("flips"))
    high_fanout = change_counts.filter(F.col("flips") > fanout_threshold)
    if high_fanout.isEmpty():
        return salted_join(
            payments,
            changes,
            ["transaction_id"],
            spread_by="merchant",
            shaped_like=records,
        )

    flagged = salted_join(
        payments,
        high_fanout,
        ["transaction_id"],
        "left",
        spread_by="merchant",
        shaped_like=records,
    )
    arrival_counts = arrivals.groupBy("merchant").agg(F.count("*").alias("arrivals"))
    with_counts = materialize(
        salted_join(
            flagged,
            arrival_counts,
            ["merchant"],
            spread_by="transaction_id",
            shaped_like=records,
        )
    )
    low_fanout, high_volume, low_volume = map(
        with_counts.where, ("flips IS NULL", "flips <= arrivals", "flips > arrivals")
    )
    delta_dfs = [
        salted_join(low_fanout, changes, ["transaction_id"], spread_by="merchant"),
        salted_join(changes, high_volume, ["transaction_id"], spread_by="at"),
        _label_deltas_at_arrivals(low_volume, arrivals, changes),
    ]
    return reduce(
        DataFrame.union,
        (df.select("merchant", "at", *_DELTA_COLUMNS) for df in delta_dfs),
    )


def _label_deltas_at_arrivals(
    payments: DataFrame, arrivals: DataFrame, changes: DataFrame
) -> DataFrame:
    """For each of a merchant's arrivals, emit a delta that adds the payment's as-of label and one that reverses it."""
    net_deltas = changes.groupBy("transaction_id", "at").agg(
        *(F.sum(c).alias(c) for c in _DELTA_COLUMNS)
    )
    aggs = {c: agg_cumulative(F.sum, c) for c in _DELTA_COLUMNS}
    label_history = with_running_aggregates(
        net_deltas, ["transaction_id"], ["at"], aggs, shaped_like=changes
    )
    arrival_times = arrivals.groupBy("merchant", "at").agg(
        F.min("record_id").alias("record_id")
    )
    lookup_keys = salted_join(
        arrival_times, payments, ["merchant"], spread_by="at", shaped_like=arrivals
    )
    with_labels = as_of_join(
        lookup_keys,
        label_history,
        ["transaction_id"],
        "at",
        row_id="record_id",
        name="label",
    )
    signed = with_labels.withColumn("sign", F.explode(F.lit([1, -1])))
    effective_at = F.when(F.col("sign") > 0, F.col("at")).otherwise(
        add_duration("at", _ONE_MICROSECOND)
    )
    return signed.withColumns(
        {
            "at": effective_at,
            **{c: F.col("sign") * F.col("label")[c] for c in _DELTA_COLUMNS},
        }
    )


def find_compromised_merchants(
    transactions: DataFrame, verdicts: DataFrame, lookback: timedelta = EXPOSURE_PERIOD
) -> DataFrame:
    """Per merchant, return the count and share of cards used there within `lookback` before their first fraud."""
    has_card_and_ts = F.isnotnull("ts") & is_present("card_id")
    frauds = filter_confirmed_fraud(transactions, verdicts).filter(has_card_and_ts)
    first_frauds = frauds.groupBy("card_id").agg(F.min("ts").alias("fraud_ts"))
    payments = transactions.filter(has_card_and_ts & is_present("merchant"))
    joined = salted_join(
        payments,
        first_frauds,
        ["card_id"],
        "left",
        spread_by="record_id",
        shaped_like=transactions,
    )

    ts = F.col("ts")
    exposure_ts = F.when(
        (ts < F.col("fraud_ts")) & (ts >= add_duration("fraud_ts", -lookback)), ts
    )
    cards = joined.groupBy("merchant", "card_id").agg(
        F.min(exposure_ts).alias("first"), F.max(exposure_ts).alias("last")
    )
    merchants = cards.groupBy("merchant").agg(
        F.count("*").alias("card_count"),
        F.count("first").alias("exposed_cards"),
        (F.count("first") / F.count("*")).alias("exposed_share"),
        F.min("first").alias("first_exposure_ts"),
        F.max("last").alias("last_exposure_ts"),
    )
    return merchants.filter("exposed_cards > 0")


def merchant_fraud_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's point-in-time fraud rate at each payment's arrival, without leaking future labels."""
    return fraud_rate_on_arrival(
        *read_tables(spark, data_dir, "transactions", "verdicts")
    )


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where many cards were used shortly before their first fraud, suggesting a card data breach."""
    return find_compromised_merchants(
        *read_tables(spark, data_dir, "transactions", "verdicts")
    )
