"""Derive labels from verdicts. A payment's label is its latest verdict with a non-null `is_fraud`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_week
from txnrisk.functions.values import null_to_zero
from txnrisk.operators.deliveries import latest_per_key
from txnrisk.plans.joins import salted_join
from txnrisk.plans.running import agg_preceding, with_running_aggregates

VERDICT_ORDER = ("decided_at", "verdict_id")


def filter_decided_verdicts(
    verdicts: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Return the verdicts with a non-null `is_fraud`, optionally limited to those decided before `cutoff`."""
    eligible = (
        verdicts if cutoff is None else verdicts.filter(F.col("decided_at") < cutoff)
    )
    return eligible.filter(F.col("is_fraud").isNotNull())


def current_labels(verdicts: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Return the latest `is_fraud` and `labelled_at` for each labelled `transaction_id`."""
    decided = filter_decided_verdicts(verdicts, cutoff).select(
        "transaction_id", *VERDICT_ORDER, "is_fraud"
    )
    latest = latest_per_key(decided, ["transaction_id"], VERDICT_ORDER)
    return latest.select(
        "transaction_id", "is_fraud", F.col("decided_at").alias("labelled_at")
    )


def label_changes(verdicts: DataFrame) -> DataFrame:
    """Return a delta for each verdict that first sets or reverses a transaction's label.

    At any `decided_at`, the cumulative sum of `known_step` is 1 once the transaction has a label, and that of
    `fraud_step` is 1 while the label is fraud.
    """
    distinct = (
        filter_decided_verdicts(verdicts)
        .select("transaction_id", *VERDICT_ORDER, "is_fraud")
        .distinct()
    )
    aggregates = {
        "previous": agg_preceding(F.max, F.struct(*VERDICT_ORDER, "is_fraud"))
    }
    return _steps(
        with_running_aggregates(
            distinct,
            ["transaction_id"],
            VERDICT_ORDER,
            aggregates,
            shaped_like=verdicts,
        )
    )


def weekly_label_changes(verdicts: DataFrame) -> DataFrame:
    """Like `label_changes`, but for end-of-week labels: at most one delta per transaction and week."""
    with_week = filter_decided_verdicts(verdicts).select(
        "transaction_id",
        utc_week("decided_at").alias("week"),
        *VERDICT_ORDER,
        "is_fraud"
    )
    weekly_labels = latest_per_key(with_week, ["transaction_id", "week"], VERDICT_ORDER)
    window = Window.partitionBy("transaction_id").orderBy("week")
    return _steps(
        weekly_labels.withColumn("previous", F.lag(F.struct("is_fraud")).over(window))
    )


def _steps(verdicts_with_previous: DataFrame) -> DataFrame:
    deltas = verdicts_with_previous.select(
        "transaction_id", "decided_at", *label_deltas("previous")
    )
    return deltas.filter("known_step != 0 OR fraud_step != 0")


def label_deltas(previous_col: str) -> list[Column]:
    """Return `known_step` and `fraud_step`, the deltas from the nullable label struct `previous_col` to `is_fraud`."""
    was_fraud = null_to_zero(F.col(previous_col)["is_fraud"].cast("int"))
    return [
        F.isnull(previous_col).cast("int").alias("known_step"),
        (F.col("is_fraud").cast("int") - was_fraud).alias("fraud_step"),
    ]


def with_labels(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add `is_fraud` and `labelled_at` to every archived transaction. Both are null for unlabelled rows."""
    return salted_join(
        transactions,
        current_labels(verdicts),
        ["transaction_id"],
        "left",
        spread_by="record_id",
    )


def filter_labelled(
    transactions: DataFrame, verdicts: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Return the archived transactions that have a label, with `is_fraud` and `labelled_at`."""
    return salted_join(
        transactions,
        current_labels(verdicts, cutoff),
        ["transaction_id"],
        spread_by="record_id",
    )


def filter_confirmed_fraud(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the archived transactions labelled as fraud, with `labelled_at`."""
    fraud_labels = current_labels(verdicts).filter("is_fraud").drop("is_fraud")
    return salted_join(
        transactions, fraud_labels, ["transaction_id"], spread_by="record_id"
    )
