"""Label quality metrics: labelling delay and verdict overturn rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import seconds_between
from txnrisk.functions.values import null_to_zero
from txnrisk.operators.deliveries import latest_per_key
from txnrisk.operators.labels import (
    VERDICT_ORDER,
    current_labels,
    filter_decided_verdicts,
)
from txnrisk.plans.joins import salted_join
from txnrisk.plans.running import agg_following, agg_cumulative, with_running_aggregates
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_table, read_tables


def labels_by_age(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count payments by whole days from first arrival to current label, with cumulative label and fraud shares."""
    payments = transactions.groupBy("transaction_id").agg(
        F.min("received_at").alias("arrived_at")
    )
    age_days = F.greatest(
        F.floor(seconds_between("arrived_at", "labelled_at") / 86_400), F.lit(0)
    )
    by_age = payments.join(current_labels(verdicts), "transaction_id").groupBy(
        age_days.alias("age_days")
    )
    counts = by_age.agg(
        F.count("*").alias("labelled_count"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
    aggregates = {
        "labelled_by_now": agg_cumulative(F.sum, "labelled_count"),
        "labelled_later": agg_following(F.sum, "labelled_count"),
        "fraud_by_now": agg_cumulative(F.sum, "fraud_count"),
        "fraud_later": agg_following(F.sum, "fraud_count"),
    }
    shares = (
        F.try_divide(
            f"{kind}_by_now", F.col(f"{kind}_by_now") + null_to_zero(f"{kind}_later")
        ).alias(f"{kind}_share")
        for kind in ("labelled", "fraud")
    )
    return with_running_aggregates(
        materialize(counts), [], ["age_days"], aggregates
    ).select(*counts.columns, *shares)


def overturned_by_origin(verdicts: DataFrame) -> DataFrame:
    """Count verdicts per origin: in total, followed by a later decision, and contradicted by the current label."""
    latest_df = latest_per_key(
        filter_decided_verdicts(verdicts).drop("origin"),
        ["transaction_id"],
        VERDICT_ORDER,
    )
    final_verdicts = latest_df.select(
        "transaction_id", F.struct("verdict_id", "is_fraud").alias("final")
    )
    joined_df = salted_join(
        verdicts.distinct(),
        final_verdicts,
        ["transaction_id"],
        "left",
        spread_by="verdict_id",
        shaped_like=verdicts,
    )
    counts = joined_df.groupBy("origin").agg(
        F.count("*").alias("verdict_count"),
        F.count_if(F.isnull("is_fraud")).alias("undecided_count"),
        F.count_if(
            F.expr("is_fraud IS NOT NULL AND verdict_id != final.verdict_id")
        ).alias("rechecked_count"),
        F.count_if(F.expr("NOT is_fraud AND final.is_fraud")).alias("missed_frauds"),
        F.count_if(F.expr("is_fraud AND NOT final.is_fraud")).alias("false_alarms"),
    )
    overturned_count = F.col("missed_frauds") + F.col("false_alarms")
    return counts.withColumn(
        "overturn_rate", F.try_divide(overturned_count, "rechecked_count")
    )


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of labels and fraud known N days after a payment, to show how long training should wait."""
    return labels_by_age(*read_tables(spark, data_dir, "transactions", "verdicts"))


def verdict_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label noise: how often reviews, audits and chargebacks are later overturned."""
    return overturned_by_origin(read_table(spark, data_dir, "verdicts"))
