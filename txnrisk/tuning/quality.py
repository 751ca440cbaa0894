"""Measure how well scores separate fraudulent from legitimate transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_week
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import null_to_zero, spend, sum_where
from txnrisk.operators.labels import filter_labelled, with_labels
from txnrisk.operators.scoring import with_rule_components, with_score
from txnrisk.plans.running import agg_preceding, with_running_aggregates
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_tables


def compute_score_quality(
    labelled: DataFrame, keys: Sequence[str], alert_condition: Column
) -> DataFrame:
    """Compute the exact ROC AUC of `score` and the precision and recall of `alert_condition` for each group.

    AUC uses cumulative counts to avoid a pairwise join: each fraudulent transaction counts 1 for every legitimate
    one with a lower score and 0.5 for every tie. `alert_condition` may reference only `keys` and `score`.
    """
    counts = labelled.groupBy(*keys, "score").agg(
        F.count_if("is_fraud").alias("fraud"),
        F.count_if(~F.col("is_fraud")).alias("legit"),
    )
    cumulative = with_running_aggregates(
        materialize(counts),
        keys,
        ["score"],
        {"legit_below": agg_preceding(F.sum, "legit")},
    )
    fraud, legit = F.col("fraud"), F.col("legit")
    mann_whitney_u = F.sum(fraud * (null_to_zero("legit_below") + legit / 2))
    true_positives = sum_where(alert_condition, fraud)
    return cumulative.groupBy(*keys).agg(
        F.sum(fraud).alias("fraud_count"),
        F.sum(legit).alias("legit_count"),
        F.try_divide(mann_whitney_u, F.sum(fraud).cast("double") * F.sum(legit)).alias(
            "auc"
        ),
        F.try_divide(true_positives, sum_where(alert_condition, fraud + legit)).alias(
            "alert_precision"
        ),
        F.try_divide(true_positives, F.sum(fraud)).alias("alert_recall"),
    )


def break_down_rule_hits(labelled: DataFrame) -> DataFrame:
    """Aggregate transaction, label and fraud metrics by currency and combination of triggered rules."""
    scored = with_score(with_rule_components(labelled))
    return scored.groupBy(
        "currency", "high_risk_flag", "large_amount_flag", is_alert().alias("is_alert")
    ).agg(
        F.count("*").alias("row_count"),
        F.count("is_fraud").alias("labelled_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.try_divide(F.count_if("is_fraud"), F.count("is_fraud")).alias("fraud_rate"),
        sum_where(F.col("is_fraud"), spend("amount")).alias("fraud_amount"),
    )


def weekly_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly AUC, precision and recall for the rule-based score."""
    labelled = with_score(
        filter_labelled(*read_tables(spark, data_dir, "transactions", "verdicts"))
    )
    return compute_score_quality(
        labelled.withColumn("week_start", utc_week("received_at")),
        ["week_start"],
        is_alert(),
    )


def rule_hit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule hits, their precision and undetected fraud for each currency."""
    return break_down_rule_hits(
        with_labels(*read_tables(spark, data_dir, "transactions", "verdicts"))
    )
