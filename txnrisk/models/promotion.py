"""Evaluate whether the model should replace the rules, at equal alert volume because review capacity is limited."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import null_to_zero
from txnrisk.models.features import ARCHIVE_FEATURES
from txnrisk.models.retraining import ARCHIVE_CUTOFF, build_binned_archive, train_before
from txnrisk.operators.labels import filter_labelled
from txnrisk.plans.running import (
    agg_following,
    agg_preceding,
    agg_cumulative,
    with_running_aggregates,
)
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_tables


def compare_at_equal_alert_volume(labelled: DataFrame) -> DataFrame:
    """Count, per day, the frauds in the k rule alerts and in the top k payments by `fraud_probability`.

    Payments tied at the top-k boundary are counted fractionally.
    """
    is_rule_alert = is_alert("rule_score")
    rank = -F.col("fraud_probability")
    counts = labelled.groupBy(
        utc_date("received_at").alias("received_date"), rank.alias("rank")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if("is_fraud").alias("frauds"),
        F.count_if(is_rule_alert).alias("alerts"),
        F.count_if(is_rule_alert & F.col("is_fraud")).alias("caught"),
    )
    aggregates = {
        "ahead": agg_preceding(F.sum, "rows"),
        "so_far": agg_cumulative(F.sum, "alerts"),
        "later": agg_following(F.sum, "alerts"),
    }
    ranked = with_running_aggregates(
        materialize(counts), ["received_date"], ["rank"], aggregates
    )
    remaining_capacity = F.col("so_far") + null_to_zero("later") - null_to_zero("ahead")
    reviewed_fraction = F.least(
        F.greatest(remaining_capacity / F.col("rows"), F.lit(0.0)), F.lit(1.0)
    )
    return ranked.groupBy("received_date").agg(
        F.sum("rows").alias("labelled_count"),
        F.sum("frauds").alias("fraud_count"),
        F.sum("alerts").alias("alert_count"),
        F.sum("caught").alias("caught_by_rules"),
        F.sum(F.col("frauds") * reviewed_fraction).alias("caught_by_model"),
    )


def model_versus_rules(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Compare labelled fraud caught by the model and the rules from `cutoff` onward, at equal daily alert volume."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    binned = build_binned_archive(transactions)
    model = train_before(binned, verdicts, ARCHIVE_FEATURES, cutoff)
    holdout = filter_labelled(binned.filter(F.col("received_at") >= cutoff), verdicts)
    return compare_at_equal_alert_volume(
        holdout.withColumn("fraud_probability", model.probability())
    )
