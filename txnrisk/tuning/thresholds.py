"""Tune the alert threshold. These jobs operate on counts per score rather than individual transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.scoring import STANDARD_RULES, is_alert, to_thousandths
from txnrisk.functions.values import (
    is_finite,
    null_to_zero,
    percent_rounded_up,
    spend,
    sum_where,
)
from txnrisk.operators.deliveries import first_deliveries
from txnrisk.operators.dollars import with_usd_amount
from txnrisk.operators.labels import with_labels
from txnrisk.operators.scoring import with_score
from txnrisk.plans.ranking import exact_percentile, with_cumulative_counts
from txnrisk.plans.running import agg_following, agg_cumulative, with_running_aggregates
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_table, read_tables

TRAILING_DAYS = 7
TRAILING_PERCENTILE = 95
REVIEW_COST_USD = 5.0


def sweep_thresholds(labelled: DataFrame) -> DataFrame:
    """Compute alert counts, precision and recall using each distinct `score` as the threshold."""
    counts = labelled.groupBy("score").agg(
        F.count("*").alias("rows"),
        F.count_if("is_fraud").alias("fraud"),
        F.count_if(~F.col("is_fraud")).alias("legit"),
    )
    aggregates = {
        "alert_count": agg_cumulative(F.sum, "rows"),
        "fraud_alerts": agg_cumulative(F.sum, "fraud"),
        "legit_alerts": agg_cumulative(F.sum, "legit"),
        "missed": agg_following(F.sum, "fraud"),
    }
    counts_with_sort_key = materialize(counts).withColumn("descending", -F.col("score"))
    true_positives = F.col("fraud_alerts")
    return with_running_aggregates(
        counts_with_sort_key, [], ["descending"], aggregates
    ).select(
        to_thousandths().alias("threshold_milli"),
        "alert_count",
        "fraud_alerts",
        "legit_alerts",
        F.try_divide(true_positives, true_positives + F.col("legit_alerts")).alias(
            "alert_precision"
        ),
        F.try_divide(true_positives, true_positives + null_to_zero("missed")).alias(
            "alert_recall"
        ),
    )


def compute_threshold_costs(
    labelled: DataFrame, fx_rates: DataFrame, review_cost: float = REVIEW_COST_USD
) -> DataFrame:
    """Compute the cost of reviews and missed fraud using each distinct score as the threshold.

    Every alert incurs a review cost, labelled or not. Missed fraud can be priced only if it has both a label and a
    USD amount, so transactions below the threshold that lack either are counted separately.
    """
    deduplicated = first_deliveries(
        labelled, "ts", "amount", "currency", "is_high_risk_country", "is_fraud"
    )
    by_score = with_score(with_usd_amount(deduplicated, fx_rates)).groupBy("score")
    is_fraud = F.col("is_fraud")
    counts = by_score.agg(
        F.count("*").alias("rows"),
        F.count_if(is_fraud.isNull()).alias("unlabelled"),
        F.count_if(is_fraud & ~F.coalesce(is_finite("amount_usd"), F.lit(False))).alias(
            "unpriced"
        ),
        sum_where(is_fraud, spend("amount_usd")).alias("lost"),
    )
    aggregates = {
        "alert_count": agg_cumulative(F.sum, "rows"),
        "unlabelled_alerts": agg_cumulative(F.sum, "unlabelled"),
        **{
            f"{name}_below": agg_following(F.sum, name)
            for name in ("lost", "unpriced", "unlabelled")
        },
    }
    counts_with_sort_key = materialize(counts).withColumn("descending", -F.col("score"))
    review_usd = F.col("alert_count") * review_cost
    missed_fraud_usd = null_to_zero("lost_below")
    return with_running_aggregates(
        counts_with_sort_key, [], ["descending"], aggregates
    ).select(
        to_thousandths().alias("threshold_milli"),
        "alert_count",
        review_usd.alias("review_usd"),
        missed_fraud_usd.alias("missed_fraud_usd"),
        (review_usd + missed_fraud_usd).alias("total_usd"),
        "unlabelled_alerts",
        null_to_zero("unlabelled_below").alias("unlabelled_passed"),
        null_to_zero("unpriced_below").alias("unpriced_missed_frauds"),
    )


def compute_trailing_thresholds(
    scored: DataFrame,
    lookback_days: int = TRAILING_DAYS,
    percentile: int = TRAILING_PERCENTILE,
) -> DataFrame:
    """Compute daily thresholds and alert counts per currency from an exact percentile of the preceding days' scores.

    Falls back to the standard threshold when there is no history.
    """
    keys = ["currency", "received_date"]
    counts = scored.groupBy(
        "currency", utc_date("received_at").alias("day"), "score"
    ).count()
    # Each day's counts apply to that day (age 0) and to the lookback window of each following day (age > 0).
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    )
    age = F.col("age")
    histogram = exploded.groupBy(
        "currency", F.date_add("day", age).alias("received_date"), "score"
    ).agg(
        sum_where(age == 0, "count").alias("own"),
        F.sum(F.when(age > 0, F.col("count"))).alias("history"),
    )
    cumulative = with_cumulative_counts(histogram, keys, "score", "history")
    reaches_percentile = F.col("rows_through") >= percent_rounded_up(
        "rows_in_all", percentile
    )
    alert_condition = F.when(F.col("rows_in_all") > 0, reaches_percentile).otherwise(
        is_alert()
    )
    daily_metrics = cumulative.groupBy(*keys).agg(
        F.max("rows_in_all").alias("history_count"),
        F.coalesce(
            exact_percentile("score", percentile), F.lit(STANDARD_RULES.alert_threshold)
        ).alias("threshold"),
        F.sum("own").alias("row_count"),
        sum_where(alert_condition, "own").alias("trailing_alerts"),
        sum_where(is_alert(), "own").alias("standard_alerts"),
    )
    return daily_metrics.filter("row_count > 0")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume, precision and recall for every possible alert threshold."""
    return sweep_thresholds(
        with_score(
            with_labels(*read_tables(spark, data_dir, "transactions", "verdicts"))
        )
    )


def threshold_costs(
    spark: SparkSession, data_dir: str, review_cost: float = REVIEW_COST_USD
) -> DataFrame:
    """Report the USD cost of every alert threshold so that the lowest-cost one can be selected."""
    transactions, verdicts, fx_rates = read_tables(
        spark, data_dir, "transactions", "verdicts", "fx_rates"
    )
    return compute_threshold_costs(
        with_labels(transactions, verdicts), fx_rates, review_cost
    )


def trailing_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily threshold from the trailing week, so that roughly the top 5% of scores alert."""
    return compute_trailing_thresholds(
        with_score(read_table(spark, data_dir, "transactions"))
    )
