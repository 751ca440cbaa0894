"""Rescore transactions using historical rule sets, candidate rule sets or USD amounts."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import (
    RULE_CONSTANTS,
    Rules,
    high_risk_flag,
    is_alert,
    risk_score,
)
from txnrisk.functions.values import sum_where
from txnrisk.operators.deliveries import latest_per_key
from txnrisk.operators.dollars import with_usd_amount
from txnrisk.operators.labels import with_labels
from txnrisk.operators.scoring import with_score
from txnrisk.plans.joins import as_of_join
from txnrisk.plans.small_tables import SmallTable
from txnrisk.sources.tables import read_tables

# Maximum number of rule sets evaluated in one pass; any more require additional passes.
RULE_SETS_PER_PASS = 1000


def filter_usable_rule_sets(rule_sets: DataFrame) -> DataFrame:
    """Filter out draft rule sets, which have no positive `amount_scale` to divide by."""
    return rule_sets.filter(F.col("amount_scale") > 0)


def score_as_of_event(transactions: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Score each transaction with the rule set in effect at its event time, or the standard rules if none was."""
    versions = filter_usable_rule_sets(rule_sets).select(
        F.col("valid_from").alias("at"), "rule_set_id", *RULE_CONSTANTS
    )
    rule_history = latest_per_key(versions, ["at"], ["rule_set_id"])
    events = transactions.select(
        "record_id",
        "amount",
        "is_high_risk_country",
        F.nvl("ts", "received_at").alias("at"),
    )
    matched = as_of_join(
        events, rule_history, [], "at", row_id="record_id", name="rule_set"
    )
    rules = Rules.from_struct(F.col("rule_set"))
    return with_score(matched, rules).select(
        "record_id",
        "rule_set.rule_set_id",
        "score",
        is_alert(rules=rules).alias("is_alert"),
    )


def compare_rule_sets(
    labelled: DataFrame,
    rule_sets: DataFrame,
    rule_sets_per_pass: int = RULE_SETS_PER_PASS,
) -> DataFrame:
    """Count each rule set's alerts, detected fraud, and alerts gained or lost relative to the standard rules.

    Scores depend only on amount and country risk, so rows are pre-aggregated and each distinct input is scored once.
    """
    input_counts = labelled.groupBy(
        "amount", (high_risk_flag() == 1).alias("is_high_risk_country"), "is_fraud"
    ).count()
    input_counts = input_counts.withColumn("standard", is_alert(risk_score()))
    candidates = filter_usable_rule_sets(rule_sets)
    pages = _paginate_rule_sets(
        candidates.select("rule_set_id", *RULE_CONSTANTS), rule_sets_per_pass
    )
    exploded = reduce(
        DataFrame.union,
        (
            input_counts.withColumn("rule_set", F.explode(page.array()))
            for page in pages
        ),
    )

    rules = Rules.from_struct(F.col("rule_set"))
    evaluated = exploded.withColumn("alerts", is_alert(risk_score(rules=rules), rules))
    candidate_alert = F.col("alerts")
    standard_alert = F.col("standard")
    is_fraud = F.col("is_fraud")
    outcomes = {
        "alert_count": candidate_alert,
        "gained": candidate_alert & ~standard_alert,
        "lost": ~candidate_alert & standard_alert,
        "fraud_alerts": candidate_alert & is_fraud,
        "legit_alerts": candidate_alert & ~is_fraud,
        "missed_frauds": ~candidate_alert & is_fraud,
    }
    outcome_counts = evaluated.groupBy("rule_set.rule_set_id").agg(
        *(
            sum_where(condition, "count").alias(name)
            for name, condition in outcomes.items()
        )
    )
    return (
        candidates.select("rule_set_id", "rule_name")
        .join(outcome_counts, "rule_set_id", "left")
        .fillna(0)
    )


def _paginate_rule_sets(rule_sets: DataFrame, page_size: int) -> Iterator[SmallTable]:
    remaining = rule_sets
    while True:
        page = SmallTable.first_rows(remaining.orderBy("rule_set_id"), page_size)
        yield page
        if page.size < page_size:
            return
        remaining = rule_sets.filter(
            F.col("rule_set_id") > max(page.values("rule_set_id"))
        )


def rescore_in_dollars(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Score each transaction on both its original amount and its USD amount."""
    projected = transactions.select(
        "record_id", "ts", "amount", "currency", "is_high_risk_country"
    )
    return (
        with_score(with_usd_amount(projected, fx_rates))
        .withColumn(
            "usd_score", F.when(F.isnotnull("usd_rate"), risk_score("amount_usd"))
        )
        .withColumn("alert_changed", is_alert("score") != is_alert("usd_score"))
        .select(
            "record_id", "usd_rate", "amount_usd", "score", "usd_score", "alert_changed"
        )
    )


def score_with_rules_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archived transaction with the rule set version in effect at its event time."""
    return score_as_of_event(*read_tables(spark, data_dir, "transactions", "rule_sets"))


def backtest_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every rule set against the archive to compare alert volume and detected fraud."""
    transactions, verdicts, rule_sets = read_tables(
        spark, data_dir, "transactions", "verdicts", "rule_sets"
    )
    return compare_rule_sets(with_labels(transactions, verdicts), rule_sets)


def score_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore transactions in USD to identify alerts raised only because the rules ignore currency."""
    return rescore_in_dollars(*read_tables(spark, data_dir, "transactions", "fx_rates"))
