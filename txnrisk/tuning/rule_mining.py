"""Mine non-alerting transactions for simple rules that identify fraud."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_hour_of_day
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import empty_to_null
from txnrisk.operators.labels import with_labels
from txnrisk.operators.scoring import with_score
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_tables

AMOUNT_BUCKET_BOUNDS = (0, 10, 100, 500)
HOURS_PER_BUCKET = 6
MIN_FRAUDS = 5
MIN_PRECISION = 0.5

FEATURES = (
    "merchant",
    "currency",
    "device_id",
    "is_high_risk_country",
    "amount_from",
    "hour_from",
)
_COUNT_COLUMNS = ("extra_alerts", "labelled_count", "fraud_count")


def mine_minimal_rules(
    labelled: DataFrame,
    min_frauds: int = MIN_FRAUDS,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Return the rules that meet both thresholds while no proper subset of their conditions does.

    A rule has equality conditions on a subset of `FEATURES` and is null in the rest. A transaction matches up to
    63 rules. To limit the cost, merchants and devices below `min_frauds` are set to null first, which leaves far
    fewer distinct feature combinations than transactions.
    """
    pruned = features = materialize(
        labelled.withColumns(_feature_columns()).select(
            "record_id", *FEATURES, "is_fraud"
        )
    )
    for feature in ("merchant", "device_id"):
        frequent_values = (
            features.filter("is_fraud")
            .groupBy(feature)
            .count()
            .filter(F.col("count") >= min_frauds)
        )
        joined = salted_join(
            pruned,
            materialize(frequent_values),
            [feature],
            "left",
            spread_by="record_id",
            shaped_like=features,
        )
        pruned = joined.withColumn(
            feature, F.when(F.isnotnull("count"), F.col(feature))
        ).drop("count")
    counts = (
        pruned.groupBy(*FEATURES)
        .agg(F.count("*"), F.count("is_fraud"), F.count_if("is_fraud"))
        .toDF(*FEATURES, *_COUNT_COLUMNS)
    )

    totals = (
        _explode_candidate_rules(counts)
        .groupBy("rule")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    metrics = totals.select(
        "rule.*",
        *_COUNT_COLUMNS,
        F.try_divide("fraud_count", "labelled_count").alias("rule_precision")
    )
    qualifying = materialize(
        metrics.filter(
            (F.col("fraud_count") >= min_frauds)
            & (F.col("rule_precision") >= min_precision)
        )
    )
    keyed_rules = qualifying.withColumn("whole", F.struct(*FEATURES))
    subrules = _explode_candidate_rules(keyed_rules).filter("rule != whole")
    redundant = subrules.join(
        keyed_rules.select(F.col("whole").alias("rule")), "rule", "left_semi"
    ).select("whole")
    return keyed_rules.join(redundant, "whole", "left_anti").select(*qualifying.columns)


def _feature_columns() -> dict[str, Column]:
    hour = utc_hour_of_day("ts")
    return {
        **{name: empty_to_null(name) for name in ("merchant", "currency", "device_id")},
        "amount_from": F.greatest(
            *(F.when(F.col("amount") >= bound, bound) for bound in AMOUNT_BUCKET_BOUNDS)
        ),
        "hour_from": hour - hour % HOURS_PER_BUCKET,
    }


def _explode_candidate_rules(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty subset of its non-null features, stored in the `rule` struct."""
    null_mask = sum(
        F.when(F.isnull(name), 2**bit).otherwise(0) for bit, name in enumerate(FEATURES)
    )
    subsets = df.withColumn(
        "choice", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(FEATURES) - 1)))
    )
    rule_fields = (
        F.when(F.getbit("choice", F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(FEATURES)
    )
    return subsets.filter(F.col("choice").bitwiseAND(null_mask) == 0).withColumn(
        "rule", F.struct(*rule_fields)
    )


def mine_candidate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose minimal new rules that identify fraud among non-alerting transactions."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    return mine_minimal_rules(
        with_labels(with_score(transactions).filter(~is_alert()), verdicts)
    )
