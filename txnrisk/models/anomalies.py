"""Unsupervised payment anomaly detection using a histogram-based outlier score (Goldstein and Dengel, 2012)."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.features import (
    AMOUNT,
    COUNTRY,
    DEVICE,
    HOUR,
    bin_columns,
    sum_counts_by_bin,
    lookup_bin_value,
    with_archive_bins,
)
from txnrisk.plans.ranking import take_lowest_percent
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_table

# Merchant and currency are excluded: a small merchant is rare, but not suspicious.
ANOMALY_FEATURES = (AMOUNT, HOUR, COUNTRY, DEVICE)
FLAGGED_PERCENT = 1


def score_anomalies(
    transactions: DataFrame, percent: int = FLAGGED_PERCENT
) -> DataFrame:
    """Score each row by the rarity of its bins and flag exactly the top `percent`, breaking ties by lowest id."""
    binned = materialize(
        with_archive_bins(transactions).select(
            "record_id", *bin_columns(ANOMALY_FEATURES)
        )
    )
    (bin_counts,) = sum_counts_by_bin(
        binned.withColumn("rows", F.lit(1)), ANOMALY_FEATURES, "rows"
    )
    feature_scores = (
        lookup_bin_value(
            feature, [math.log((sum(counts) + 1) / (count + 1)) for count in counts]
        )
        for feature, counts in bin_counts.items()
    )
    scored = binned.withColumn("anomaly_score", sum(feature_scores)).withColumn(
        "usualness", -F.col("anomaly_score")
    )
    sort_keys = ["usualness", "record_id"]
    cutoff = (
        take_lowest_percent(scored, [], sort_keys, percent)
        .agg(F.max(F.struct(*sort_keys)))
        .scalar()
    )
    return scored.select(
        "record_id",
        "anomaly_score",
        (F.struct(*sort_keys) <= cutoff).alias("is_anomaly"),
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment and flag the top 1%."""
    return score_anomalies(read_table(spark, data_dir, "transactions"))
