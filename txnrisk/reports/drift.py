"""Weekly drift relative to the earliest week, measured by the population stability index (PSI).

As a rule of thumb, a PSI below 0.1 is noise and one above 0.25 calls for retuning or retraining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_week
from txnrisk.functions.scoring import is_alert, to_thousandths
from txnrisk.functions.values import null_to_zero
from txnrisk.models.features import (
    ARCHIVE_FEATURES,
    Feature,
    bin_columns,
    with_archive_bins,
)
from txnrisk.operators.scoring import with_score
from txnrisk.sources.tables import read_table

# Scores are compared in bins of width 0.1; the first and last bins are open-ended.
NUM_SCORE_BINS = 20
# Additive smoothing applied to every bin count, to avoid log(0) for empty bins.
_BIN_SMOOTHING = 0.5


def weekly_score_stability(scored_df: DataFrame) -> DataFrame:
    """Compute the alert rate and score PSI for each week."""
    clamped_score = F.least(
        F.greatest("score", F.lit(0.0)), F.lit((NUM_SCORE_BINS - 1) / 10)
    )
    score_bin = F.floor(to_thousandths(clamped_score) / 100).alias("band")
    counts = scored_df.groupBy(
        utc_week("received_at").alias("week_start"), score_bin
    ).agg(F.count("*").alias("rows"), F.count_if(is_alert()).alias("alerts"))
    return _compute_psi(
        counts,
        [],
        F.lit(NUM_SCORE_BINS),
        (F.sum("alerts") / F.sum("rows")).alias("alert_rate"),
    )


def weekly_feature_stability(
    transactions: DataFrame, features: Sequence[Feature] = ARCHIVE_FEATURES
) -> DataFrame:
    """Compute the PSI per week and feature. Payments are counted per bin combination, then unpivoted by feature."""
    binned_df = with_archive_bins(transactions)
    cell_counts = binned_df.groupBy(
        utc_week("received_at").alias("week_start"), *bin_columns(features)
    ).count()
    bin_structs = (
        F.struct(
            F.lit(f.name).alias("feature"),
            F.lit(len(f.bands)).alias("band_count"),
            F.col(f.column).alias("band"),
        )
        for f in features
    )
    unpivoted_df = cell_counts.select(
        "week_start", "count", F.inline(F.array(*bin_structs))
    )
    counts = unpivoted_df.groupBy("week_start", "feature", "band_count", "band").agg(
        F.sum("count").alias("rows")
    )
    return _compute_psi(counts, ["feature", "band_count"], F.col("band_count")).drop(
        "band_count"
    )


def _compute_psi(
    counts: DataFrame, keys: Sequence[str], num_bins: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the `rows` count per week, key and bin into `row_count`, `extra_aggs` and `psi` per week and key."""
    weekly_df = counts.groupBy("week_start", *keys).agg(
        F.sum("rows").alias("row_count"),
        *extra_aggs,
        F.map_from_entries(F.collect_list(F.struct("band", "rows"))).alias(
            "rows_by_band"
        ),
    )
    bin_rows = null_to_zero(F.col("rows_by_band")[F.col("band")])
    bin_shares = weekly_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), num_bins - 1))
    ).withColumn(
        "share",
        (bin_rows + _BIN_SMOOTHING) / (F.col("row_count") + num_bins * _BIN_SMOOTHING),
    )
    bin_window = Window.partitionBy(*keys, "band").orderBy("week_start")
    comparison_df = bin_shares.withColumn(
        "first_share", F.first("share").over(bin_window)
    )
    share = F.col("share")
    baseline_share = F.col("first_share")
    psi = F.sum((share - baseline_share) * F.ln(share / baseline_share))
    return comparison_df.groupBy(*weekly_df.drop("rows_by_band").columns).agg(
        psi.alias("psi")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly score drift relative to the first week; large drift calls for retuning."""
    return weekly_score_stability(
        with_score(read_table(spark, data_dir, "transactions"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in each model feature: amount, hour, country risk, currency, merchant and device."""
    return weekly_feature_stability(read_table(spark, data_dir, "transactions"))
