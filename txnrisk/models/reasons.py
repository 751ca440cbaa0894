"""Explain model alerts. Scorecard points are additive in log-odds, so the feature contributions are exact."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.features import ARCHIVE_FEATURES, MERCHANT, Feature, with_bins
from txnrisk.models.retraining import ARCHIVE_CUTOFF, build_binned_archive, train_before
from txnrisk.models.scorecard import FRAUD_THRESHOLD, Scorecard
from txnrisk.patterns.merchants import fraud_rate_on_arrival
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_tables

NUM_TOP_REASONS = 3

# Bin edges for a merchant's fraud rate, in percent, and the minimum number of labelled payments needed to bin it.
FRAUD_PERCENT_BIN_EDGES = (5, 10, 20, 40)
MIN_LABELLED_PAYMENTS = 5


def _fraud_rate_bin() -> Column:
    edges_exceeded = sum(
        (F.col("fraud_rate") * 100 > edge).cast("int")
        for edge in FRAUD_PERCENT_BIN_EDGES
    )
    return F.when(F.col("known_count") >= MIN_LABELLED_PAYMENTS, edges_exceeded + 1)


def _format_merchant_history() -> Column:
    return F.concat(
        "merchant",
        F.format_string(
            " (fraud in %d of %d judged payments)", "fraud_count", "known_count"
        ),
    )


# The other models bucket merchants by name, which would attribute one merchant's fraud to others in its bucket.
MERCHANT_FRAUD_RATE = Feature(
    "merchant",
    (
        "unknown",
        "hardly any fraud",
        *(f"over {edge}% fraud" for edge in FRAUD_PERCENT_BIN_EDGES),
    ),
    _fraud_rate_bin,
    _format_merchant_history,
)
EXPLAINABLE_FEATURES = tuple(
    MERCHANT_FRAUD_RATE if feature is MERCHANT else feature
    for feature in ARCHIVE_FEATURES
)


def build_explainable_archive(
    transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Materialize the archive with `EXPLAINABLE_FEATURES` bins, using merchant fraud rates as of arrival time."""
    enriched = build_binned_archive(transactions).join(
        fraud_rate_on_arrival(transactions, verdicts), "record_id", "left"
    )
    return materialize(with_bins(enriched, [MERCHANT_FRAUD_RATE]))


def top_reasons(model: Scorecard, count: int = NUM_TOP_REASONS) -> Column:
    """Return up to `count` features that most increase a row's fraud odds, with their odds factors, largest first."""
    effects = [
        F.struct(
            F.exp(model.contribution(feature)),
            F.lit(feature.name),
            feature.description(),
        )
        for feature in model.points
    ]
    effects_array = F.array(*effects).cast(
        "array<struct<odds_factor: double, feature: string, reason: string>>"
    )
    return F.slice(
        F.sort_array(
            F.filter(effects_array, lambda effect: effect.odds_factor > 1), asc=False
        ),
        1,
        count,
    )


def explain_alerts(
    binned: DataFrame, model: Scorecard, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Return one row per top reason for each payment scoring at least `threshold`, with its rank in `place`."""
    alerts = binned.withColumn("fraud_probability", model.probability()).filter(
        F.col("fraud_probability") >= threshold
    )
    payment_columns = ["record_id", "transaction_id", "rule_score", "fraud_probability"]
    exploded = alerts.select(
        *payment_columns,
        F.posexplode_outer(top_reasons(model)).alias("index", "effect"),
    )
    return exploded.select(
        *payment_columns,
        (F.col("index") + 1).alias("place"),
        "effect.feature",
        "effect.reason",
        "effect.odds_factor",
    )


def model_alert_reasons(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Return the top three reasons for each payment the model flags as likely fraud from `cutoff` onward."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    binned = build_explainable_archive(transactions, verdicts)
    model = train_before(binned, verdicts, EXPLAINABLE_FEATURES, cutoff)
    return explain_alerts(binned.filter(F.col("received_at") >= cutoff), model)
