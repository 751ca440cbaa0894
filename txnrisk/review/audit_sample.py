"""Sample unalerted payments for audit. Labelling only alerts would never reveal the rules' false negatives."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import now, utc_date, utc_week
from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import is_present
from txnrisk.operators.deliveries import first_deliveries
from txnrisk.operators.labels import current_labels
from txnrisk.operators.queue_records import entries_to_records
from txnrisk.operators.scoring import with_score
from txnrisk.plans.ranking import take_lowest_percent
from txnrisk.plans.scratch import materialize, new_scratch_path
from txnrisk.sources.queue_files import append_to_queue
from txnrisk.sources.tables import SNAPSHOT_TIME, read_tables

# Scores at or above this value fall in the `near` band, which is sampled at a higher rate than the `low` band.
NEAR_ALERT_MIN_SCORE = 0.5
NEAR_ALERT_SAMPLE_PERCENT = 10
LOW_SCORE_SAMPLE_PERCENT = 1
# z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def _band() -> Column:
    return F.when(F.col("score") >= NEAR_ALERT_MIN_SCORE, "near").otherwise("low")


def draw_audit_sample(
    transactions: DataFrame, verdicts: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample an exact percentage of the payments with no alert or verdict, stratified by day and score band.

    Rows with the lowest hash of seed and record id are selected, so the sample is independent of input order.
    """
    detail_cols = [
        "user_id",
        "card_id",
        "amount",
        "currency",
        "merchant",
        "is_high_risk_country",
    ]
    payments = with_score(
        first_deliveries(
            transactions.filter(is_present("transaction_id")), *detail_cols
        )
    )
    verdict_counts = verdicts.groupBy("transaction_id").agg(
        F.count("*").alias("verdicts")
    )
    candidates = payments.join(verdict_counts, "transaction_id", "left").filter(
        F.isnull("verdicts") & ~is_alert()
    )
    sample_hash = F.xxhash64(F.lit(seed), "record_id")
    stratified_df = materialize(candidates.drop("verdicts")).withColumns(
        {
            "received_date": utc_date("received_at"),
            "band": _band(),
            "lot": sample_hash,
            "lot_top_byte": F.shiftright(sample_hash, 56),
        }
    )
    percent = F.when(F.col("band") == "near", NEAR_ALERT_SAMPLE_PERCENT).otherwise(
        LOW_SCORE_SAMPLE_PERCENT
    )
    sort_cols = ["lot_top_byte", "lot", "record_id"]
    sample = take_lowest_percent(
        stratified_df, ["received_date", "band"], sort_cols, percent
    ).drop("lot_top_byte", "lot")
    return sample.withColumnsRenamed(
        {"group_size": "stratum_size", "quota": "sample_size"}
    )


def queue_audit_sample(
    transactions: DataFrame,
    verdicts: DataFrame,
    queue_path: str,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Draw the sample, append it to a label queue and return it."""
    sample = materialize(draw_audit_sample(transactions, verdicts, seed))
    entries = sample.withColumns(
        {"tx_id": F.col("transaction_id"), "queued_at": now(as_of)}
    )
    append_to_queue(entries_to_records(entries), queue_path)
    return sample


def extrapolate_audits(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Estimate the fraud count among unalerted payments per week and band, assuming the audits are representative.

    `at_least` and `at_most` bound the 95% Wilson score interval, which remains valid when audits find no fraud.
    """
    txns_with_id = transactions.filter(is_present("transaction_id"))
    unalerted_df = with_score(
        first_deliveries(txns_with_id, "amount", "is_high_risk_country")
    ).filter(~is_alert())
    joined_df = unalerted_df.join(
        current_labels(verdicts.filter(F.col("origin") == "audit")),
        "transaction_id",
        "left",
    )
    strata = joined_df.groupBy(
        utc_week("received_at").alias("week_start"), _band().alias("band")
    ).agg(
        F.count("*").alias("payment_count"),
        F.count("is_fraud").alias("audited_count"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
    fraud_rate = F.try_divide("fraud_count", "audited_count")
    centre = F.col("fraud_count") + _Z_95**2 / 2
    margin = _Z_95 * F.sqrt(F.col("fraud_count") * (1 - fraud_rate) + _Z_95**2 / 4)
    scale = F.col("payment_count") / (F.col("audited_count") + _Z_95**2)
    return strata.withColumns(
        {
            "estimated_frauds": F.col("payment_count") * fraud_rate,
            "at_least": F.rint((centre - margin) * scale).cast("long"),
            "at_most": F.rint((centre + margin) * scale).cast("long"),
        }
    )


def below_threshold_audit_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    as_of: datetime = SNAPSHOT_TIME,
    path: str | None = None,
) -> DataFrame:
    """Queue a stratified sample of unalerted payments, so that labels also cover fraud that the rules miss."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    sample = queue_audit_sample(
        transactions,
        verdicts,
        path or new_scratch_path(spark, "audit-queue"),
        seed,
        as_of,
    )
    return sample.select(
        "record_id",
        "transaction_id",
        "received_date",
        "band",
        "score",
        "stratum_size",
        "sample_size",
    )


def estimated_missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly undetected fraud from the audit results, with confidence intervals."""
    return extrapolate_audits(*read_tables(spark, data_dir, "transactions", "verdicts"))
