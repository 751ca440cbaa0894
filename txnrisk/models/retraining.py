"""Train on data available before a cutoff, score the out-of-time holdout, and write quality metrics."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import STANDARD_RULES, is_alert, risk_score
from txnrisk.models.features import (
    ARCHIVE_FEATURES,
    PAYMENT_FEATURES,
    Feature,
    bin_columns,
    with_archive_bins,
    with_bins,
)
from txnrisk.models.scorecard import (
    FRAUD_THRESHOLD,
    Scorecard,
    count_cells,
    fit_scorecard,
)
from txnrisk.operators.deliveries import earliest_per_key
from txnrisk.operators.labels import filter_labelled
from txnrisk.plans.scratch import materialize, new_scratch_path
from txnrisk.sources.folders import Folder
from txnrisk.sources.queue_files import read_queue_entries
from txnrisk.sources.tables import read_table, read_tables
from txnrisk.tuning.quality import compute_score_quality

ARCHIVE_CUTOFF = datetime(2025, 10, 13, tzinfo=UTC)
QUEUE_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def build_binned_archive(transactions: DataFrame) -> DataFrame:
    """Materialize the archive's ids, arrival times, rule scores and feature bins."""
    binned = with_archive_bins(transactions.withColumn("rule_score", risk_score()))
    output_columns = [
        "record_id",
        "transaction_id",
        "received_at",
        "rule_score",
        *bin_columns(ARCHIVE_FEATURES),
    ]
    return materialize(binned.select(*output_columns))


def with_inferred_country(entries: DataFrame) -> DataFrame:
    """Infer `is_high_risk_country` from the score minus its amount-based part, as the queue has no country field."""
    residual = F.col("score") - risk_score(is_high_risk=F.lit(False))
    return entries.withColumn(
        "is_high_risk_country", residual > STANDARD_RULES.risk_weight / 2
    )


def build_binned_cases(entries: DataFrame) -> DataFrame:
    """Materialize each transaction's earliest queue entry in the `build_binned_archive` layout, with payment bins."""
    cases = earliest_per_key(
        entries.drop("user_id", "card_id"), ["tx_id"], ["queued_at"]
    )
    payments = with_inferred_country(cases).withColumn("ts", F.col("queued_at"))
    binned = with_bins(payments, PAYMENT_FEATURES).select(
        F.col("tx_id").alias("record_id"),
        F.col("tx_id").alias("transaction_id"),
        F.col("queued_at").alias("received_at"),
        F.col("score").alias("rule_score"),
        *bin_columns(PAYMENT_FEATURES),
    )
    return materialize(binned)


def train_before(
    binned: DataFrame,
    verdicts: DataFrame,
    features: Sequence[Feature],
    cutoff: datetime,
) -> Scorecard:
    """Fit a scorecard using only the payments and verdicts available before `cutoff`."""
    labelled = filter_labelled(
        binned.filter(F.col("received_at") < cutoff), verdicts, cutoff
    )
    return fit_scorecard(count_cells(labelled, features), features)


def write_quality_metrics(
    scored: DataFrame, verdicts: DataFrame, path: str, keys: Sequence[str] = ()
) -> None:
    """Write metrics for `fraud_probability` and `rule_score` against current labels, grouped by `keys` and `scorer`."""
    unpivoted = F.stack(
        F.lit(2), F.lit("model"), "fraud_probability", F.lit("rules"), "rule_score"
    )
    scores = filter_labelled(scored, verdicts).select(
        *keys, "is_fraud", unpivoted.alias("scorer", "score")
    )
    alert_condition = F.when(
        F.col("scorer") == "model", F.col("score") >= FRAUD_THRESHOLD
    ).otherwise(is_alert())
    compute_score_quality(scores, [*keys, "scorer"], alert_condition).write.parquet(
        path
    )


def retrain(
    binned: DataFrame,
    verdicts: DataFrame,
    features: Sequence[Feature],
    cutoff: datetime,
    path: str,
) -> DataFrame:
    """Train a model, save it to `path/model` and its metrics to `path/quality`, and return the scored holdout."""
    model = train_before(binned, verdicts, features, cutoff)
    model.save(Folder(binned.sparkSession, path) / "model")
    holdout = binned.filter(F.col("received_at") >= cutoff).withColumn(
        "fraud_probability", model.probability()
    )
    write_quality_metrics(holdout, verdicts, f"{path}/quality")
    return holdout


def retrain_fraud_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ARCHIVE_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Train on the labelled archive before `cutoff` and return model and rule scores for subsequent payments."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    path = path or new_scratch_path(spark, "fraud-model")
    scored = retrain(
        build_binned_archive(transactions), verdicts, ARCHIVE_FEATURES, cutoff, path
    )
    return scored.select("record_id", "rule_score", "fraud_probability")


def retrain_from_label_queue(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = QUEUE_CUTOFF,
    path: str | None = None,
    queue: str | None = None,
) -> DataFrame:
    """Train on label queue cases decided before `cutoff` and score the cases queued from then on."""
    entries = read_queue_entries(spark, data_dir, queue)
    verdicts = read_table(spark, data_dir, "verdicts")
    path = path or new_scratch_path(spark, "queue-model")
    scored = retrain(
        build_binned_cases(entries), verdicts, PAYMENT_FEATURES, cutoff, path
    )
    return scored.select(
        F.col("transaction_id").alias("tx_id"),
        F.col("received_at").alias("first_queued_at"),
        "fraud_probability",
    )
