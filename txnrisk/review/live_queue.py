"""Feedback loop for the live label queue: populate it, train on decided cases and rank the open ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.features import AMOUNT, COUNTRY, CURRENCY, MERCHANT, with_bins
from txnrisk.models.retraining import with_inferred_country
from txnrisk.models.scorecard import count_cells, fit_scorecard
from txnrisk.operators.labels import current_labels
from txnrisk.plans.running import running_row_number, with_running_aggregates
from txnrisk.plans.scratch import materialize, new_scratch_path
from txnrisk.review.queue_repair import queue_missing_alerts, initialize_queue
from txnrisk.sources.folders import Folder
from txnrisk.sources.queue_files import read_queue_entries
from txnrisk.sources.tables import SNAPSHOT_TIME, read_tables
from txnrisk.sources.topics import JsonLinesTopic, LandedTopic
from txnrisk.streaming.alert_consumers import scoring_and_queueing_job
from txnrisk.streaming.scorer import Scorer

REVIEW_CUTOFF = datetime(2025, 10, 25, tzinfo=UTC)

# The hour feature is excluded because enqueue time reflects the consumer more than the payment.
CASE_FEATURES = (AMOUNT, COUNTRY, CURRENCY, MERCHANT)

# DuckDB SQL that computes the model-independent result columns from the input tables.
QUEUE_CASES_SQL = """
WITH queued AS (
    SELECT tx_id, score FROM {{queue_lines}} WHERE tx_id IS NOT NULL
    UNION ALL
    SELECT transaction_id, score FROM {{scored_topic}} WHERE score >= 1 AND transaction_id <> ''
), caught_up AS (
    SELECT transaction_id, score
    FROM {{decoded_alerts}}
    WHERE is_identified AND transaction_id NOT IN (SELECT tx_id FROM queued)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_ts, message_id) = 1
)
SELECT tx_id, count(*) AS entry_count, max(score) AS score, (
    SELECT last(is_fraud ORDER BY decided_at, verdict_id)
    FROM verdicts
    WHERE transaction_id = tx_id AND is_fraud IS NOT NULL AND decided_at < TIMESTAMPTZ '2025-10-25 00:00:00+00'
) AS is_fraud
FROM (FROM queued UNION ALL FROM caught_up)
GROUP BY tx_id
"""


def rank_open_cases(
    entries: DataFrame, verdicts: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Return one row per queued transaction. Cases not decided before `cutoff` are scored and ranked (`place`).

    Each case takes its features from its highest-scoring entry. The model is saved to `path/model`, and the open
    cases are written to `path/worklist`.
    """
    top_entry = F.max(F.struct("score", "amount", "currency", "merchant")).alias(
        "entry"
    )
    grouped_df = entries.groupBy("tx_id").agg(
        F.count("*").alias("entry_count"), top_entry
    )
    binned_df = with_bins(
        with_inferred_country(grouped_df.select("tx_id", "entry_count", "entry.*")),
        CASE_FEATURES,
    )
    labels = current_labels(verdicts, cutoff).select(
        F.col("transaction_id").alias("tx_id"), "is_fraud"
    )
    cases = materialize(binned_df.drop("merchant").join(labels, "tx_id", "left"))
    decided_cases = cases.filter("is_fraud IS NOT NULL")
    output_cols = ["tx_id", "entry_count", "score", "is_fraud"]

    model = fit_scorecard(count_cells(decided_cases, CASE_FEATURES), CASE_FEATURES)
    model.save(Folder(entries.sparkSession, path) / "model")
    predictions = cases.filter("is_fraud IS NULL").select(
        *output_cols, model.probability().alias("fraud_probability")
    )
    sortable_df = materialize(predictions).withColumn(
        "descending", -F.col("fraud_probability")
    )
    worklist = with_running_aggregates(
        sortable_df, [], ["descending", "tx_id"], {"place": running_row_number()}
    ).drop("descending")
    worklist.write.parquet(f"{path}/worklist")
    saved_worklist = entries.sparkSession.read.schema(worklist.schema).parquet(
        f"{path}/worklist"
    )
    return saved_worklist.unionByName(
        decided_cases.select(*output_cols), allowMissingColumns=True
    )


def live_queue_review_and_retrain(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = REVIEW_CUTOFF,
    as_of: datetime = SNAPSHOT_TIME,
    queue: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Populate the label queue by streaming and backfill, train on decided cases and rank the open ones for review.

    The scorer's tables and checkpoints are stored in the queue's `_scorer` directory, so a rerun adds no records.
    """
    lines, alert_messages, verdicts = read_tables(
        spark, data_dir, "label_queue", "alert_messages", "verdicts"
    )
    queue = queue or new_scratch_path(spark, "label-queue")
    initialize_queue(lines, queue)
    source = LandedTopic.in_data_folder(data_dir, "raw_messages")
    scorer_dir = f"{queue}/_scorer"
    alerts = JsonLinesTopic(f"{scorer_dir}/alerts")
    scorer = Scorer(
        spark,
        source,
        f"{scorer_dir}/scored",
        f"{scorer_dir}/checkpoints",
        alerts,
        starting="earliest",
    )
    scoring_and_queueing_job(scorer, queue).drain()
    queue_missing_alerts(alert_messages, queue, as_of)
    entries = read_queue_entries(spark, data_dir, queue)
    return rank_open_cases(
        entries, verdicts, cutoff, path or new_scratch_path(spark, "review")
    )
