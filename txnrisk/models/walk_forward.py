"""Walk-forward validation: one model per week, each trained on the data available at the start of that week."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_week
from txnrisk.models.features import ARCHIVE_FEATURES, bin_columns
from txnrisk.models.retraining import build_binned_archive, write_quality_metrics
from txnrisk.models.scorecard import (
    Scorecard,
    sum_cell_counts,
    fit_scorecard,
    predict_with_selected_model,
)
from txnrisk.operators.labels import weekly_label_changes
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import materialize, new_scratch_path
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import read_tables

SCORING_START = datetime(2025, 9, 15, tzinfo=UTC)
_PARALLEL_FITS = 8


def compute_weekly_cell_deltas(binned: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute weekly deltas of the training counts, so that all weekly models share a single archive scan."""
    changes = salted_join(
        binned,
        weekly_label_changes(verdicts),
        ["transaction_id"],
        spread_by="record_id",
    )
    effective_week = utc_week(F.greatest("received_at", "decided_at")).alias(
        "week_start"
    )
    return changes.groupBy(effective_week, *bin_columns(ARCHIVE_FEATURES)).agg(
        F.sum("known_step").alias("known"), F.sum("fraud_step").alias("fraud")
    )


def walk_forward(
    transactions: DataFrame, verdicts: DataFrame, start: datetime, path: str
) -> DataFrame:
    """Score rows received from `start` onward. Write models to `path/models/<week_start>`, metrics to `path/quality`."""
    spark = transactions.sparkSession
    binned = build_binned_archive(transactions)
    deltas = materialize(compute_weekly_cell_deltas(binned, verdicts))
    scoring_rows = binned.filter(F.col("received_at") >= start).withColumn(
        "week_start", utc_week("received_at")
    )
    weeks = sorted(
        week for (week,) in scoring_rows.select("week_start").distinct().collect()
    )

    def train_weekly_model(week: date) -> Scorecard:
        cells = sum_cell_counts(
            deltas.filter(F.col("week_start") < week), ARCHIVE_FEATURES
        )
        model = fit_scorecard(cells, ARCHIVE_FEATURES)
        model.save(Folder(spark, path) / f"models/{week}")
        return model

    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(train_weekly_model), week)
            for week in weeks
        ]
    models = [future.result() for future in futures]
    week_index = (
        F.array_position(F.lit(weeks).cast("array<date>"), F.col("week_start")).cast(
            "int"
        )
        - 1
    )
    scored = scoring_rows.withColumn("version", week_index).withColumns(
        {
            "training_rows": F.lit([model.training_rows for model in models]).cast(
                "array<long>"
            )[F.col("version")],
            "fraud_probability": predict_with_selected_model(models, F.col("version")),
        }
    )
    write_quality_metrics(scored, verdicts, f"{path}/quality", keys=["week_start"])
    return scored


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCORING_START,
    path: str | None = None,
) -> DataFrame:
    """Backtest weekly retraining: train a model as of each Monday and score the week that follows."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    scored = walk_forward(
        transactions, verdicts, start, path or new_scratch_path(spark, "weekly-models")
    )
    return scored.select(
        "record_id", "week_start", "training_rows", "fraud_probability"
    )
