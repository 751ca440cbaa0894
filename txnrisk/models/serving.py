"""Serve a saved model on the live topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.scoring import risk_score
from txnrisk.models.features import PAYMENT_FEATURES, bin_columns, with_bins
from txnrisk.models.retraining import ARCHIVE_CUTOFF, retrain, train_before
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators.messages import decode_messages
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.schemas import DOUBLE, LONG, STRING, build_schema
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import read_tables, stream_table
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import StreamJob

MODEL_SCORE_SCHEMA = build_schema(
    message_id=LONG, transaction_id=STRING, rule_score=DOUBLE, fraud_probability=DOUBLE
)


def bin_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return their ids, rule scores and feature bins."""
    binned = with_bins(decode_messages(messages), PAYMENT_FEATURES).withColumn(
        "rule_score", risk_score()
    )
    return binned.select(
        "message_id", "transaction_id", "rule_score", *bin_columns(PAYMENT_FEATURES)
    )


def retrain_for_serving(
    spark: SparkSession, data_dir: str, cutoff: datetime, path: str
) -> DataFrame:
    """Train, save and evaluate a model without history features, so it can score messages statelessly."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    binned = with_bins(transactions, PAYMENT_FEATURES).withColumn(
        "rule_score", risk_score()
    )
    return retrain(binned, verdicts, PAYMENT_FEATURES, cutoff, path)


def model_scoring_job(
    messages: DataFrame, model_path: str, table_path: str, checkpoints: str
) -> StreamJob:
    """Load a saved model and build a job that appends each message's fraud probability and rule score to a table."""
    spark = messages.sparkSession
    model = Scorecard.load(Folder(spark, model_path))
    if unavailable := [
        feature.name for feature in model.points if feature not in PAYMENT_FEATURES
    ]:
        raise ValueError(
            f"A single message cannot supply the model's features {unavailable}"
        )
    scored = (
        bin_messages(messages)
        .withColumn("fraud_probability", model.probability())
        .select(*MODEL_SCORE_SCHEMA.names)
    )
    return StreamJob.fan_out(
        spark, OutputFactory(checkpoints).table("model_scores", scored, table_path)
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Train and save a model, then score the transaction topic with both the model and the rules."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    root = new_scratch_path(spark, "served-model")
    model = train_before(
        with_bins(transactions, PAYMENT_FEATURES), verdicts, PAYMENT_FEATURES, cutoff
    )
    model.save(Folder(spark, f"{root}/model"))
    messages = stream_table(spark, data_dir, "raw_messages")
    model_scoring_job(
        messages, f"{root}/model", f"{root}/scored", f"{root}/checkpoints"
    ).drain()
    return spark.read.schema(MODEL_SCORE_SCHEMA).parquet(f"{root}/scored")
