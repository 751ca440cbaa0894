"""Write verdicts back into the archive's reserved `labels` field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.labels import with_labels
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.sources.tables import read_tables

FRAUD_TAG = "fraud"
LEGIT_TAG = "legit"


def apply_verdicts(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add `is_fraud` and `labelled_at`. On decided rows, append the verdict tag to `labels`, removing earlier ones."""
    labelled_df = with_labels(transactions.drop("is_fraud", "labelled_at"), verdicts)
    other_tags = F.array_remove(
        F.array_remove(F.coalesce("labels", F.array()), FRAUD_TAG), LEGIT_TAG
    )
    updated_tags = F.array_append(
        other_tags, F.when(F.col("is_fraud"), FRAUD_TAG).otherwise(LEGIT_TAG)
    )
    return labelled_df.withColumn(
        "labels", F.when(F.isnull("is_fraud"), F.col("labels")).otherwise(updated_tags)
    )


def unmatched_verdicts(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the distinct verdicts with no matching payment in the archive."""
    tx_ids = transactions.select("transaction_id").distinct()
    deduped_df = verdicts.distinct()
    return salted_join(
        deduped_df,
        tx_ids,
        ["transaction_id"],
        "left_anti",
        spread_by="verdict_id",
        shaped_like=verdicts,
    )


def write_labelled_archive(
    transactions: DataFrame, verdicts: DataFrame, path: str
) -> DataFrame:
    """Write the new tables `labelled` and `unmatched_verdicts` under `path`, and return the first."""
    labelled_df = apply_verdicts(transactions, verdicts)
    labelled_df.write.parquet(f"{path}/labelled")
    unmatched_verdicts(transactions, verdicts).write.parquet(
        f"{path}/unmatched_verdicts"
    )
    return transactions.sparkSession.read.schema(labelled_df.schema).parquet(
        f"{path}/labelled"
    )


def label_transactions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Tag every archived payment with its current verdict, and write unmatched verdicts to a separate table."""
    transactions, verdicts = read_tables(spark, data_dir, "transactions", "verdicts")
    labelled_df = write_labelled_archive(
        transactions, verdicts, path or new_scratch_path(spark, "labelled-archive")
    )
    return labelled_df.select(
        "record_id", "transaction_id", "labels", "is_fraud", "labelled_at"
    )
