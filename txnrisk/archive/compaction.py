"""Compact the scored table's small micro-batch files into a few large files per event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.scoring import is_alert
from txnrisk.plans.file_layout import one_task_per_file
from txnrisk.plans.scratch import materialize
from txnrisk.sources.folders import Folder

TARGET_FILE_BYTES = 256 * 1024 * 1024
# A date partition with at most this many rows is never split, regardless of the target file size.
MIN_FILE_ROWS = 10_000


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted row counts do not match the source. The output is not published."""


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the table at `source` into the new path `target`, partitioned by `event_date`, and return it.

    Each output file gets its own task, so skewed dates do not cause stragglers. The source is not modified, and
    the target is published only after the row count of every partition has been validated.
    """
    source_df = spark.read.parquet(source).withColumn("event_date", utc_date("ts"))
    expected_counts = materialize(source_df.groupBy("event_date").count())
    total_rows = expected_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_file = max(
        total_rows * target_file_bytes // Folder(spark, source).size_in_bytes(),
        MIN_FILE_ROWS,
    )
    # The source file path and row index uniquely identify a row, even among exact duplicates.
    row_id = F.struct("_metadata.file_path", "_metadata.row_index")

    with Folder(spark, target).drafted() as staging_dir:
        one_task_per_file(
            source_df, expected_counts, rows_per_file, row_id
        ).write.partitionBy("event_date").parquet(staging_dir.path)
        _validate_row_counts(
            expected_counts,
            spark.read.schema(source_df.schema)
            .parquet(staging_dir.path)
            .groupBy("event_date")
            .count(),
        )
    return spark.read.schema(source_df.schema).parquet(target)


def _validate_row_counts(expected_counts: DataFrame, actual_counts: DataFrame) -> None:
    signed_counts = actual_counts.union(
        expected_counts.withColumn("count", -F.col("count"))
    )
    mismatch = (
        signed_counts.groupBy("event_date")
        .agg(F.sum("count").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch:
        raise CompactionMismatchError(
            f"The row count for {mismatch.event_date} is off by {mismatch.surplus}"
        )


def describe_dates(table: DataFrame) -> DataFrame:
    """Return row, alert and file counts, maximum score and `record_id` range per date of a compacted table."""
    return table.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_alert()).alias("alert_count"),
        F.max("score").alias("max_score"),
        F.min("record_id").alias("min_record_id"),
        F.max("record_id").alias("max_record_id"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )
