"""Helpers for keying corpus rows, materializing operator results and joining them back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.plans.scratch import LoopState, materialize, materialize_bucketed
from txnrisk.session import by_default

# Composite join key, shared by rows with the same ID and text.
ROW_KEY = ["rank", "variant"]

# Rank assigned to rows with a null ID, so they sort last.
MAX_RANK = 2**63 - 1

# Narrow numeric tables are broadcast up to this row count; larger ones are shuffled.
MAX_BROADCAST_ROWS = 300_000

# Target bytes of text per bucket, until the bucket count reaches Spark's default limit.
BUCKET_BYTES = 16_000_000
_MAX_BUCKETS = 100_000

_STORAGE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Limit off-heap memory: each Arrow batch sent to Python has several copies in buffers retained for reuse.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `ROW_KEY`, with the input row nested in a `row` struct to avoid name collisions."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    ranked_df = docs.select(
        "doc_id", text_or_empty(), rank.alias("rank"), F.struct("*").alias("row")
    )
    return ranked_df.withColumn("variant", F.xxhash64("text"))


def with_compact_row_key(docs: DataFrame) -> DataFrame:
    """Like `with_row_key`, but set `variant` to 0 for unique IDs to reduce shuffle size."""
    keyed_df = with_row_key(docs)
    duplicate_ids = store(keyed_df.groupBy("rank").count().filter("count > 1"))
    variant = F.when(F.col("count").isNull(), 0).otherwise(F.col("variant"))
    return (
        keyed_df.join(broadcast_if_small(duplicate_ids), "rank", "left")
        .withColumn("variant", variant)
        .drop("count")
    )


def store(rows: DataFrame, replacing: LoopState | None = None) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and read them back, releasing upstream shuffle files."""
    with by_default(rows.sparkSession, _STORAGE_CONFIG):
        return replacing.replace(rows) if replacing else materialize(rows)


def store_by_key(rows: DataFrame, total_text_bytes: int) -> DataFrame:
    """Like `store`, but bucket by `ROW_KEY` so joins on it do not reshuffle these rows.

    The bucket count is derived from `total_text_bytes`.
    """
    spark = rows.sparkSession
    num_buckets = min(
        max(total_text_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism),
        _MAX_BUCKETS,
    )
    with by_default(spark, _STORAGE_CONFIG):
        return materialize_bucketed(rows, ROW_KEY, num_buckets)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of fixed-width rows and add a broadcast hint if it is small enough."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold_index`; false for null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold_index)
