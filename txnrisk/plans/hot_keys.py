"""Detect hot keys that are too large for one task and compute their split points.

Sampling only affects how the work is partitioned, never the results.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.plans.small_tables import SmallTable
from txnrisk.session import shuffle_partitions

# Inputs up to this many rows skip hot key detection, since no key can overload a task.
SMALL_INPUT_CONF_KEY = "spark.txnrisk.smallInputRows"
SMALL_INPUT_ROWS = 200_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
# Avoid over-splitting a modest input on a large cluster. The minimum size only applies beyond `_MIN_SLICES` slices.
_MIN_SLICE_ROWS = 10_000
_MIN_SLICES = 32


@dataclass(frozen=True)
class HotKeySplits:
    """Split points that divide each hot key into slices of about a quarter of a shuffle partition.

    Their number is bounded by `spark.sql.shuffle.partitions`, regardless of data size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SmallTable

    @cached_property
    def is_hot(self) -> Column:
        # Build a SQL string to send thousands of literals to the JVM in one call instead of several calls each.
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in dict.fromkeys(self.cuts.values("_hash"))
        )
        return F.expr(f"{_key_hash(self.keys)} IN ({hashes})")

    @cached_property
    def slice_count(self) -> Column:
        """The number of slices for the row's key."""
        split_counts = Counter(self.cuts.values("_hash")).most_common()
        map_entries = ", ".join(
            f"{key_hash}L, {num_splits + 1}" for key_hash, num_splits in split_counts
        )
        return F.when(
            self.is_hot, F.expr(f"map({map_entries})[{_key_hash(self.keys)}]")
        ).otherwise(1)

    def with_ordered_slice(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice id. Ids increase with `order` within a hot key; other keys have a single slice."""
        return self.cuts.with_count_up_to(
            df, output_col, [F.expr(_key_hash(self.keys)), *map(F.col, self.order)]
        )


def get_small_input_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_CONF_KEY, str(SMALL_INPUT_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotKeySplits | None:
    """Count and sample `df` to find split points, or None if no key is hot. Empty `keys` makes `df` one hot key."""
    spark, row_count = df.sparkSession, df.count()
    if row_count <= (get_small_input_threshold(spark) if keys else 0):
        return None
    num_slices = min(
        _SLICES_PER_PARTITION * shuffle_partitions(spark),
        max(row_count // _MIN_SLICE_ROWS, _MIN_SLICES),
    )
    sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)
    sample = df.select(F.expr(_key_hash(keys)).alias("_hash"), *order_by).sample(
        sample_size / row_count, seed=1
    )
    row_num = F.row_number().over(
        Window.partitionBy("_hash").orderBy("_hash", *order_by)
    )
    split_rows = (
        sample.withColumn("_place", row_num)
        .filter(F.col("_place") % _SAMPLES_PER_SLICE == 0)
        .drop("_place")
    )
    split_points = SmallTable.first_rows(split_rows, 2 * num_slices)
    return HotKeySplits(keys, order_by, split_points) if split_points.size else None


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"
