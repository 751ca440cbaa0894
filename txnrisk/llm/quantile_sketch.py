"""A mergeable quantile sketch, stored as a DataFrame of value counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the bucket counts, so Spark can partially aggregate
before the shuffle and the result is independent of merge order. Quantile error is bounded by the relative accuracy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QuantileSketches:
    """One sketch per group of `keys`, stored as `bucket` and `count` rows. Zeros are counted in the null bucket."""

    buckets: DataFrame
    keys: Sequence[str]
    growth: float

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], value_col: str, accuracy: float = 0.005
    ) -> "QuantileSketches":
        """Build sketches from a non-negative numeric column, ignoring nulls."""
        growth = (1 + accuracy) / (1 - accuracy)
        bucket = F.ceil(F.log(value_col) / log(growth)).alias("bucket")
        return cls(
            df.dropna(subset=value_col).groupBy(*keys, bucket).count(), keys, growth
        )

    def merged(self, keys: Sequence[str]) -> "QuantileSketches":
        """Roll up the sketches to a subset of the grouping keys."""
        merged_df = self.buckets.groupBy(*keys, "bucket").agg(
            F.sum("count").alias("count")
        )
        return replace(self, buckets=merged_df, keys=keys)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each sketch's `size` and one quantile column per entry in `probabilities`.

        The q-quantile is the smallest value whose cumulative frequency is at least q.
        """
        window = Window.partitionBy(*self.keys)
        midpoint = F.coalesce(
            2 * F.pow(F.lit(self.growth), "bucket") / (self.growth + 1), F.lit(0.0)
        )
        sums = {
            "so_far": F.sum("count").over(window.orderBy("bucket")),
            "size": F.sum("count").over(window),
        }
        quantile_cols = (
            F.min(F.when(F.col("so_far") >= F.col("size") * q, midpoint)).alias(name)
            for name, q in probabilities.items()
        )
        return (
            self.buckets.withColumns(sums)
            .groupBy(*self.keys, "size")
            .agg(*quantile_cols)
        )
