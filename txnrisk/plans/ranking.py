"""Exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.values import null_to_zero, percent_rounded_up
from txnrisk.plans.joins import salted_join
from txnrisk.plans.running import (
    agg_following,
    running_row_number,
    agg_cumulative,
    with_running_aggregates,
)
from txnrisk.plans.scratch import materialize


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: Column | str
) -> DataFrame:
    """Add the cumulative count `rows_through` and per-key total `rows_in_all`. Expects one row per key and value."""
    aggs = {
        "rows_through": agg_cumulative(F.sum, count_col),
        "_later": agg_following(F.sum, count_col),
    }
    cumulative = with_running_aggregates(
        materialize(histogram), keys, [value_col], aggs
    )
    return cumulative.withColumn(
        "rows_in_all", null_to_zero("rows_through") + null_to_zero("_later")
    ).drop("_later")


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile over the output of `with_cumulative_counts`."""
    return F.min(
        F.when(
            F.col("rows_through") >= percent_rounded_up("rows_in_all", percent),
            F.col(value_col),
        )
    )


def binned_percentiles(
    df: DataFrame,
    bins: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the exact nearest-rank `percentiles` of `value_col` per group.

    The bin column `band` must be non-decreasing in the value and have a bounded range. `bins` is a materialized
    table with each bin's number of values in `count_col`. The keys must not be null.
    """
    window = Window.partitionBy(*keys)
    bin_keys = [*keys, "band"]
    offset = F.sum(count_col).over(window.orderBy("band")) - F.col(count_col)
    ranks = {
        name: percent_rounded_up(F.sum(count_col).over(window), percent) - offset
        for name, percent in percentiles.items()
    }
    ranks_in_bin = {
        name: F.when(rank.between(1, F.col(count_col)), rank)
        for name, rank in ranks.items()
    }
    target_bins = (
        bins.withColumns(ranks_in_bin)
        .dropna("all", subset=list(percentiles))
        .select(*bin_keys, *percentiles)
    )

    histogram = (
        df.join(materialize(target_bins), bin_keys)
        .groupBy(*target_bins.columns, value_col)
        .count()
    )
    cumulative = with_running_aggregates(
        materialize(histogram),
        bin_keys,
        [value_col],
        {"_through": agg_cumulative(F.sum, "count")},
    )
    aggs = (
        F.min(F.when(F.col("_through") >= F.col(name), F.col(value_col))).alias(name)
        for name in percentiles
    )
    return cumulative.groupBy(*keys).agg(*aggs)


def take_lowest_percent(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], percent: Column | int
) -> DataFrame:
    """Return the lowest `percent` of each group's rows, rounded up, with `group_size` and the number kept as `quota`.

    `df` should be materialized, and the first `order_by` column should have low cardinality. Its histogram shows which
    buckets fall within the quota, and only those are sorted. That column and the keys must not be null.
    """
    bucket_col, *tiebreakers = order_by
    bucket_keys = [*keys, bucket_col]
    cumulative = with_cumulative_counts(
        df.groupBy(*bucket_keys).count(), keys, bucket_col, "count"
    )
    buckets = cumulative.select(
        *bucket_keys,
        (F.col("rows_through") - F.col("count")).alias("_ahead"),
        F.col("rows_in_all").alias("group_size"),
        percent_rounded_up("rows_in_all", percent).alias("quota"),
    )
    candidates = salted_join(
        df,
        materialize(buckets.filter("_ahead < quota")),
        bucket_keys,
        spread_by=tiebreakers[-1],
    )
    ranked = with_running_aggregates(
        candidates,
        bucket_keys,
        tiebreakers,
        {"_place": running_row_number()},
        shaped_like=df,
    )
    return ranked.filter("_ahead + _place <= quota").drop("_ahead", "_place")
