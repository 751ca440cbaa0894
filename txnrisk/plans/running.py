"""Skew-resistant running sums, minima and maxima per key.

A plain window processes each key in a single task. Here, a hot key is split into ordered slices. Each slice is
windowed separately, then merged with the partial aggregates (one small row each) of the preceding or following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.values import ColumnOrName
from txnrisk.plans.hot_keys import find_hot_keys

Aggregate = Callable[[ColumnOrName], Column]

# Functions that merge two partial results of each supported aggregate. A null partial result means no rows.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """`F.sum`, `F.min` or `F.max` of a value over the preceding or following rows; null if the frame is empty.

    `period` names a column that is non-decreasing in the sort order, such as the day, and restricts the aggregate to
    rows in the same period. If it is the leading sort column, no extra sort is needed.
    """

    aggregate: Aggregate
    value: ColumnOrName
    looks_back: bool
    includes_row: bool
    period: str | None

    def over(
        self,
        value: ColumnOrName,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        includes_row: bool,
    ) -> Column:
        direction = F.asc if self.looks_back else F.desc
        sort_cols = [direction(name) for name in order_by if name != self.period]
        window = Window.partitionBy(
            *partition_by, *filter(None, [self.period])
        ).orderBy(*sort_cols)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
        )


def agg_preceding(
    aggregate: Aggregate, value: ColumnOrName, period: str | None = None
) -> RunningAggregate:
    """Aggregate over the preceding rows, excluding the current row."""
    return RunningAggregate(
        aggregate, value, looks_back=True, includes_row=False, period=period
    )


def agg_cumulative(
    aggregate: Aggregate, value: ColumnOrName, period: str | None = None
) -> RunningAggregate:
    """Aggregate over the preceding rows and the current row."""
    return RunningAggregate(
        aggregate, value, looks_back=True, includes_row=True, period=period
    )


def agg_following(
    aggregate: Aggregate, value: ColumnOrName, period: str | None = None
) -> RunningAggregate:
    """Aggregate over the following rows, excluding the current row."""
    return RunningAggregate(
        aggregate, value, looks_back=False, includes_row=False, period=period
    )


def running_row_number() -> RunningAggregate:
    """Number the rows within each key, starting at 1."""
    return agg_cumulative(F.sum, F.lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add one column per running aggregate. `order_by` is ascending and must be unique within a key.

    Hot key detection takes two extra passes over the keys, so `df` should be materialized. Otherwise, pass
    `shaped_like`, a cheaper DataFrame with a similar distribution of key and sort columns, to sample instead.
    """
    hot_keys = find_hot_keys(df if shaped_like is None else shaped_like, keys, order_by)
    if hot_keys is None:
        return df.withColumns(
            {
                name: agg.over(agg.value, keys, order_by, agg.includes_row)
                for name, agg in aggs.items()
            }
        )

    sliced = hot_keys.with_ordered_slice(df, "_slice")
    partition_by = [*keys, "_slice"]
    result = sliced.withColumns(
        {
            name: agg.over(agg.value, partition_by, order_by, agg.includes_row)
            for name, agg in aggs.items()
        }
    )
    for period in dict.fromkeys(agg.period for agg in aggs.values()):
        period_aggs = {name: agg for name, agg in aggs.items() if agg.period == period}
        result = _merge_slice_aggregates(
            result, sliced.filter(hot_keys.is_hot), keys, period, period_aggs
        )
    return result.drop("_slice")


def _merge_slice_aggregates(
    result: DataFrame,
    hot_rows: DataFrame,
    keys: Sequence[str],
    period: str | None,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_by = [*keys, "_slice", *filter(None, [period])]
    partials = hot_rows.groupBy(*partition_by).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    carryover_cols = {
        name: agg.over(name, keys, ["_slice"], includes_row=False)
        for name, agg in aggs.items()
    }
    # Only window partitions next to a split point have a carryover, so at most two rows per split point are broadcast.
    carryovers = partials.withColumns(carryover_cols).dropna("all", subset=list(aggs))
    carryovers = carryovers.select(
        F.struct(*partition_by).alias("_part"), F.struct(*aggs).alias("_carry")
    )
    joined = result.join(
        F.broadcast(carryovers), F.struct(*partition_by) == F.col("_part"), "left"
    )
    merged_cols = {
        name: _MERGE_FUNCTIONS[agg.aggregate](F.col(name), F.col("_carry")[name])
        for name, agg in aggs.items()
    }
    return joined.withColumns(merged_cols).drop("_part", "_carry")
