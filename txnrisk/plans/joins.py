"""Skew-resistant salted, interval and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.plans.hot_keys import find_hot_keys
from txnrisk.plans.running import agg_cumulative, with_running_aggregates
from txnrisk.plans.scratch import materialize
from txnrisk.plans.small_tables import SmallTable
from txnrisk.sources.folders import Folder

# A timeline of up to this many versions is inlined in the plan and sent to every task; a larger one is shuffled.
SMALL_TIMELINE_ROWS = 20_000

# An interval's matches are exploded in chunks of this size.
_MATCHES_PER_ROW = 10_000
# Tie-break order for events at the same time, which makes both interval bounds inclusive.
_OPENING, _POINT, _CLOSING = range(3)


class SaltedSide:
    """The large side of one or more joins, with its hot keys salted across many tasks.

    Adaptive query execution does not split a skewed join whose other side comes directly from an aggregation on the
    same key, which is the usual case here. The salt is derived from `spread_by`, a column that varies within a key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        shaped_like: DataFrame | None = None,
    ):
        self._rows = df
        self._keys = list(keys)
        self._spread_by = spread_by
        self._hot = find_hot_keys(df if shaped_like is None else shaped_like, keys)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join, replicating only the rows of `other` that have a hot key."""
        if self._hot is None:
            return self._rows.join(other, self._keys, how)
        num_salts = self._hot.slice_count
        salted = self._rows.withColumn(
            "_salt", F.pmod(F.xxhash64(self._spread_by), num_salts).cast("int")
        )
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `other`, which has few rows per key."""
    return SaltedSide(df, keys, spread_by, shaped_like).join(other, how)


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[Column, Column],
    time: str,
    *,
    interval_id: str,
    point_id: str,
    scratch: Folder | None = None,
) -> DataFrame:
    """Join each interval to the points with the same keys whose `time` is within its `bounds`, inclusive.

    Joining on the keys alone would build a cross product per key. Instead, points are numbered in time order, each
    interval is mapped to a range of those numbers, and the number is added to the join key. Cost scales with input
    and output size, even when a key is hot on both sides. The ids must be unique, and nulls are not allowed.
    """

    def to_events(
        df: DataFrame, struct_col: str, event_time: Column, kind: int, row_id: str
    ) -> DataFrame:
        sort_cols = [
            event_time.alias("_at"),
            F.lit(kind).alias("_kind"),
            F.col(row_id).cast("string").alias("_id"),
        ]
        return df.select(
            *keys, *sort_cols, F.struct(*df.drop(*keys).columns).alias(struct_col)
        )

    start_events = to_events(intervals, "_interval", bounds[0], _OPENING, interval_id)
    end_events = to_events(intervals, "_interval", bounds[1], _CLOSING, interval_id)
    point_events = to_events(points, "_point", F.col(time), _POINT, point_id)
    timeline = start_events.union(end_events).unionByName(
        point_events, allowMissingColumns=True
    )
    aggs = {"_number": agg_cumulative(F.sum, (F.col("_kind") == _POINT).cast("int"))}
    numbered = materialize(
        with_running_aggregates(timeline, keys, ["_at", "_kind", "_id"], aggs), scratch
    )

    count_at_start, count_at_end = (
        F.max(F.when(F.col("_kind") == kind, F.col("_number")))
        for kind in (_OPENING, _CLOSING)
    )
    endpoints = numbered.filter(F.col("_kind") != _POINT).groupBy(*keys, "_interval")
    ranges = endpoints.agg(
        (count_at_start + 1).alias("_first"), count_at_end.alias("_last")
    ).filter("_first <= _last")
    chunks = ranges.withColumn(
        "_first", F.explode(F.sequence("_first", "_last", F.lit(_MATCHES_PER_ROW)))
    )
    chunk_end = F.least("_last", F.col("_first") + _MATCHES_PER_ROW - 1)
    exploded = chunks.withColumn("_number", F.explode(F.sequence("_first", chunk_end)))
    joined = exploded.join(
        numbered.filter(F.col("_kind") == _POINT).select(*keys, "_number", "_point"),
        [*keys, "_number"],
    )
    return joined.select(*keys, "_interval.*", "_point.*")


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    row_id: str,
    name: str,
    max_small_rows: int = SMALL_TIMELINE_ROWS,
) -> DataFrame:
    """Add a struct column `name` holding the latest `timeline` row with the same keys at or before the row's time.

    Both sides must have the `keys` and `time` columns, which uniquely identify a timeline row. The struct is null if
    there is no match. A small timeline is inlined and binary searched, which avoids shuffling `df`.
    """
    sort_cols = [*keys, time]
    versions = timeline.dropna(subset=sort_cols).select(
        *sort_cols, *(c for c in timeline.columns if c not in sort_cols)
    )
    lookup = SmallTable.if_at_most(versions, max_small_rows)
    if lookup is None:
        return _as_of_join_by_union(
            materialize(df), materialize(versions), keys, time, row_id, name
        )

    indexed = lookup.with_count_up_to(df, name, list(map(F.col, sort_cols)))
    with_version = indexed.withColumn(name, F.get(lookup.array(), F.col(name) - 1))
    if not keys:
        return with_version
    keys_match = F.struct(*(f"{name}.{key}" for key in keys)) == F.struct(*keys)
    return with_version.withColumn(name, F.when(keys_match, F.col(name)))


def _as_of_join_by_union(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    name: str,
) -> DataFrame:
    version_events = versions.select(
        *keys, time, F.struct("*").alias(name), F.lit(False).alias("_is_row")
    )
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        version_events, allowMissingColumns=True
    )
    forward_filled = with_running_aggregates(
        combined, keys, [time, "_is_row", row_id], {name: agg_cumulative(F.max, name)}
    )
    return forward_filled.filter("_is_row").drop("_is_row")
