"""Deduplicate records by key.

These functions use aggregations rather than windows to benefit from map-side partial aggregation: each task
shuffles one row per key, however many duplicates it reads.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import is_present

ARRIVAL_ORDER = ("received_at", "record_id")
TOPIC_ORDER = ("broker_ts", "message_id")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(df, keys, order_by, F.min)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def first_deliveries(transactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the first delivery. All rows without an id are kept.

    Only the id, the arrival order columns and `columns` are shuffled and returned.
    """
    fallback_key = F.when(is_present("transaction_id"), None).otherwise(
        F.col("record_id")
    )
    projected = transactions.select(
        "transaction_id", *ARRIVAL_ORDER, *columns, fallback_key.alias("_own_group")
    )
    return earliest_per_key(
        projected, ["transaction_id", "_own_group"], ARRIVAL_ORDER
    ).drop("_own_group")
