"""Predicates and conversions for values that may be null or malformed."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_present(col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Return true where all the given string columns are non-null and non-empty."""
    is_non_empty = as_column(col) != ""
    return is_non_empty & is_present(*other_cols) if other_cols else is_non_empty


def empty_to_null(text: ColumnOrName) -> Column:
    return F.when(is_present(text), as_column(text))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_to_zero(col: ColumnOrName) -> Column:
    return F.coalesce(col, F.lit(0))


def is_finite(col: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(col) < math.inf


def spend(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive and finite, or null for refunds, zero, NaN and infinity."""
    amount = as_column(amount)
    return F.when((amount > 0) & (amount < math.inf), amount)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a strict decimal string as a double, or return null. A plain cast would accept ' 1', '1d' and 'NaN'."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def double_array_lit(values: Iterable[float]) -> Column:
    """Build an array literal, passing the values to the JVM in one call; `F.lit` would make one call per element."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def percent_rounded_up(count: ColumnOrName, percent: Column | int) -> Column:
    """Return `ceil(count * percent / 100)`, using integer arithmetic to avoid off-by-one rounding errors."""
    return F.call_function("div", as_column(count) * percent + 99, F.lit(100))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`; return 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, as_column(value))))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row. Use with `withColumn`.

    Catalyst inlines a projected expression into every downstream filter, but does not inline generators.
    """
    return F.explode(F.array(expr))
