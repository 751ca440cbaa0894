"""Helpers for collecting results as plain Python rows and comparing them with DuckDB output."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from txnrisk.definitions import expand_sql_fragments
from txnrisk.schemas import TABLE_SCHEMAS

# Floating-point sums vary in their last digits depending on summation order.
RELATIVE_TOLERANCE = 1e-9


def collect_rows(df: DataFrame) -> list[dict]:
    return [_normalize_to_utc(row) for row in df.toArrow().to_pylist()]


def collect_column_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = collect_rows(df)
    mapping = {row[key_col]: row[value_col] for row in rows}
    assert len(mapping) == len(rows), f"{key_col} is not unique"
    return mapping


def run_sql(sql: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.from_arrow(
                pq.read_table(Path(data_dir) / f"{table}.parquet")
            ).create(table)
        return [
            _normalize_to_utc(row)
            for row in connection.sql(expand_sql_fragments(sql))
            .to_arrow_table()
            .to_pylist()
        ]


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the rows match on the columns in `expected`, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_cols)

    def sort_rows(rows: Sequence[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        mismatched_cols = [
            name
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  got      {actual_row}\n  expected {expected_row}"


def area_under_curve(scores_and_labels: Sequence[tuple[float, bool]]) -> float:
    """Compute ROC AUC by pairwise comparison of fraudulent and legitimate payment scores."""
    fraud_scores = [score for score, is_fraud in scores_and_labels if is_fraud]
    legit_scores = [score for score, is_fraud in scores_and_labels if not is_fraud]
    u_statistic = sum(
        (fraud > legit) + (fraud == legit) / 2
        for fraud in fraud_scores
        for legit in legit_scores
    )
    return u_statistic / (len(fraud_scores) * len(legit_scores))


def _normalize_to_utc(row: dict) -> dict:
    timestamps = {
        name: value for name, value in row.items() if isinstance(value, datetime)
    }
    return row | {
        name: ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)
        for name, ts in timestamps.items()
    }


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=1e-15
        )
    return type(actual) is type(expected) and actual == expected
