"""Boundary and property-based tests for the three scoring rules."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import collect_column_by_key, collect_rows
from tests.support.tables import START_TIME, create_df, payment
from txnrisk import STANDARD_RULES, Rules
from txnrisk.functions.scoring import round_score
from txnrisk.operators.alerts import filter_alerts
from txnrisk.operators.scoring import to_scored_rows, with_score
from txnrisk.schemas import SCORED_SCHEMA

# (amount, is_high_risk_country, expected score)
BOUNDARY_CASES = [
    (0.0, False, 0.0),
    (0.5, False, 0.001),
    (0.5, True, 0.501),
    (123.45, False, 0.123),
    (499.49, True, 0.999),
    (499.5, True, 1.0),
    (500.0, True, 1.0),
    (600.0, None, 0.6),
    (700.0, False, 0.7),
    (700.01, False, 1.1),
    (1000.0, True, 1.9),
    (2000.0, False, 1.4),
    (-0.5, False, -0.001),
    (-100.0, False, -0.1),
    (None, True, 0.5),
    (None, None, 0.0),
    (math.nan, False, 1.4),
    (math.inf, False, 1.4),
    (-math.inf, False, -math.inf),
]


def payments(spark, cases):
    rows = [
        payment(n, amount=amount, is_high_risk_country=is_high_risk)
        for n, (amount, is_high_risk, *_) in enumerate(cases)
    ]
    return create_df(spark, rows, "transactions")


def scores(spark, cases, rules=STANDARD_RULES):
    scores_by_id = collect_column_by_key(
        with_score(payments(spark, cases), rules), "record_id", "score"
    )
    return [scores_by_id[n] for n in range(len(cases))]


def test_scores_at_boundary_values(spark):
    assert scores(spark, BOUNDARY_CASES) == [score for *_, score in BOUNDARY_CASES]


def test_alerts_when_rounded_score_reaches_threshold(spark):
    alert_ids = {
        row["record_id"]
        for row in collect_rows(
            filter_alerts(with_score(payments(spark, BOUNDARY_CASES)))
        )
    }
    assert alert_ids == {
        n for n, (*_, score) in enumerate(BOUNDARY_CASES) if score >= 1
    }


def test_small_refund_does_not_score_negative_zero(spark):
    assert repr(scores(spark, [(-0.2, False)])) == "[0.0]"


def test_scoring_parameters_are_configurable(spark):
    rules = Rules(
        amount_scale=100.0,
        base_cap=2.0,
        risk_weight=0.25,
        large_weight=1.0,
        large_above=150.0,
    )
    assert scores(spark, [(150.0, False), (151.0, True), (900.0, False)], rules) == [
        1.5,
        2.76,
        3.0,
    ]


@pytest.mark.parametrize("scale", [0.0, -1.0, math.nan])
def test_rejects_invalid_amount_scale(scale):
    with pytest.raises(ValueError, match="amount_scale"):
        Rules(amount_scale=scale)


def test_scored_rows_match_schema_and_use_as_of_timestamp(spark):
    scored_df = to_scored_rows(payments(spark, [(800.0, True)]), as_of=START_TIME)
    assert scored_df.schema.toNullable() == SCORED_SCHEMA
    (row,) = collect_rows(scored_df)
    assert [row[name] for name in SCORED_SCHEMA.names[-5:]] == [
        0.8,
        1,
        1,
        1.7,
        START_TIME,
    ]


def test_round_score_matches_spark_round_across_cents_and_magnitudes(spark):
    base_score = F.col("id") / 100 / 1000
    totals = F.array(
        base_score,
        base_score + 0.5,
        base_score + 0.5 + 0.4,
        base_score + 999_999,
        base_score - 1e12,
        base_score * 1e300,
    )
    totals_df = spark.range(-100_000, 200_001).select(F.explode(totals).alias("total"))
    assert totals_df.filter(
        round_score(F.col("total")) != F.round("total", 3)
    ).isEmpty()


@given(st.lists(st.floats(-1e9, 1e9), min_size=50, max_size=200), st.booleans())
def test_score_matches_formula_and_is_monotonic_in_amount(spark, amounts, is_high_risk):
    def compute_expected_score(amount):
        total = min(1.0, amount / 1000) + 0.5 * is_high_risk + 0.4 * (amount > 700)
        return float(Decimal(repr(total)).quantize(Decimal("0.001"), ROUND_HALF_UP))

    actual = scores(spark, [(amount, is_high_risk) for amount in sorted(amounts)])
    assert actual == [compute_expected_score(amount) for amount in sorted(amounts)]
    assert actual == sorted(actual) and actual[-1] <= 1.9
