"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from txnrisk.catalog import jobs

MAP_ONLY_JOBS = [
    "decode_transactions",
    "score_transactions",
    "encode_alerts",
    "alert_payloads",
    "queue_csv_lines",
]
BROADCAST_JOIN_JOBS = ["score_in_usd", "score_with_rules_in_force"]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        jobs()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", MAP_ONLY_JOBS + BROADCAST_JOIN_JOBS)
def test_scoring_plan_has_no_shuffle_or_interpreted_code(plan_of, name):
    assert not re.search("Exchange|Python|Pandas|lambdafunction", plan_of(name))


@pytest.mark.parametrize(
    "name", ["decode_transactions", "alert_payloads", "queue_csv_lines"]
)
def test_payload_is_validated_once_and_parsed_once(plan_of, name):
    assert re.findall(r"from_json\((\w+\(\w+)", plan_of(name)) == [
        "StructField(reached",
        "ArrayType(StructType",
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("score_drift", {"amount", "is_high_risk_country", "received_at"}),
        (
            "top_risk_users",
            {"ts", "user_id", "card_id", "amount", "is_high_risk_country"},
        ),
        (
            "topic_offset_gaps",
            {
                "topic_partition",
                "topic_offset",
                "broker_ts",
                "part",
                "topic",
                "last_seen",
                "first",
            },
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = " ".join(re.findall("ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_top_risk_users_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_risk_users"))
