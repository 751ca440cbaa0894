"""Tests for synthetic payment generation, in batch and as a rate-limited stream."""

import math
import re
import time
from collections import Counter
from functools import partial
from uuid import UUID

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from txnrisk.operators.messages import decode_published, with_event_time
from txnrisk.schemas import CURRENCIES
from txnrisk.sources.synthetic import (
    EVENT_INTERVAL,
    FIRST_EVENT_TIME,
    MERCHANTS,
    generate_payments_from_sequence,
    generate_transactions,
)
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import JsonLinesTopic
from txnrisk.streaming.producers import publish_synthetic, synthetic_transaction_stream

TOTAL_ROWS = 60_000


@pytest.fixture(scope="module")
def payments(spark):
    return collect_rows(generate_transactions(spark, TOTAL_ROWS))


def assert_count_within_tolerance(count, probability):
    assert abs(count - TOTAL_ROWS * probability) < 5 * math.sqrt(
        TOTAL_ROWS * probability * (1 - probability)
    )


def assert_published(spark, topic, total):
    published = with_event_time(decode_published(topic.read(spark)))
    assert_same_rows(
        collect_rows(published),
        collect_rows(generate_transactions(spark, total).drop("sequence_no")),
    )


def test_rows_have_evenly_spaced_timestamps_and_unique_v4_uuids(payments):
    assert [row["ts"] for row in payments] == [
        FIRST_EVENT_TIME + n * EVENT_INTERVAL for n in range(TOTAL_ROWS)
    ]
    ids = {row["transaction_id"] for row in payments}
    assert len(ids) == TOTAL_ROWS
    assert all(
        UUID(txn_id).version == 4 and str(UUID(txn_id)) == txn_id for txn_id in ids
    )


@pytest.mark.parametrize(
    ("column", "pattern", "least", "greatest"),
    [
        ("user_id", r"user_(\d+)", 1, 2000),
        ("card_id", r"card_(\d+)", 1, 5000),
        ("device_id", r"dev_(\d+)", 1, 3000),
        ("ip", r"192\.168\.(\d+)\.\d+", 0, 255),
        ("ip", r"192\.168\.\d+\.(\d+)", 1, 254),
    ],
)
def test_identifiers_span_expected_ranges(payments, column, pattern, least, greatest):
    numbers = [int(re.fullmatch(pattern, row[column])[1]) for row in payments]
    assert (min(numbers), max(numbers)) == (least, greatest)


def test_random_values_are_uniform_and_independent(payments):
    pair_counts = Counter((row["currency"], row["merchant"]) for row in payments)
    assert set(pair_counts) == {
        (currency, merchant) for currency in CURRENCIES for merchant in MERCHANTS
    }
    for count in pair_counts.values():
        assert_count_within_tolerance(count, 1 / 16)
    assert all(
        0 <= row["amount"] == round(row["amount"], 2) <= 1000 and row["labels"] == []
        for row in payments
    )
    assert_count_within_tolerance(sum(row["amount"] > 700 for row in payments), 0.3)
    assert_count_within_tolerance(
        sum(row["is_high_risk_country"] for row in payments), 0.02
    )
    assert_count_within_tolerance(
        sum(row["is_high_risk_country"] and row["amount"] > 700 for row in payments),
        0.006,
    )


def test_rows_depend_on_seed_but_not_partitioning(spark, payments):
    sequence = spark.range(0, 50, numPartitions=3).toDF("sequence_no")
    assert collect_rows(generate_payments_from_sequence(sequence)) == payments[:50]
    other_seed_ids = {
        row["transaction_id"]
        for row in collect_rows(generate_payments_from_sequence(sequence, seed=1))
    }
    assert other_seed_ids.isdisjoint(row["transaction_id"] for row in payments)


def test_stream_output_matches_batch_output(spark, awkward_dir):
    expected = generate_transactions(
        spark, read_table(spark, awkward_dir, "transactions").count()
    )
    assert_same_rows(
        collect_rows(synthetic_transaction_stream(spark, awkward_dir)),
        collect_rows(expected.drop("sequence_no")),
    )


def test_stream_respects_rate_limit_and_stops_at_total(spark, tmp_path):
    topic = JsonLinesTopic(f"{tmp_path}/topic")
    start_time = time.monotonic()
    assert publish_synthetic(
        spark, topic, f"{tmp_path}/checkpoints", rate=2.5, total=11, run_seconds=60
    ).finished
    assert time.monotonic() - start_time > 2.4
    assert_published(spark, topic, 11)


def test_restart_resumes_without_data_loss(spark, tmp_path):
    topic = JsonLinesTopic(f"{tmp_path}/topic")
    publish = partial(publish_synthetic, spark, topic, f"{tmp_path}/checkpoints")
    assert not publish(rate=3, total=30, run_seconds=3).finished
    for _ in range(2):
        assert publish(rate=0, total=30, run_seconds=60).finished
        assert_published(spark, topic, 30)
    with pytest.raises(ValueError, match="belong to a total of 30"):
        publish(rate=0, total=40)


def test_unbounded_stream_runs_until_timeout(spark, tmp_path):
    topic = JsonLinesTopic(f"{tmp_path}/topic")
    assert not publish_synthetic(
        spark, topic, f"{tmp_path}/checkpoints", run_seconds=2
    ).finished
