"""Test analytics jobs on small edge-case inputs against hand-calculated results."""

import pytest

from tests.support.compare import collect_column_by_key, collect_rows
from tests.support.tables import (
    at,
    create_df,
    message,
    payment,
    make_verdict,
    write_data_folder,
)
from txnrisk.archive.consolidation import ConsolidatedScores
from txnrisk.catalog import jobs
from txnrisk.network.exposure import find_shortest_paths
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources.topics import JsonLinesTopic


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a job on the given rows, and return the named columns as sorted tuples."""

    def run_job(job_name, columns, **tables):
        rows = collect_rows(
            jobs()[job_name](spark, write_data_folder(tmp_path, **tables)).select(
                *columns.split()
            )
        )
        return sorted(
            (tuple(row.values()) for row in rows),
            key=lambda row: [(v is not None, v) for v in row],
        )

    return run_job


def test_velocity_windows_exclude_payments_exactly_one_hour_or_day_old(result_of):
    timestamps = [
        at(),
        at(hours=1, microseconds=-1),
        at(hours=1),
        at(days=1, microseconds=-1),
        at(days=1),
        at(days=1),
    ]
    rows = [payment(n, ts=ts, amount=10.0**n) for n, ts in enumerate(timestamps)]
    assert result_of(
        "card_velocity", "record_id count_1h count_24h spend_24h", transactions=rows
    ) == [
        (0, 1, 1, 1),
        (1, 2, 2, 11),
        (2, 2, 3, 111),
        (3, 1, 4, 1111),
        (4, 3, 5, 111110),
        (5, 3, 5, 111110),
    ]


def test_double_charge_requires_different_id_within_60_seconds(result_of):
    timestamps = [
        at(),
        at(seconds=60),
        at(seconds=120, microseconds=1),
        at(seconds=120, microseconds=1),
    ]
    rows = [payment(n, ts=ts) for n, ts in enumerate(timestamps)]
    rows += [
        payment(4, ts=at(seconds=1), transaction_id="tx_0"),
        payment(5, ts=at(seconds=2), amount=50.01),
    ]
    actual = result_of(
        "double_charges", "record_id previous_record_id gap_seconds", transactions=rows
    )
    assert actual == [(1, 0, 60), (3, 2, 0)]


def test_split_payment_requires_total_over_700_and_gaps_within_30_minutes(result_of):
    payments_by_merchant = {
        "just 700": [(0, 350.0), (0, 350.0)],
        "one cent more": [(0, 700.0), (1800, 0.01)],
        "too far apart": [(0, 700.0), (1800.000001, 0.01)],
        "large by itself": [(0, 700.01), (1, 5.0)],
    }
    payments = [
        (merchant, seconds, amount)
        for merchant, series in payments_by_merchant.items()
        for seconds, amount in series
    ]
    rows = [
        payment(n, merchant=merchant, ts=at(seconds=s), amount=amount)
        for n, (merchant, s, amount) in enumerate(payments)
    ]
    actual = result_of(
        "split_payments", "merchant piece_count total_cents", transactions=rows
    )
    assert actual == [("one cent more", 2, 70_001)]


def test_as_of_fraud_rate_excludes_verdict_at_exact_arrival_time(result_of):
    rows = [
        payment(n, ts=ts)
        for n, ts in enumerate(
            [at(), at(hours=1), at(hours=1, microseconds=1), at(hours=3)]
        )
    ]
    verdicts = [
        make_verdict(1, "tx_0", True, at(hours=1)),
        make_verdict(2, "tx_0", False, at(hours=2)),
    ]
    actual = result_of(
        "merchant_fraud_rate_as_of",
        "record_id fraud_rate",
        transactions=rows,
        verdicts=verdicts,
    )
    assert actual == [(0, None), (1, None), (2, 1), (3, 0)]


def test_risk_propagation_matches_reference_after_ten_iterations(result_of):
    user_instruments = [
        ("a", "card_1", None),
        ("b", "card_1", "dev_1"),
        ("c", None, "dev_1"),
        ("d", "card_2", None),
    ]
    rows = [
        payment(n, user_id=user, card_id=card, device_id=device)
        for n, (user, card, device) in enumerate(user_instruments)
    ]
    a, b, c = 1, 0, 0
    for _ in range(10):
        card_risk, device_risk = (a + b) / 2, (b + c) / 2
        a = 0.15 + 0.85 * card_risk
        b = 0.85 * (card_risk + device_risk) / 2
        c = 0.85 * device_risk
    actual = result_of(
        "risk_propagation",
        "user_id risk",
        transactions=rows,
        verdicts=[make_verdict(1, "tx_0", True)],
    )
    assert dict(actual) == pytest.approx({"a": a, "b": b, "c": c, "d": 0})


def test_shortest_paths_on_long_chain_converge_in_few_iterations(spark):
    user_pairs = [(f"u{n:04}", f"u{n + 1:04}") for n in range(1000)] + [
        ("u0400", "branch")
    ]
    edges = [(user, f"card {n}") for n, pair in enumerate(user_pairs) for user in pair]
    edges += [(user, "family tablet") for user in ("branch", "sister", "brother")]
    sources = spark.createDataFrame([("u0000",), ("u1000",)], "user_id string")
    shortest_paths = find_shortest_paths(
        spark.createDataFrame(edges, "user_id string, instrument string"), sources
    )
    expected = {f"u{n:04}": min((n, "u0000"), (1000 - n, "u1000")) for n in range(1001)}
    expected |= {
        "branch": (401, "u0000"),
        "sister": (402, "u0000"),
        "brother": (402, "u0000"),
    }
    assert {
        row.user_id: row[1:]
        for row in sorted(shortest_paths.read().collect(), reverse=True)
    } == expected
    assert len(shortest_paths.batch_ids()) < 25


def test_hops_from_fraud_handles_long_cycle_with_bucketed_edges(strained, tmp_path):
    rows = [
        payment(n, user_id=f"u{n // 2}", card_id=f"card_{(n + 1) // 2 % 21}")
        for n in range(42)
    ]
    data_dir = write_data_folder(
        tmp_path, transactions=rows, verdicts=[make_verdict(1, "tx_0", True)]
    )
    hops = collect_column_by_key(
        jobs()["hops_from_fraud"](strained, data_dir), "user_id", "hops"
    )
    assert hops == {f"u{n}": min(n, 21 - n) for n in range(21)}


def test_offset_gaps_are_bounded_by_nearest_broker_timestamps(result_of):
    offset_times = [(5, 1), (5, 3), (8, 9), (8, 7), (9, 10), (200, 11)]
    rows = [
        message(n, None, topic_offset=offset, broker_ts=at(seconds=s))
        for n, (offset, s) in enumerate(offset_times)
    ]
    assert result_of(
        "topic_offset_gaps", "gap_start gap_end before_ts after_ts", raw_messages=rows
    ) == [
        (6, 7, at(seconds=3), at(seconds=7)),
        (10, 199, at(seconds=10), at(seconds=11)),
    ]


def test_detects_offset_gaps_at_boundaries_of_long_contiguous_ranges(result_of):
    offsets = [
        *range(128),
        *range(129, 191),
        *range(192, 256),
        320,
        322,
        383,
        384,
        2**40,
    ]
    rows = [message(n, None, topic_offset=offset) for n, offset in enumerate(offsets)]
    rows.append(message(len(rows), None, topic_partition=1, topic_offset=128))
    actual = result_of("topic_offset_gaps", "gap_start gap_end", raw_messages=rows)
    assert actual == [
        (128, 128),
        (191, 191),
        (256, 319),
        (321, 321),
        (323, 382),
        (385, 2**40 - 1),
    ]


def test_threshold_sweep_alert_count_includes_unlabelled_rows(result_of):
    rows = [
        payment(n, amount=amount)
        for n, amount in enumerate([100.0, 100.0, 200.0, 300.0])
    ]
    verdicts = [
        make_verdict(0, "tx_0", True),
        make_verdict(1, "tx_1", False),
        make_verdict(2, "tx_2", True),
    ]
    columns = "threshold_milli alert_count alert_precision alert_recall"
    actual = result_of("threshold_sweep", columns, transactions=rows, verdicts=verdicts)
    assert actual == [(100, 4, 2 / 3, 1), (200, 2, 1, 0.5), (300, 1, None, 0)]


def test_threshold_costs_include_unlabelled_reviews_and_count_unpriced_fraud(result_of):
    rows = [payment(1, amount=100.0), payment(2, amount=200.0, currency="XTS")]
    rows += [payment(3, amount=300.0), payment(4, amount=900.0)]
    columns = "threshold_milli review_usd missed_fraud_usd unlabelled_alerts unlabelled_passed unpriced_missed_frauds"
    verdicts = [make_verdict(n, f"tx_{n}", True) for n in (1, 2)]
    assert result_of(
        "threshold_costs", columns, transactions=rows, verdicts=verdicts
    ) == [
        (100, 20, 0, 2, 0, 0),
        (200, 15, 100, 2, 0, 0),
        (300, 10, 100, 2, 0, 1),
        (1300, 5, 100, 1, 1, 1),
    ]


def test_feature_drift_detects_merchant_and_device_shift(result_of):
    rows = [payment(n, user_id=f"user_{n}", device_id="dev_1") for n in range(50)]
    drifted_fields = {"device_id": "dev_2", "merchant": "casino", "ts": at(days=7)}
    rows += [payment(50 + n, user_id=f"user_{n}", **drifted_fields) for n in range(50)]
    actual = result_of("feature_drift", "psi feature", transactions=rows)
    assert len(actual) == 12 and {feature for psi, feature in actual if psi > 0} == {
        "merchant",
        "device",
    }


def test_rule_mining_returns_only_simplest_rule_per_pattern(result_of):
    groups = [
        ("casino", "EUR", 5, True),
        ("casino", "USD", 6, False),
        ("shop", "EUR", 6, False),
        ("bar", "", 4, True),
    ]
    cases = [
        (merchant, currency, is_fraud)
        for merchant, currency, size, is_fraud in groups
        for _ in range(size)
    ]
    rows = [
        payment(n, merchant=merchant, currency=currency)
        for n, (merchant, currency, _) in enumerate(cases)
    ]
    rows += [
        payment(n, merchant="casino", currency="EUR", amount=amount)
        for n, amount in [(98, -1.0), (99, 900.0)]
    ]
    verdicts = [make_verdict(n, f"tx_{n}", case[2]) for n, case in enumerate(cases)]
    actual = result_of(
        "mine_candidate_rules", "*", transactions=rows, verdicts=verdicts
    )
    assert actual == [("casino", "EUR", None, None, None, None, 6, 5, 5, 1)]


def test_consolidation_keeps_earliest_run_and_alerts_once_on_recovered_messages(
    spark, tmp_path
):
    messages = create_df(
        spark,
        [message(n, {"amount": amount}) for n, amount in enumerate([900, 900, 900, 5])],
        MESSAGE_SCHEMA,
    )
    runs = spark.createDataFrame(
        [("b", at()), ("a", at(hours=1))], "run_id string, started_at timestamp"
    )
    message_runs = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "a")], "message_id long, run_id string"
    )
    run_outputs = to_scored_rows(
        decode_messages(messages.join(message_runs, "message_id")),
        as_of=at(),
        carry=message_runs.columns,
    )
    results = []
    for _ in range(2):
        table = ConsolidatedScores(
            spark, f"{tmp_path}/table", JsonLinesTopic(f"{tmp_path}/alerts")
        )
        table.consolidate(run_outputs, runs, messages)
        results.append(sorted(table.read().collect()))
    actual = [(row.run_id, row.copies, row.recovery_alerts) for row in results[0]]
    assert actual == [("b", 2, 0), ("a", 1, 0), (None, 0, 1), (None, 0, 0)]
    assert results[0] == results[1]
    assert collect_column_by_key(table.read(), "message_id", "score") == {
        0: 1.3,
        1: 1.3,
        2: 1.3,
        3: 0.005,
    }
