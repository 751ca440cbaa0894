"""Tests for boundary conditions and side outputs of the stateful streaming jobs."""

import math
from datetime import UTC, datetime, timedelta
from time import monotonic

import pytest

from tests.support.compare import collect_column_by_key, collect_rows
from tests.support.streams import delete_last_commits, unreadable
from tests.support.tables import (
    START_TIME,
    at,
    append_data_file,
    message,
    payment,
    make_verdict,
)
from tests.support.work import get_job_group_metrics
from txnrisk.operators.alerts import decode_published_alerts
from txnrisk.sources.batch_tables import BatchTable
from txnrisk.sources.tables import stream_table
from txnrisk.sources.topics import JsonLinesTopic
from txnrisk.streaming import card_sessions, cooldown, live_tables, repeat_use
from txnrisk.streaming.alert_outcomes import AlertOutcomes
from txnrisk.streaming.runner import STATE_SETTINGS


def create_input_stream(spark, data_dir, table_name, *batches):
    for rows in batches:
        append_data_file(data_dir, table_name, rows)
    return stream_table(spark, data_dir, table_name, max_files=1)


def test_cooldown_throttles_alerts_to_one_per_hour_without_duplicates_after_crash(
    spark, tmp_path
):
    same_card_rows = [
        payment(n, amount=900.0, ts=at(minutes=20 * n)) for n in range(40)
    ]
    missing_card_rows = [
        payment(n, amount=900.0, card_id=card_id)
        for n, card_id in enumerate(["", "", None, None], 100)
    ]
    payments_df = create_input_stream(
        spark, tmp_path, "transactions", same_card_rows + missing_card_rows
    )
    topic = JsonLinesTopic(f"{tmp_path}/sent")
    for _ in range(2):
        cooldown.cooldown_job(
            payments_df, topic, f"{tmp_path}/decisions", f"{tmp_path}/checkpoints"
        ).drain()
        delete_last_commits(tmp_path / "checkpoints")

    expected_sent_ids = {n: n - n % 3 for n in range(40)} | {
        n: n for n in range(100, 104)
    }
    decisions_df = BatchTable(spark, f"{tmp_path}/decisions", cooldown.DECISION).read()
    assert (
        collect_column_by_key(decisions_df, "record_id", "sent_record_id")
        == expected_sent_ids
    )
    published_scores = collect_column_by_key(
        decode_published_alerts(topic.read(spark)), "transaction_id", "score"
    )
    assert published_scores == {f"tx_{n}": 1.3 for n in expected_sent_ids.values()}


def test_running_cooldown_job_publishes_each_micro_batch(spark, tmp_path):
    payments_df = create_input_stream(spark, tmp_path, "transactions", [])
    topic = JsonLinesTopic(f"{tmp_path}/sent")
    with cooldown.cooldown_job(
        payments_df, topic, f"{tmp_path}/decisions", f"{tmp_path}/state"
    ).started() as queries:
        for minute in (0, 59, 60):
            append_data_file(
                tmp_path,
                "transactions",
                [payment(minute, amount=900.0, ts=at(minutes=minute))],
            )
            for query in queries:
                query.processAllAvailable()
    published_df = decode_published_alerts(topic.read(spark))
    assert collect_column_by_key(published_df, "transaction_id", "score") == {
        "tx_0": 1.3,
        "tx_60": 1.3,
    }


def test_card_use_expires_from_state_after_exactly_ten_minutes(spark, tmp_path):
    timestamps = [
        at(),
        at(),
        at(minutes=10),
        at(minutes=10),
        at(minutes=10, microseconds=1),
    ]
    card_uses = [
        message(n, {"card_id": "card_1", "amount": 700}, broker_ts=ts)
        for n, ts in enumerate(timestamps)
    ]
    messages_df = create_input_stream(
        spark, tmp_path, "raw_messages", card_uses[:3], card_uses[3:]
    )
    repeat_use.repeat_use_job(
        messages_df, f"{tmp_path}/scored", f"{tmp_path}/checkpoints"
    ).drain()

    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert collect_column_by_key(scored_df, "message_id", "recent_count") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 2,
    }
    assert collect_column_by_key(
        scored_df.filter("is_alert"), "message_id", "stateful_score"
    ) == {3: 1.0}
    assert spark.read.parquet(f"{tmp_path}/checkpoints/recent_card_uses").count() == 3


def test_late_payment_merges_two_sessions(spark, tmp_path):
    initial_rows = [
        payment(1, ts=at()),
        payment(2, ts=at(hours=1)),
        payment(3, ts=at(days=400)),
    ]
    payments_df = create_input_stream(
        spark, tmp_path, "transactions", initial_rows, [payment(4, ts=at(minutes=30))]
    )
    card_sessions.card_sessions_job(
        payments_df, f"{tmp_path}/sessions", f"{tmp_path}/checkpoints"
    ).drain()
    sessions_df = card_sessions.session_table(spark, f"{tmp_path}/sessions").read()
    assert collect_column_by_key(sessions_df, "first_ts", "row_count") == {
        at(): 3,
        at(days=400): 1,
    }


def test_sessionization_reads_only_nearby_dates_and_long_sessions(spark, tmp_path):
    long_session_rows = [payment(n, ts=at(minutes=30 * n)) for n in range(200)]
    distant_date_rows = [payment(1000 + day, ts=at(days=day)) for day in (-20, 20)]
    payments_df = create_input_stream(
        spark, tmp_path, "transactions", distant_date_rows
    )
    job = card_sessions.card_sessions_job(
        payments_df, f"{tmp_path}/sessions", f"{tmp_path}/checkpoints"
    )
    job.drain()
    with unreadable((tmp_path / "sessions").rglob("*.parquet")):
        create_input_stream(
            spark,
            tmp_path,
            "transactions",
            long_session_rows[:10],
            long_session_rows[10:-1],
            long_session_rows[-1:],
        )
        job.drain()
    sessions_df = card_sessions.session_table(spark, f"{tmp_path}/sessions").read()
    assert collect_column_by_key(sessions_df, "first_ts", "row_count") == {
        at(days=-20): 1,
        at(): 200,
        at(days=20): 1,
    }


def test_late_and_null_timestamp_payments_go_to_side_output(spark, tmp_path):
    before_cutoff = at(minutes=70, microseconds=-1)
    cutoff = at(minutes=70)
    rows = [
        payment(1, received_at=before_cutoff),
        payment(2, received_at=cutoff),
        payment(3, ts=None),
    ]
    payments_df = create_input_stream(spark, tmp_path, "transactions", rows)
    live_tables.hourly_totals_job(
        payments_df, f"{tmp_path}/hours", f"{tmp_path}/checkpoints"
    ).drain()
    assert collect_column_by_key(
        spark.read.parquet(f"{tmp_path}/hours/set_aside"), "record_id", "late"
    ) == {2: True, 3: None}


def test_future_dated_payment_does_not_close_windows(spark, tmp_path):
    alert_batches = [
        [payment(n, amount=900.0, ts=at(days=day))]
        for n, day in enumerate([0, 500, 6, 0])
    ]
    payments_df = create_input_stream(spark, tmp_path, "transactions", *alert_batches)
    live_tables.merchant_windows_job(
        payments_df, f"{tmp_path}/windows", f"{tmp_path}/state"
    ).drain()
    windows_df = live_tables.MERCHANT_WINDOWS.at(spark, f"{tmp_path}/windows").read()
    assert collect_column_by_key(windows_df, "window_start", "row_count")[at()] == 2


def test_topic_health_counts_messages_after_future_dated_message(spark, tmp_path):
    batches = [
        [message(0, {}, broker_ts=at(days=30))],
        [message(1, {})],
        [message(n, {}) for n in range(2, 12)],
    ]
    messages_df = create_input_stream(spark, tmp_path, "raw_messages", *batches)
    live_tables.topic_health_job(
        messages_df, f"{tmp_path}/health", f"{tmp_path}/state"
    ).drain()
    health_df = live_tables.TOPIC_HEALTH.at(spark, f"{tmp_path}/health").read()
    assert collect_column_by_key(health_df, "hour_start", "message_count") == {
        at(): 11,
        at(days=30): 1,
    }


def test_verdict_matches_within_one_week_of_alert_even_if_read_first(spark, tmp_path):
    timestamps = [at(microseconds=-1), at(), at(days=7), at(days=7, microseconds=1)]
    verdicts = [make_verdict(n, "tx_1", None, ts) for n, ts in enumerate(timestamps)]
    alerts = [message(n, {"transaction_id": f"tx_{n}"}, broker_ts=at()) for n in (1, 2)]
    outcomes = AlertOutcomes(spark, f"{tmp_path}/outcomes")
    outcomes.job(
        create_input_stream(spark, tmp_path, "alert_messages", [], alerts),
        create_input_stream(spark, tmp_path, "verdicts", verdicts, verdicts),
        f"{tmp_path}/checkpoints",
    ).drain()
    id_pairs = sorted(
        (row["message_id"], row["verdict_id"]) for row in collect_rows(outcomes.read())
    )
    assert id_pairs == [(1, 1), (1, 2), (2, None)]


def test_hot_join_key_on_both_sides_avoids_join_explosion(spark, tmp_path):
    alerts = [
        message(n, {"transaction_id": "hot"}, broker_ts=at(seconds=n))
        for n in range(80_000)
    ]
    verdicts = [
        make_verdict(n, "hot", True, at(days=8 if n % 2 else -1, seconds=n))
        for n in range(80_000)
    ]
    verdicts.append(make_verdict(-1, "hot", True, at(seconds=1)))
    streams = create_input_stream(
        spark, tmp_path, "alert_messages", alerts
    ), create_input_stream(spark, tmp_path, "verdicts", verdicts)
    outcomes = AlertOutcomes(spark, f"{tmp_path}/outcomes")
    start_time = monotonic()
    outcomes.job(*streams, f"{tmp_path}/checkpoints").drain()
    assert monotonic() - start_time < 60

    with unreadable((tmp_path / "outcomes").rglob("*.parquet")):
        append_data_file(
            tmp_path,
            "alert_messages",
            [message(-5, {"transaction_id": "hot"}, broker_ts=at(days=50))],
        )
        append_data_file(
            tmp_path, "verdicts", [make_verdict(-2, "hot", True, at(days=51))]
        )
        outcomes.job(*streams, f"{tmp_path}/checkpoints").drain()
    assert collect_column_by_key(
        outcomes.read().dropna(), "message_id", "verdict_id"
    ) == {0: -1, 1: -1, -5: -2}


def test_uses_rocksdb_state_store_without_modifying_caller_session(spark, tmp_path):
    verdicts_df = create_input_stream(
        spark, tmp_path, "verdicts", [make_verdict(1, "tx_1", True)]
    )
    with live_tables.current_labels_job(
        verdicts_df, f"{tmp_path}/labels", f"{tmp_path}/state"
    ).started() as (query,):
        query.processAllAvailable()
        assert "rocksdb" in query.recentProgress[0].json
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_merchant_windows_use_hourly_buckets_for_shuffle_and_state(spark, tmp_path):
    distinct_merchant_rows = [
        payment(n, merchant=f"store_{n}", amount=900.0, ts=at(minutes=15 * n))
        for n in range(4)
    ]
    payments_df = create_input_stream(
        spark, tmp_path, "transactions", distinct_merchant_rows
    )
    with live_tables.merchant_windows_job(
        payments_df, f"{tmp_path}/windows", f"{tmp_path}/state"
    ).started() as (query,):
        query.processAllAvailable()
    assert (
        live_tables.MERCHANT_WINDOWS.at(spark, f"{tmp_path}/windows").read().count()
        == 16
    )
    assert get_job_group_metrics(spark, query.runId)["rows_shuffled"] == 7
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 7
    )


@pytest.mark.parametrize("midnight", [START_TIME, datetime(1970, 1, 1, tzinfo=UTC)])
def test_late_alert_windows_include_payments_from_before_restart(
    strained, tmp_path, midnight
):
    def make_payment_at(minutes, microseconds=0, **fields):
        return payment(
            1,
            ts=midnight + timedelta(minutes=minutes, microseconds=microseconds),
            **fields,
        )

    invalid_rows = [
        make_payment_at(0, amount=900.0, merchant=name) for name in (None, "")
    ] + [payment(1, amount=900.0, ts=None)]
    non_alert_rows = [
        make_payment_at(-60, -1),
        make_payment_at(-60),
        make_payment_at(0, amount=None),
        make_payment_at(0, amount=None),
        make_payment_at(45, -1, amount=-5.0),
        make_payment_at(45),
    ]
    for batch in (
        non_alert_rows + invalid_rows,
        [],
        [make_payment_at(0, -1, amount=800.0), make_payment_at(30, amount=math.nan)],
    ):
        payments_df = create_input_stream(strained, tmp_path, "transactions", batch)
        live_tables.merchant_windows_job(
            payments_df, f"{tmp_path}/windows", f"{tmp_path}/state"
        ).drain()

    windows_df = (
        live_tables.MERCHANT_WINDOWS.at(strained, f"{tmp_path}/windows")
        .read()
        .drop("merchant")
    )
    totals = [
        ((row.pop("window_start") - midnight) // timedelta(minutes=1), *row.values())
        for row in collect_rows(windows_df)
    ]
    assert sorted(totals) == [
        (-60, 2, 1, 1 / 2, 1.2),
        (-45, 3, 1, 1 / 3, 1.2),
        (-30, 3, 1, 1 / 3, 1.2),
        (-15, 5, 2, 2 / 5, 1.4),
        (0, 5, 1, 1 / 5, 1.4),
        (15, 3, 1, 1 / 3, 1.4),
        (30, 3, 1, 1 / 3, 1.4),
    ]
