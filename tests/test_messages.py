"""Tests for JSON encoding and decoding on both topics. All payloads, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.awkward import awkward_tables
from tests.support.compare import (
    assert_same_rows,
    collect_column_by_key,
    collect_rows,
    run_sql,
)
from tests.support.tables import START_TIME, at, create_df, message, payment
from txnrisk.archive.quarantine import split_messages
from txnrisk.catalog import jobs
from txnrisk.operators.alerts import (
    decode_alerts,
    filter_alerts_with_id,
    to_alert_messages,
    to_alerts,
)
from txnrisk.operators.messages import (
    decode_messages,
    decode_published,
    encode_transactions,
    parse_payload,
    with_event_time,
)
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.schemas import (
    ALERT_SCHEMA,
    MESSAGE_SCHEMA,
    TRANSACTION_PAYLOAD_SCHEMA,
    select_fields,
)
from txnrisk.sources.tables import SNAPSHOT_TIME
from txnrisk.sources.topics import JsonLinesTopic
from txnrisk.streaming.producers import publish

# Payload -> expected non-null fields after decoding.
EDGE_CASE_PAYLOADS = {
    None: {},
    b"": {},
    b"{}": {},
    b"not json": {},
    b"900": {},
    b'{"probe": "ping", "ts": 1761991200.0}': {},
    b'{"transaction_id": "a",': {},
    b'{"transaction_id": "a"} trailing': {},
    b'{"amount": 900},{}] junk': {},
    b'{"amount": 900},"reached":true} junk': {},
    b'{"amount": 900, "labels": ["x":]}': {},
    b'{"amount": 900, "merchant": "raw\nbreak"}': {},
    b'{"transaction_id": "caf\xe9"}': {},
    b"{'transaction_id': 'a'}": {},
    b'[{"amount": 900}]': {},
    b'{"AMOUNT": 900}': {},
    b'{"inner": {"amount": 900}}': {},
    b'{"transaction_id": "a", "amount": "900"}': {"transaction_id": "a"},
    b'{"amount": {"value": 900}, "currency": "USD"}': {"currency": "USD"},
    b'{"amount": 600, "is_high_risk_country": "true"}': {"amount": 600.0},
    b'{"amount": 9e2, "timestamp": "junk"}': {"amount": 900.0},
    b'{"user_id": 7, "labels": ["x"], "extra": 1}': {"user_id": "7", "labels": '["x"]'},
    b' {\n"merchant": " a\\u00e9\\n", "timestamp": "2025-10-06T02:00:00+02:00"}\n': {
        "merchant": " aé\n",
        "ts": START_TIME,
    },
}


def topic(spark, payloads):
    return create_df(
        spark,
        [message(n, payload) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_unparseable_fields_become_null_without_dropping_messages(spark):
    def get_non_null_fields(row):
        return {
            name: value
            for name, value in row.items()
            if value is not None and name not in MESSAGE_SCHEMA.names
        }

    assert {
        row["payload"]: get_non_null_fields(row)
        for row in collect_rows(decode_messages(topic(spark, EDGE_CASE_PAYLOADS)))
    } == EDGE_CASE_PAYLOADS


@given(st.lists(st.binary() | st.text('{}[]",:\\ 1ae'), min_size=50))
def test_decoders_tolerate_arbitrary_payloads(spark, payloads):
    messages = topic(spark, [*payloads, "[" * 5000, '{"amount": ' + "9" * 5000 + "}"])
    assert (
        len(collect_rows(decode_messages(messages)))
        == len(collect_rows(decode_alerts(messages)))
        == len(payloads) + 2
    )
    assert collect_rows(filter_alerts_with_id(messages, "amount")) == []


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "schema",
    [
        TRANSACTION_PAYLOAD_SCHEMA,
        select_fields(TRANSACTION_PAYLOAD_SCHEMA, "amount"),
        ALERT_SCHEMA[:-1],
    ],
)
def test_fuzzed_payload_validation_matches_python_json_regardless_of_schema(
    spark, schema
):
    body = {
        "transaction_id": "a",
        "amount": 9.5,
        "merchant": 'b"',
        "labels": ["x", {"y": 1}],
        "ip": None,
        "score": 1,
    }
    rng, payloads = random.Random(0), []
    for _ in range(20_000):
        text = json.dumps(body)
        for pos in rng.sample(range(len(text)), rng.randint(1, 2)):
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]:,\"'\\\n 0-e/"])
                + text[pos + rng.randint(0, 2) :]
            )
        payloads.append(text)
    parsed = parse_payload(topic(spark, payloads), schema).selectExpr(
        "message_id", "body IS NOT NULL AS is_object"
    )
    assert [
        payloads[n]
        for n, is_object in parsed.collect()
        if is_object != is_json_object(payloads[n])
    ] == []


def test_encoded_transaction_has_all_keys_in_schema_order(spark):
    rows = [payment(1, labels=[]), payment(2, ts=at(milliseconds=120))]
    encoded = collect_rows(encode_transactions(create_df(spark, rows, "transactions")))
    whole_second, subsecond = (
        json.loads(text) for text in sorted(row["value"] for row in encoded)
    )
    assert list(whole_second) == list(subsecond) == TRANSACTION_PAYLOAD_SCHEMA.names
    assert (whole_second["timestamp"], whole_second["ip"], whole_second["labels"]) == (
        "2025-10-06T00:00:00Z",
        None,
        [],
    )
    assert subsecond["timestamp"] == "2025-10-06T00:00:00.120000Z"


TEXT = st.none() | st.text() | st.text('"\\\n\r\t\0  ,é')
ANY_PAYMENT = st.fixed_dictionaries(
    {
        "transaction_id": TEXT,
        "merchant": TEXT,
        "ts": st.none()
        | st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        "amount": st.none() | st.floats(),
        "is_high_risk_country": st.none() | st.booleans(),
        "labels": st.none() | st.lists(TEXT, max_size=2),
    }
)


@given(st.lists(ANY_PAYMENT, min_size=25))
def test_publish_round_trip_is_lossless(strained, tmp_path_factory, payments):
    jsonl_topic = JsonLinesTopic(str(tmp_path_factory.mktemp("topic")))
    publish(create_df(strained, payments, "transactions"), jsonl_topic)
    assert_same_rows(
        collect_rows(with_event_time(decode_published(jsonl_topic.read(strained)))),
        payments,
    )


def test_alert_is_encoded_as_compact_json_without_null_fields(strained):
    rows = [
        payment(1, amount=800.0, ip=""),
        payment(2, amount=math.nan, user_id=None),
        payment(3, amount=700.0),
    ]
    alerts = to_alerts(
        to_scored_rows(create_df(strained, rows, "transactions"), as_of=START_TIME)
    )
    assert sorted(row["value"] for row in collect_rows(to_alert_messages(alerts))) == [
        '{"transaction_id":"tx_1","user_id":"user_1","card_id":"card_1","amount":800.0,"currency":"USD",'
        '"merchant":"store_A","ip":"","score":1.2,"ingest_ts":"2025-10-06T00:00:00.000Z"}',
        '{"transaction_id":"tx_2","card_id":"card_1","amount":"NaN","currency":"USD",'
        '"merchant":"store_A","score":1.4,"ingest_ts":"2025-10-06T00:00:00.000Z"}',
    ]


def parse_message_with_python(text):
    """Parse a message as an external consumer would, converting timestamps and non-finite amounts from strings."""
    body = json.loads(text)
    parsers = {
        "amount": float,
        "timestamp": datetime.fromisoformat,
        "ingest_ts": datetime.fromisoformat,
    }
    return body | {
        key: parse(body[key])
        for key, parse in parsers.items()
        if body.get(key) is not None
    }


@pytest.mark.parametrize("job", ["publish_transactions", "wire_messages"])
def test_archive_round_trips_through_json(strained, awkward_dir, job):
    bodies = [
        parse_message_with_python(row["message"])
        for row in collect_rows(jobs()[job](strained, awkward_dir))
    ]
    payments = [
        row | {"timestamp": row["ts"]} for row in awkward_tables()["transactions"]
    ]
    assert_same_rows(payments, bodies)


@pytest.mark.parametrize(
    ("job", "scored"),
    [("encode_alerts", "scored_archive"), ("alert_payloads", "scored_topic")],
)
def test_alerts_round_trip_through_json(strained, awkward_dir, job, scored):
    rows = collect_rows(jobs()[job](strained, awkward_dir))
    bodies = [
        dict.fromkeys(ALERT_SCHEMA.names) | parse_message_with_python(row["message"])
        for row in rows
    ]
    alerts = run_sql("SELECT * FROM {{" + scored + "}} WHERE score >= 1", awkward_dir)
    assert_same_rows([alert | {"ingest_ts": SNAPSHOT_TIME} for alert in alerts], bodies)


def test_alert_id_must_be_non_empty_string(spark):
    messages = topic(
        spark, [{"transaction_id": value} for value in ["7", 7, "", None, ["7"], True]]
    )
    assert collect_column_by_key(
        filter_alerts_with_id(messages), "message_id", "transaction_id"
    ) == {0: "7"}


def test_quarantine_records_first_error_offset_and_raw_payload(spark, tmp_path):
    valid_payload = {
        "transaction_id": "a",
        "timestamp": "2025-10-06T00:00:00Z",
        "amount": -5,
        "currency": "EGP",
        "new": 1,
    }
    payloads = {
        "ok": valid_payload,
        "empty": b"",
        "not_object": b"\xff\xfe",
        "no_id": {},
        "bad_time": valid_payload | {"timestamp": "soon", "amount": None},
        "bad_amount": valid_payload | {"amount": "5", "currency": None},
        "bad_currency": valid_payload | {"currency": "usd"},
    }
    tables = split_messages(topic(spark, payloads.values()), str(tmp_path))
    assert_same_rows(
        collect_rows(tables["clean"]),
        [{"transaction_id": "a", "ts": START_TIME, "amount": -5.0}],
    )
    expected = [
        message(n, payload, status=status)
        for n, (status, payload) in enumerate(payloads.items())
    ]
    assert_same_rows(collect_rows(tables["quarantine"]), expected[1:])
