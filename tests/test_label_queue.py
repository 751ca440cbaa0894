"""Tests for the label queue: CSV format, legacy file repair, catch-up, audit sampling and label write-back.

All messages and lines, including the malformed ones, are synthetic test data.
"""

import csv
import math
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.compare import (
    assert_same_rows,
    collect_column_by_key,
    collect_rows,
    run_sql,
)
from tests.support.tables import (
    START_TIME,
    at,
    create_df,
    message,
    payment,
    make_verdict,
)
from txnrisk.operators.queue_records import alerts_to_records, parse_queue_lines
from txnrisk.review.audit_sample import below_threshold_audit_sample, draw_audit_sample
from txnrisk.review.queue_repair import label_queue_catch_up
from txnrisk.review.write_back import apply_verdicts, write_labelled_archive
from txnrisk.schemas import MESSAGE_SCHEMA, QUEUE_RECORD_SCHEMA
from txnrisk.sources.folders import COMMIT_LOG
from txnrisk.sources.queue_files import append_to_queue, format_csv_line, read_queue
from txnrisk.sources.tables import read_tables

AUDIT_CANDIDATES = """
SELECT record_id, received_date, if(score >= 0.5, 'near', 'low') AS band
FROM {{first_deliveries}}
WHERE score < 1 AND transaction_id <> '' AND transaction_id NOT IN (SELECT transaction_id FROM verdicts)
"""


def read_with_python(folder: Path) -> list[dict]:
    records = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, QUEUE_RECORD_SCHEMA.names)
    return records


def test_csv_fields_are_quoted_only_when_required(strained):
    expected = {
        '{"transaction_id": "t", "amount": 800.50, "merchant": " a ", "score": 1.2}': "t,,,800.50,, a ,1.2",
        '{"user_id": 7, "amount": 1.25E7, "merchant": "a,b", "score": null}': ',7,,1.25E7,,"a,b",',
        '{"merchant": "a\\"b\\\\", "currency": "x\\ry"}': ',,,,"x\ry","a""b\\",',
        "{}": ",,,,,,",
    }
    payloads = [*expected, "[1]", "", None, '{"cut": ']
    messages = create_df(
        strained,
        [message(n, payload) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    lines = alerts_to_records(messages, START_TIME, carry=["message_id"]).withColumn(
        "line", format_csv_line()
    )
    expected_lines = {
        n: f"2025-10-06 00:00:00,{line}" for n, line in enumerate(expected.values())
    }
    assert collect_column_by_key(lines, "message_id", "line") == expected_lines


@given(st.lists(st.tuples(*[st.text() | st.text('",\\\n\r #\0﻿')] * 7), min_size=20))
def test_queue_round_trips_arbitrary_text(spark, tmp_path_factory, fields):
    folder = tmp_path_factory.mktemp("queue")
    records = [
        dict(
            zip(
                QUEUE_RECORD_SCHEMA.names, ("2025-10-06 00:00:00", *values), strict=True
            )
        )
        for values in fields
    ]
    append_to_queue(create_df(spark, records, QUEUE_RECORD_SCHEMA), str(folder))
    assert_same_rows(read_with_python(folder), records)
    assert_same_rows(collect_rows(read_queue(spark, str(folder))), records)


def test_batch_append_rejects_queue_written_by_stream(spark, tmp_path):
    (tmp_path / COMMIT_LOG).mkdir()
    with pytest.raises(ValueError, match="A stream writes"):
        append_to_queue(create_df(spark, [], QUEUE_RECORD_SCHEMA), str(tmp_path))


def test_legacy_lines_are_repaired_only_when_safe(strained):
    # The malformed lines are synthetic.
    expected = {
        "2025-10-06 00:00:00,t,u,c,1.25E7,USD,shop,1.4": ("ok", 1.25e7, "shop", 1.4),
        '2025-10-06 00:00:00,t,u,c,-5,USD,"a, b",,n/a': (
            "repaired",
            -5.0,
            '"a, b",',
            None,
        ),
        "2025-10-06 00:00:00,,,,NaN,,, 1": ("ok", None, None, None),
        "2025-10-06 00:00:00,t,u,c,800.0,USD,torn": ("broken", None, None, None),
        "06/10/2025 00:00,t,u,c,800.0,USD,shop,1.2": ("broken", None, None, None),
        "": ("broken", None, None, None),
    }
    parsed = collect_rows(
        parse_queue_lines(
            create_df(
                strained, [{"queue_line": line} for line in expected], "label_queue"
            )
        )
    )
    assert {
        r["queue_line"]: (r["status"], r["amount"], r["merchant"], r["score"])
        for r in parsed
    } == expected
    assert {row["queued_at"] for row in parsed} == {START_TIME, None}


def test_catch_up_is_idempotent(spark, awkward_dir, tmp_path):
    queue_dir = tmp_path / "queue"
    appended = collect_rows(
        label_queue_catch_up(spark, awkward_dir, path=str(queue_dir))
    )
    stored = read_with_python(queue_dir)
    existing = run_sql(
        "SELECT tx_id FROM {{queue_lines}} WHERE tx_id IS NOT NULL", awkward_dir
    )
    assert appended
    assert_same_rows(
        stored, [{"tx_id": entry["tx_id"]} for entry in existing + appended]
    )

    assert (
        collect_rows(label_queue_catch_up(spark, awkward_dir, path=str(queue_dir)))
        == []
    )
    assert_same_rows(read_with_python(queue_dir), stored)


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "sample_dir"), ("strained", "awkward_dir")]
)
def test_audit_sample_draws_exact_quota_per_stratum(request, tmp_path, session, data):
    session, data_dir = map(request.getfixturevalue, (session, data))
    strata = {
        row["record_id"]: (row["received_date"], row["band"])
        for row in run_sql(AUDIT_CANDIDATES, data_dir)
    }
    sizes = Counter(strata.values())
    quotas = {
        stratum: math.ceil(size / (10 if stratum[1] == "near" else 100))
        for stratum, size in sizes.items()
    }

    sample = collect_rows(
        below_threshold_audit_sample(session, data_dir, path=str(tmp_path))
    )
    assert len(sample) == sum(quotas.values())
    assert (
        Counter(strata[record_id] for record_id in {row["record_id"] for row in sample})
        == quotas
    )
    for row in sample:
        stratum = strata[row["record_id"]]
        assert (row["received_date"], row["band"]) == stratum
        assert (row["stratum_size"], row["sample_size"]) == (
            sizes[stratum],
            quotas[stratum],
        )
    assert_same_rows(
        read_with_python(tmp_path), [{"tx_id": row["transaction_id"]} for row in sample]
    )


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [payment(n, amount=600.0) for n in range(4000)]
    verdicts = create_df(spark, [], "verdicts")

    def sample_record_ids(payments, seed):
        return {
            row["record_id"]
            for row in collect_rows(draw_audit_sample(payments, verdicts, seed))
        }

    sampled_ids = sample_record_ids(create_df(spark, rows, "transactions"), seed=1)
    assert sampled_ids == sample_record_ids(
        create_df(spark, rows[::-1], "transactions").repartition(3), seed=1
    )
    assert (
        len(
            sampled_ids
            & sample_record_ids(create_df(spark, rows, "transactions"), seed=2)
        )
        < 80
    )
    assert all(
        60 < count < 140
        for count in Counter(record_id // 1000 for record_id in sampled_ids).values()
    )


def test_apply_verdicts_is_idempotent(spark, awkward_dir):
    transactions, verdicts = read_tables(spark, awkward_dir, "transactions", "verdicts")
    labelled = apply_verdicts(transactions, verdicts)
    assert_same_rows(
        collect_rows(apply_verdicts(labelled, verdicts)), collect_rows(labelled)
    )


def test_unmatched_verdicts_are_written_separately(spark, tmp_path):
    transactions = create_df(
        spark,
        [payment(1, labels=["legit", "vip"]), payment(2, transaction_id=None)],
        "transactions",
    )
    rows = [
        make_verdict(1, "tx_1", True),
        make_verdict(2, "tx_1", None, at(days=1)),
        *[make_verdict(3, "unknown", False)] * 2,
    ]
    labelled = write_labelled_archive(
        transactions, create_df(spark, rows, "verdicts"), str(tmp_path)
    )
    assert collect_column_by_key(labelled, "record_id", "labels") == {
        1: ["vip", "fraud"],
        2: None,
    }
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/unmatched_verdicts")), rows[-1:]
    )
