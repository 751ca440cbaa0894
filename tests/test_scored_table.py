"""Tests for backfills, merges and compaction of the scored table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_column_by_key, collect_rows
from tests.support.streams import get_data_file_mtimes
from tests.support.tables import START_TIME, at, create_df, message, payment
from tests.support.work import counted_work
from txnrisk.archive import compaction
from txnrisk.archive.backfill import build_daily_table, read_daily_table, rescore_days
from txnrisk.archive.upsert import CurrentScores
from txnrisk.functions.scoring import Rules
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.sources.synthetic import generate_transactions


def test_rescore_overwrites_only_target_partitions_and_is_idempotent(
    strained, tmp_path
):
    timestamps = [
        at(microseconds=-1),
        at(),
        at(days=2, microseconds=-1),
        at(days=2),
        None,
    ]
    archive_df = create_df(
        strained,
        [payment(n, amount=650.0, ts=ts) for n, ts in enumerate(timestamps)],
        "transactions",
    )
    table_dir = tmp_path / "table"
    build_daily_table(archive_df, str(table_dir))
    initial_mtimes = get_data_file_mtimes(table_dir)
    for _ in range(2):
        rescore_days(
            archive_df,
            str(table_dir),
            START_TIME.date(),
            at(days=1).date(),
            Rules(large_above=600.0),
        )
        scores = collect_column_by_key(
            read_daily_table(strained, str(table_dir)), "record_id", "score"
        )
        assert scores == {0: 0.65, 1: 1.05, 2: 1.05, 3: 0.65, 4: 0.65}
    assert len(initial_mtimes.items() & get_data_file_mtimes(table_dir).items()) == 3


def test_rescore_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        rescore_days(
            create_df(spark, [], "transactions"),
            str(tmp_path),
            at(days=1).date(),
            START_TIME.date(),
            Rules(),
        )


@pytest.fixture
def current(spark, tmp_path):
    table = CurrentScores(spark, f"{tmp_path}/current")
    table.merge_archive(
        create_df(
            spark,
            [payment(n, received_at=at(seconds=5)) for n in (1, 2, 3)],
            "transactions",
        )
    )
    return table


def test_merge_messages_is_idempotent(spark, current):
    id_pairs = [(4, "tx_1"), (5, "tx_2"), (6, "tx_new"), (7, "")]
    messages_df = create_df(
        spark,
        [message(n, {"transaction_id": tx_id, "amount": 900}) for n, tx_id in id_pairs],
        "raw_messages",
    )
    current.merge_messages(messages_df)
    expected_actions = {
        "tx_1": "kept",
        "tx_2": "updated",
        "tx_3": "kept",
        "tx_new": "inserted",
    }
    assert (
        collect_column_by_key(current.read(), "transaction_id", "action")
        == expected_actions
    )
    merged_rows = collect_rows(current.read().drop("action", "ingest_ts"))
    current.merge_messages(messages_df)
    assert_same_rows(collect_rows(current.read()), merged_rows)


def test_failed_merge_leaves_table_unchanged(spark, current):
    initial_rows = collect_rows(current.read())
    updates_df = create_df(spark, [payment(1, received_at=at(days=1))], "transactions")
    with pytest.raises(PySparkException, match="store_A"):
        current.merge_archive(
            updates_df.withColumn(
                "merchant", F.raise_error(F.col("merchant")).cast("string")
            )
        )
    assert_same_rows(collect_rows(current.read()), initial_rows)


def session_with_broadcast_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


def numbered_payments(spark, start, end):
    return create_df(spark, map(payment, range(start, end)), "transactions")


def test_large_merge_scans_input_once(spark, tmp_path):
    session = session_with_broadcast_threshold(spark, "-1")
    table = CurrentScores(session, str(tmp_path))
    table.merge_archive(numbered_payments(session, 0, 1_000))
    with counted_work(session) as metrics:
        table.merge_archive(numbered_payments(session, 500, 20_500))
    assert 21_000 <= metrics["rows_read"] < 40_000
    action_counts = collect_column_by_key(
        table.read().groupBy("action").count(), "action", "count"
    )
    assert action_counts == {"kept": 500, "updated": 500, "inserted": 19_500}


def test_small_merge_does_not_shuffle_target_table(spark, tmp_path):
    session = session_with_broadcast_threshold(spark, "16k")
    table = CurrentScores(session, str(tmp_path))
    table.merge_archive(numbered_payments(session, 0, 20_000))
    with counted_work(session) as metrics:
        table.merge_archive(numbered_payments(session, 19_000, 21_000))
    assert metrics["rows_shuffled"] < 10_000


def test_read_scans_inserted_rows_once_without_shuffling_them(spark, tmp_path):
    session = session_with_broadcast_threshold(spark, "-1")
    table = CurrentScores(session, str(tmp_path))
    table.merge_archive(numbered_payments(session, 0, 1_000))
    table.merge_archive(numbered_payments(session, 500, 5_500))
    with counted_work(session) as metrics:
        assert len(collect_rows(table.read())) == 5_500
    assert metrics == {"rows_read": 1_000 + 5_000 + 500, "rows_shuffled": 1_000 + 500}


def test_data_files_are_sorted_by_transaction_id(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = CurrentScores(session, str(tmp_path))
    table.merge_archive(numbered_payments(session, 0, 1_000))
    table.merge_archive(numbered_payments(session, 500, 1_500))
    ids_per_file = [
        pq.ParquetFile(tmp_path / path).read()["transaction_id"].to_pylist()
        for path in get_data_file_mtimes(tmp_path)
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)


def test_replacing_row_with_null_received_at_counts_as_insert(spark, tmp_path):
    table = CurrentScores(spark, str(tmp_path))
    table.merge_archive(
        create_df(spark, [payment(1, received_at=None), payment(2)], "transactions")
    )
    updates = [payment(1, amount=7.0), payment(2, amount=7.0, received_at=None)]
    table.merge_archive(create_df(spark, updates, "transactions"))
    assert collect_column_by_key(table.read(), "transaction_id", "action") == {
        "tx_1": "inserted",
        "tx_2": "kept",
    }
    assert collect_column_by_key(table.read(), "transaction_id", "amount") == {
        "tx_1": 7.0,
        "tx_2": 50.0,
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_handles_edge_cases_with_and_without_broadcast(
    spark, tmp_path, broadcast_limit
):
    session = session_with_broadcast_threshold(spark, broadcast_limit)
    table = CurrentScores(session, str(tmp_path))
    archive_rows = [payment(n, received_at=at(seconds=2)) for n in (1, 1, 2, 3)] + [
        payment(4, transaction_id=None)
    ]
    table.merge_archive(create_df(session, archive_rows, "transactions"))
    table.merge_messages(create_df(session, [], "raw_messages"))
    # Synthetic cases: a stale message, a correction, missing IDs and fields, and a truncated payload.
    cases = [
        ("tx_1", 1),
        ("tx_2", 2),
        ("tx_2", 3),
        ("tx_3", None),
        ("tx_new", 4),
        ("", 5),
        (None, 6),
    ]
    payloads = [
        *({"transaction_id": tx_id, "amount": amount} for tx_id, amount in cases),
        '{"transaction_id": "tx_1"',
        None,
    ]
    messages = [message(n, payload) for n, payload in enumerate(payloads)]
    table.merge_messages(create_df(session, messages * 2, "raw_messages"))
    assert sorted(
        map(tuple, table.read().select("transaction_id", "amount", "action").collect())
    ) == [
        ("tx_1", 50.0, "kept"),
        ("tx_2", 3.0, "updated"),
        ("tx_3", None, "updated"),
        ("tx_new", 4.0, "inserted"),
    ]


@pytest.fixture(scope="module")
def small_files(spark, tmp_path_factory):
    """Write a high-volume date (one third duplicates of one row), a low-volume date and a null-timestamp row."""
    path = str(tmp_path_factory.mktemp("small_files") / "table")
    high_volume_df = to_scored_rows(
        generate_transactions(spark, 30_000), as_of=START_TIME
    )
    duplicates_df = (
        high_volume_df.limit(1)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(15_000))))
        .drop("copy")
    )
    low_volume_df = to_scored_rows(
        create_df(spark, [payment(1), payment(2), payment(3, ts=None)], "transactions"),
        as_of=START_TIME,
    )
    high_volume_df.union(duplicates_df).union(low_volume_df).write.parquet(path)
    return path


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, small_files, tmp_path
):
    source_df = spark.read.parquet(small_files)
    compacted_df = compaction.compact(
        spark, small_files, f"{tmp_path}/table", target_file_bytes=1
    ).drop("event_date")
    assert compacted_df.count() == source_df.count()
    assert compacted_df.exceptAll(source_df).isEmpty()
    file_counts = Counter(
        path.parent.name.removeprefix("event_date=")
        for path in get_data_file_mtimes(tmp_path / "table")
    )
    assert file_counts.pop("2025-11-01") == 5
    assert list(file_counts.values()) == [1, 1]


def test_compaction_does_not_publish_on_row_count_mismatch(
    spark, small_files, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        compaction,
        "one_task_per_file",
        lambda df, *_: df.filter("transaction_id != 'tx_3'"),
    )
    with pytest.raises(compaction.CompactionMismatchError, match="off by -1"):
        compaction.compact(spark, small_files, f"{tmp_path}/table")
    assert not (tmp_path / "table").exists()
