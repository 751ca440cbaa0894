"""Test that streaming jobs match their SQL definitions regardless of batch boundaries, restarts and crashes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.streams import delete_last_commits, split_into_batches
from tests.support.tables import append_data_file
from txnrisk.catalog import jobs
from txnrisk.definitions import sql_definition
from txnrisk.operators.deliveries import ARRIVAL_ORDER, TOPIC_ORDER
from txnrisk.sources.batch_tables import BatchTable
from txnrisk.sources.queue_files import read_queue
from txnrisk.sources.tables import read_tables, stream_table
from txnrisk.sources.topics import JsonLinesTopic
from txnrisk.streaming import (
    alert_consumers,
    card_sessions,
    cooldown,
    live_tables,
    repeat_use,
    watchlist,
)
from txnrisk.streaming.alert_outcomes import AlertOutcomes
from txnrisk.streaming.runner import StreamJob


@dataclass(frozen=True)
class RestartCase:
    """`streams` maps each input to its arrival order columns (empty for any order). `tables` lists static inputs."""

    streams: Mapping[str, tuple[str, ...]]
    job: Callable[..., StreamJob]
    read: Callable[[SparkSession, str], DataFrame]
    tables: tuple[str, ...] = ()


def make_batch_table_reader(schema):
    return lambda spark, path: BatchTable(spark, path, schema).read()


def make_live_table_reader(table, path_suffix=""):
    return lambda spark, path: table.at(spark, path + path_suffix).read()


CASES = {
    "stream_alert_cooldown": RestartCase(
        {"transactions": ARRIVAL_ORDER},
        lambda df, path, checkpoints: cooldown.cooldown_job(
            df, JsonLinesTopic(f"{path}-sent"), path, checkpoints
        ),
        make_batch_table_reader(cooldown.DECISION),
    ),
    "stream_alert_verdict_join": RestartCase(
        {"alert_messages": (), "verdicts": ()},
        lambda alerts, verdicts, path, checkpoints: AlertOutcomes(
            alerts.sparkSession, path
        ).job(alerts, verdicts, checkpoints),
        lambda spark, path: AlertOutcomes(spark, path).read(),
    ),
    "stream_stateful_scoring": RestartCase(
        {"raw_messages": TOPIC_ORDER},
        repeat_use.repeat_use_job,
        make_batch_table_reader(repeat_use.RESCORED),
    ),
    "stream_known_fraud_cards": RestartCase(
        {"raw_messages": ()},
        lambda messages, archive, verdicts, *paths: watchlist.watchlist_job(
            messages, watchlist.find_fraud_cards(archive, verdicts), *paths
        ),
        make_batch_table_reader(watchlist.FLAGGED),
        tables=("transactions", "verdicts"),
    ),
    "stream_card_sessions": RestartCase(
        {"transactions": ()},
        card_sessions.card_sessions_job,
        lambda spark, path: card_sessions.session_table(spark, path).read(),
    ),
    "stream_dedup_alerts": RestartCase(
        {"alert_messages": TOPIC_ORDER},
        alert_consumers.first_alerts_job,
        make_batch_table_reader(alert_consumers.FIRST_ALERT),
    ),
    "stream_merchant_windows": RestartCase(
        {"transactions": ()},
        live_tables.merchant_windows_job,
        make_live_table_reader(live_tables.MERCHANT_WINDOWS),
    ),
    "stream_late_transactions": RestartCase(
        {"transactions": ()},
        live_tables.hourly_totals_job,
        make_live_table_reader(live_tables.HOURLY_TOTALS, "/totals"),
    ),
    "stream_user_profiles": RestartCase(
        {"transactions": ()},
        live_tables.user_profiles_job,
        make_live_table_reader(live_tables.USER_PROFILES),
    ),
    "stream_current_labels": RestartCase(
        {"verdicts": ()},
        live_tables.current_labels_job,
        make_live_table_reader(live_tables.CURRENT_LABELS),
    ),
    "stream_topic_health": RestartCase(
        {"raw_messages": ()},
        live_tables.topic_health_job,
        make_live_table_reader(live_tables.TOPIC_HEALTH),
    ),
    "alerts_to_label_queue": RestartCase(
        {"alert_messages": ()}, alert_consumers.queueing_job, read_queue
    ),
    "archive_alerts": RestartCase(
        {"alert_messages": ()},
        alert_consumers.archiving_job,
        lambda spark, path: spark.read.parquet(path),
    ),
}


def check_restarts(spark, awkward_dir, tmp_path_factory, name):
    case = CASES[name]
    work_dir = tmp_path_factory.mktemp(name)
    output = work_dir / "output"
    checkpoints = work_dir / "checkpoints"

    def append_and_run(*batch_indices):
        for table, order_by in case.streams.items():
            for batch_index in batch_indices:
                append_data_file(
                    work_dir, table, split_into_batches(table, 3, order_by)[batch_index]
                )
        streams = [
            stream_table(spark, work_dir, table, max_files=1) for table in case.streams
        ]
        return case.job(
            *streams,
            *read_tables(spark, awkward_dir, *case.tables),
            str(output),
            str(checkpoints),
        ).drain()

    assert append_and_run(0, 1).batches >= 2
    delete_last_commits(checkpoints)
    assert append_and_run(2).batches >= 2
    assert_same_rows(
        collect_rows(case.read(spark, str(output))),
        run_sql(sql_definition(jobs()[name]), awkward_dir),
    )


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_definition_after_batch_replay(
    side_by_side, strained, awkward_dir, tmp_path_factory, name
):
    side_by_side(partial(check_restarts, strained, awkward_dir, tmp_path_factory))
