"""End-to-end tests for every CLI command, from argument parsing to output files."""

import shlex
from datetime import UTC, datetime
from functools import partial

import pytest

from tests.support.awkward import awkward_tables
from tests.support.compare import assert_same_rows, collect_column_by_key, collect_rows
from txnrisk import cli
from txnrisk.catalog import jobs
from txnrisk.sources.queue_files import read_queue
from txnrisk.sources.tables import read_table

STREAM_ARGS = (
    "--output {out}/result --checkpoints {out}/checkpoints --drain --source {data}/"
)
CONSUMER_ARGS = "--starting earliest " + STREAM_ARGS
# Command name -> command lines to run in order. The last one writes data files to {out}/result.
COMMANDS = {
    "serve": [
        "retrain --data {data} --cutoff 2025-10-13 --model messages --output {out}/trained",
        "serve --model {out}/trained/model " + CONSUMER_ARGS + "raw_messages.parquet",
    ],
    "learn-online": [
        "learn-online --data {data} --models {out}/models "
        + CONSUMER_ARGS
        + "raw_messages.parquet"
    ],
    "throttle-alerts": [
        "throttle-alerts --alerts {out}/alerts " + STREAM_ARGS + "transactions.parquet"
    ],
    "pair-verdicts": [
        "pair-verdicts --alerts {data}/alert_messages.parquet "
        + STREAM_ARGS
        + "verdicts.parquet"
    ],
    "watch-cards": [
        "watch-cards --data {data} " + CONSUMER_ARGS + "raw_messages.parquet"
    ],
    "run": [
        "run review_worklist --data {data} --as-of 2025-11-02T00:00+02:00 --output {out}/result"
    ],
    "publish-scored": [
        "publish-scored --large-above 600 " + CONSUMER_ARGS + "raw_messages.parquet"
    ],
    "publish": [
        "publish --data {data} --topic {out}/result --checkpoints {out}/checkpoints"
    ],
    "upsert": [
        "upsert --data {data} --output {out}/result",
        "upsert --source {data}/raw_messages.parquet --output {out}/result",
    ],
    "compact": [
        "run score_transactions --data {data} --output {out}/scored",
        "compact --source {out}/scored --output {out}/result",
    ],
    **{
        name: [f"{name} {CONSUMER_ARGS}alert_messages.parquet"]
        for name in cli.TOPIC_CONSUMERS
    },
    **{
        name: [f"{name} {STREAM_ARGS}{table}.parquet"]
        for name, (table, _) in cli.TABLE_CONSUMERS.items()
    },
}


def run(command, **dirs):
    cli.main([arg.format(**dirs) for arg in shlex.split(command)])


def check_command(data_dir, tmp_path_factory, name):
    output_dir = tmp_path_factory.mktemp(name)
    for command in COMMANDS[name]:
        run(command, data=data_dir, out=output_dir)
    assert list((output_dir / "result").rglob("part-*"))


@pytest.mark.parametrize("name", COMMANDS)
def test_command_writes_output(side_by_side, awkward_dir, tmp_path_factory, name):
    side_by_side(partial(check_command, awkward_dir, tmp_path_factory))


def test_generated_payments_reach_the_label_queue(spark, tmp_path):
    run(
        "generate --topic {out}/raw --checkpoints {out}/checkpoints --rate 0 --total 300",
        out=tmp_path,
    )
    run(
        "score --source {out}/raw --starting earliest --output {out}/scored --alerts {out}/alerts --queue {out}/queue "
        "--checkpoints {out}/checkpoints --alert-threshold 1.2 --run-id first --drain --run-seconds 120",
        out=tmp_path,
    )
    scores = collect_column_by_key(
        spark.read.parquet(f"{tmp_path}/scored/first"), "transaction_id", "score"
    )
    queued_scores = collect_column_by_key(
        read_queue(spark, f"{tmp_path}/queue/first"), "tx_id", "score"
    )
    assert len(scores) == 300 > len(queued_scores) > 0
    assert queued_scores == {
        tx_id: str(score) for tx_id, score in scores.items() if score >= 1.2
    }


def test_streaming_commands_populate_batch_job_input_tables(spark, tmp_path):
    run(
        "generate --topic {out}/raw --checkpoints {out}/checkpoints --rate 0 --total 300",
        out=tmp_path,
    )
    for command in (
        "archive-payments --output {out}/transactions.parquet",
        "land --output {out}/raw_messages.parquet",
        "score --output {out}/scored --run-log {out}/scorer_runs.parquet",
    ):
        run(
            command
            + " --source {out}/raw --starting earliest --checkpoints {out}/checkpoints --drain",
            out=tmp_path,
        )
    assert (
        len(
            collect_column_by_key(
                jobs()["score_transactions"](spark, tmp_path), "record_id", "score"
            )
        )
        == 300
    )
    # All messages count as missed because they were sent before the only logged run started.
    assert (
        sum(
            collect_column_by_key(
                jobs()["run_coverage_gaps"](spark, tmp_path),
                "hour_start",
                "missed_count",
            ).values()
        )
        == 300
    )
    assert (
        read_table(spark, tmp_path, "scorer_runs").filter("run_seconds > 0").count()
        == 1
    )


def test_duplicate_messages_are_archived_separately_and_alert_once(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "lines").write_text(
        '{"transaction_id": "a", "card_id": "card_1", "amount": 900}\n' * 3
    )
    for command in (
        "archive-payments --source {out}/raw --starting earliest --output {out}/archive",
        "throttle-alerts --source {out}/archive --alerts {out}/sent --output {out}/decisions",
    ):
        run(command + " --checkpoints {out}/checkpoints --drain", out=tmp_path)
    assert (
        len(
            collect_column_by_key(
                spark.read.parquet(f"{tmp_path}/archive"), "record_id", "amount"
            )
        )
        == 3
    )
    assert spark.read.text(f"{tmp_path}/sent").count() == 1


def test_stream_catch_up_audit_review_and_retraining_share_one_queue(
    spark, sample_dir, tmp_path
):
    queue_sizes = [0]
    dirs = {"data": sample_dir, "out": tmp_path}
    for command in (
        "score --alerts {out}/alerts --queue {out}/queue --no-preview "
        + CONSUMER_ARGS
        + "raw_messages.parquet",
        "run label_queue_catch_up --data {data} --path {out}/queue",
        "run below_threshold_audit_sample --data {data} --path {out}/queue --as-of 2025-10-01",
    ):
        run(command, **dirs)
        queue_sizes.append(
            read_queue(spark, f"{tmp_path}/queue")
            .filter("tx_id != ''")
            .select("tx_id")
            .distinct()
            .count()
        )
    assert queue_sizes == sorted(set(queue_sizes))

    run(
        "run review_worklist --data {data} --queue {out}/queue --output {out}/worklist",
        **dirs,
    )
    labeled_df = (
        read_table(spark, sample_dir, "verdicts")
        .dropna(subset="is_fraud")
        .select("transaction_id")
    )
    pending_df = (
        read_queue(spark, f"{tmp_path}/queue")
        .filter("tx_id != ''")
        .select("tx_id")
        .subtract(labeled_df)
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/worklist")),
        collect_rows(pending_df),
    )

    retrain_command = "run retrain_from_label_queue --data {data} --queue {out}/queue --cutoff 2025-11-01 --output {out}/rated"
    run(retrain_command, **dirs)
    assert (
        0.9 * queue_sizes[2]
        < spark.read.parquet(f"{tmp_path}/rated").count()
        <= queue_sizes[2]
    )


def test_backfill_applies_date_range_and_rule_arguments(spark, awkward_dir, tmp_path):
    for options in ("", "--days 2025-10-01 2025-10-01 --large-above 600"):
        run(
            "backfill --data {data} --output {out}/table " + options,
            data=awkward_dir,
            out=tmp_path,
        )
    backfilled_df = spark.read.parquet(f"{tmp_path}/table")
    assert backfilled_df.count() == len(awkward_tables()["transactions"])
    thresholds = collect_column_by_key(
        backfilled_df.select("event_date", "large_above").distinct(),
        "event_date",
        "large_above",
    )
    assert [str(day) for day, threshold in thresholds.items() if threshold == 600] == [
        "2025-10-01"
    ]


def test_ingest_timestamp_defaults_to_current_time(spark, awkward_dir, tmp_path):
    started_at = datetime.now(UTC)
    run(
        "run alert_rows --data {data} --output {out}/alerts",
        data=awkward_dir,
        out=tmp_path,
    )
    (ingest_ts,) = set(
        collect_column_by_key(
            spark.read.parquet(f"{tmp_path}/alerts"), "record_id", "ingest_ts"
        ).values()
    )
    assert started_at <= ingest_ts <= datetime.now(UTC)


def test_list_command_describes_every_job(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys()


@pytest.mark.parametrize(
    "line",
    [
        "run no_such_job --data {out}",
        "run score_drift --data {out} --seed 1",
        "publish --data {out} --topic {out}/landed.parquet",
    ],
)
def test_rejects_invalid_arguments(spark, tmp_path, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line, out=tmp_path)
    assert exc_info.value.code
