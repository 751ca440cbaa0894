"""Tests for the streaming scorer: restarts, starting offsets, run IDs, timeouts and output failures."""

import re
import threading
import time
from dataclasses import dataclass, field, replace
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_column_by_key, collect_rows
from tests.support.streams import get_data_file_mtimes, delete_last_commits
from tests.support.tables import append_data_file, message
from txnrisk.functions.scoring import Rules
from txnrisk.sources.queue_files import read_queue
from txnrisk.sources.topics import JsonLinesTopic, KafkaTopic, LandedTopic
from txnrisk.streaming.alert_consumers import queueing_job, scoring_and_queueing_job
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.positions import build_job_from_position
from txnrisk.streaming.runner import (
    OutputFailedError,
    RunReport,
    StreamJob,
    new_run_id,
    run_until_drained,
)
from txnrisk.streaming.scorer import Scorer

LONG_NAME = "a merchant whose name is far longer than twenty characters"


class FailingTopic(JsonLinesTopic):
    """A topic whose write tasks fail."""

    def stream_writer(self, messages_df):
        return super().stream_writer(
            messages_df.withColumn("value", F.raise_error("unreachable").cast("string"))
        )


@dataclass(frozen=True)
class FakeBroker(KafkaTopic):
    """A file-backed fake Kafka topic that records the starting offsets each consumer requests."""

    positions: list[str] = field(default_factory=list)

    def stream(self, spark, starting="earliest"):
        self.positions.append(self.read_options(starting)["startingOffsets"])
        return JsonLinesTopic(self.name).stream(spark)

    def stream_writer(self, messages_df):
        return JsonLinesTopic(self.name).stream_writer(messages_df)


@pytest.fixture
def send(tmp_path):
    """Return a function that appends one file of messages. Odd message IDs trigger alerts."""

    def send_messages(message_ids):
        payloads = {
            n: {
                "transaction_id": f"tx_{n}",
                "amount": 100 + n % 2 * 800,
                "merchant": LONG_NAME,
            }
            for n in message_ids
        }
        append_data_file(
            tmp_path,
            "raw_messages",
            [message(n, payload) for n, payload in payloads.items()],
        )

    return send_messages


@pytest.fixture
def scorer(spark, tmp_path):
    return Scorer(
        spark,
        LandedTopic.in_data_folder(tmp_path, "raw_messages", max_per_batch=1),
        f"{tmp_path}/scored",
        f"{tmp_path}/checkpoints",
        JsonLinesTopic(f"{tmp_path}/alerts"),
        starting="earliest",
        carry=["message_id"],
    )


def assert_scored_once(scorer, message_ids):
    alert_counts = collect_column_by_key(
        scorer.stored_rows_with_alert_counts(), "message_id", "times_alerted"
    )
    assert alert_counts == {n: n % 2 for n in message_ids}


@pytest.mark.parametrize("direct", [False, True])
def test_processes_messages_exactly_once_after_crash(scorer, send, tmp_path, direct):
    scorer = replace(scorer, direct=direct)
    send(range(4))
    scorer.job().drain()
    initial_mtimes = get_data_file_mtimes(tmp_path / "scored")
    delete_last_commits(tmp_path / "checkpoints")
    send(range(4, 8))
    scorer.job().drain()
    assert_scored_once(scorer, range(8))
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path / "scored").items()
    assert scorer.job().drain().batches == 0


def test_all_pipeline_stages_resume_from_checkpoints(spark, scorer, send, tmp_path):
    for message_ids in (range(4), range(4, 8)):
        send(message_ids)
        scoring_and_queueing_job(scorer, f"{tmp_path}/queue").drain()
        delete_last_commits(tmp_path / "checkpoints")
    queue_df = read_queue(spark, f"{tmp_path}/queue")
    assert collect_column_by_key(queue_df, "tx_id", "score") == {
        f"tx_{n}": "1.3" for n in (1, 3, 5, 7)
    }
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row["queued_at"])
        for row in collect_rows(queue_df)
    )


def test_alert_ingest_ts_matches_stored_row(scorer, send):
    send([1])
    start_time = time.time()
    scorer.job().drain()
    (stored_row,), (alert,) = collect_rows(scorer.stored_rows()), collect_rows(
        scorer.published_alerts()
    )
    assert stored_row["ingest_ts"] == alert["ingest_ts"]
    assert start_time <= stored_row["ingest_ts"].timestamp() <= time.time()


def test_alert_threshold_controls_published_alerts(scorer, send):
    send(range(4))
    scorer = replace(scorer, rules=Rules(alert_threshold=0.1))
    scorer.job().drain()
    assert scorer.published_alerts().count() == 4


def test_preview_shows_five_untruncated_alerts(scorer, send, capsys):
    send(range(20))
    replace(scorer, preview=True).job().drain()
    preview_lines = [
        line for line in capsys.readouterr().out.splitlines() if "tx_" in line
    ]
    assert len(preview_lines) == 5
    assert all(LONG_NAME in line and "|1.3" in line for line in preview_lines)


def test_latest_skips_backlog_only_on_first_start(scorer, send):
    scorer = replace(scorer, starting="latest")
    send(range(4))
    scorer.job().drain()
    send(range(4, 8))
    scorer.job().drain()
    assert_scored_once(scorer, range(4, 8))


def test_latest_on_empty_topic_does_not_skip_new_messages(scorer, send, tmp_path):
    scorer = replace(scorer, starting="latest")
    (tmp_path / "raw_messages.parquet").mkdir()
    scorer.job().drain()
    send(range(4))
    scorer.job().drain()
    assert_scored_once(scorer, range(4))


def test_new_file_topic_consumer_starts_at_latest_offset(spark, scorer, send, tmp_path):
    build_queueing_job = partial(
        queueing_job, queue_path=f"{tmp_path}/queue", checkpoints=scorer.checkpoints
    )
    for message_ids in (range(4), range(4, 8)):
        send(message_ids)
        scorer.job().drain()
        build_job_from_position(
            spark, scorer.alerts, "latest", build_queueing_job
        ).drain()
    assert collect_column_by_key(
        read_queue(spark, f"{tmp_path}/queue"), "tx_id", "score"
    ) == {"tx_5": "1.3", "tx_7": "1.3"}


def test_latest_does_not_override_checkpoint_from_another_command(
    spark, scorer, send, tmp_path
):
    build_queueing_job = partial(
        queueing_job, queue_path=f"{tmp_path}/queue", checkpoints=scorer.checkpoints
    )
    send(range(6))
    scorer.job().then(build_queueing_job(scorer.alerts.stream(spark))).drain()
    send(range(6, 14))
    scorer.job().drain()
    build_job_from_position(spark, scorer.alerts, "latest", build_queueing_job).drain()
    assert read_queue(spark, f"{tmp_path}/queue").count() == 7


@pytest.mark.parametrize("skipped_before_the_crash", [False, True])
def test_crash_while_skipping_backlog_does_not_skip_new_messages(
    scorer, send, monkeypatch, skipped_before_the_crash
):
    scorer = replace(scorer, starting="latest")
    original_drain = StreamJob.drain

    def simulate_crash(job):
        if skipped_before_the_crash:
            original_drain(job)
        raise KeyboardInterrupt

    send(range(4))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StreamJob, "drain", simulate_crash)
        scorer.job()
    send(range(4, 8))
    scorer.job().drain()
    assert_scored_once(scorer, range(4, 8))


def test_kafka_consumer_checkpoints_latest_offset_before_scoring(
    scorer, send, tmp_path
):
    send(range(4))
    (tmp_path / "broker").mkdir()
    (tmp_path / "broker" / "history").write_text("{}\n")
    broker = FakeBroker("nowhere:9092", f"{tmp_path}/broker")
    scoring_and_queueing_job(
        replace(scorer, alerts=broker, run_id="second"), f"{tmp_path}/queue"
    )
    assert broker.positions == ["latest"]
    assert [
        offset_log.parts[-4]
        for offset_log in tmp_path.glob("checkpoints/*/second/offsets/0")
    ] == ["label_queue"]


def test_runs_with_distinct_ids_are_isolated(scorer, send, tmp_path):
    send(range(4))
    first_run, second_run = (replace(scorer, run_id=new_run_id()) for _ in range(2))
    assert re.fullmatch(r"\d{10}-[0-9a-f]{6}", first_run.run_id)
    first_run.job().drain()
    initial_mtimes = get_data_file_mtimes(tmp_path / "scored" / first_run.run_id)
    second_run.job().drain()
    first_run.job().drain()
    assert (
        get_data_file_mtimes(tmp_path / "scored" / first_run.run_id) == initial_mtimes
    )
    for run in (first_run, second_run):
        assert_scored_once(run, range(4))
        assert (tmp_path / "checkpoints" / "alerts" / run.run_id / "offsets").is_dir()


def test_rejects_new_checkpoint_for_existing_table(scorer, send, tmp_path):
    send(range(4))
    scorer.job().drain()
    with pytest.raises(ValueError, match="already holds data"):
        replace(scorer, checkpoints=f"{tmp_path}/other").job().drain()


@pytest.mark.parametrize("run", [StreamJob.run, StreamJob.drain])
def test_failed_output_stops_all_queries_and_recovers_on_restart(
    spark, scorer, send, run
):
    send(range(4))
    with pytest.raises(OutputFailedError) as exc_info:
        run(
            replace(scorer, alerts=FailingTopic(scorer.alerts.path)).job(),
            run_seconds=120,
        )
    assert exc_info.value.output == "alerts"
    assert not spark.streams.active
    scorer.job().drain()
    assert_scored_once(scorer, range(4))


def test_timeout_is_shared_across_outputs(spark, tmp_path):
    rate_df = spark.readStream.format("rate").load()
    outputs = OutputFactory(f"{tmp_path}/checkpoints")
    job = StreamJob.fan_out(
        spark, *(outputs.table(name, rate_df, f"{tmp_path}/{name}") for name in "abcd")
    )
    start_time = time.monotonic()
    assert not job.run(run_seconds=3).finished
    assert 3 <= time.monotonic() - start_time < 9
    assert not spark.streams.active


def test_stop_cancels_spark_jobs_without_interrupting_commit(spark, tmp_path):
    completed_steps = []
    commit_started = threading.Event()

    def process_slow_batch(batch_df, batch_id):
        commit_started.set()
        spark._jvm.Thread.sleep(1500)
        completed_steps.append("committed")
        batch_df.sparkSession.range(10**15).agg(F.max(F.xxhash64("id"))).first()
        completed_steps.append("computed")

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    with StreamJob.fan_out(
        spark, OutputFactory(str(tmp_path)).batches("slow", rate_df, process_slow_batch)
    ).started():
        assert commit_started.wait(60)
    assert completed_steps == ["committed"]
    assert not spark.streams.active


def test_trigger_interval_limits_batch_frequency(spark, tmp_path):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    job = StreamJob.fan_out(
        spark,
        OutputFactory(f"{tmp_path}/checkpoints").table(
            "ticks", rate_df, f"{tmp_path}/ticks"
        ),
    )
    assert job.every(3600).run(run_seconds=3).batches <= 2


def test_stores_messages_exactly_once_across_timed_out_runs(scorer, send):
    for start_id in range(0, 12, 4):
        send(range(start_id, start_id + 4))
    finished = [
        scorer.job().drain(run_seconds).finished
        for run_seconds in (0.05, 0.2, 0.4, 0.8, 1.6, None)
    ]
    assert finished[-1] and not finished[0]
    assert_scored_once(scorer, range(12))


def test_timeout_is_unchanged_after_run_without_progress():
    timeouts = []

    def fake_drain(run_seconds):
        timeouts.append(run_seconds)
        return RunReport(finished=len(timeouts) == 4, batches=0)

    assert run_until_drained(lambda _: SimpleNamespace(drain=fake_drain), 15) == 4
    assert timeouts == [15] * 4


def test_oversized_file_is_split_across_batches_in_both_stages(
    spark, scorer, send, tmp_path
):
    send(range(4000))
    send(range(4000, 4002))
    max_bytes = (
        max(
            path.stat().st_size
            for path in (tmp_path / "raw_messages.parquet").iterdir()
        )
        // 3
    )
    unsplit_topic = LandedTopic(scorer.source.path, max_batch_bytes=max_bytes)
    scorer = replace(
        scorer,
        source=unsplit_topic.in_small_files(spark, max_bytes, f"{tmp_path}/pieces"),
        max_batch_bytes=1,
    )
    run_until_drained(lambda _: scorer.job(), run_seconds=5)
    assert_scored_once(scorer, range(4002))
    assert all(
        (tmp_path / "checkpoints" / stage / "commits" / "2").exists()
        for stage in ("scored", "alerts")
    )
