"""Streaming scorer: decode, score and store every message on the transaction topic, and publish alerts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import STANDARD_RULES, Rules
from txnrisk.operators.alerts import (
    decode_published_alerts,
    to_alert_messages,
    to_alerts,
)
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.plans.scratch import new_scratch_path
from txnrisk.schemas import (
    INT,
    MESSAGE_SCHEMA,
    SCORED_SCHEMA,
    build_schema,
    select_fields,
)
from txnrisk.sources.tables import stream_files
from txnrisk.sources.topics import (
    JsonLinesTopic,
    LandedTopic,
    Position,
    Topic,
    WritableTopic,
)
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.positions import build_job_from_position
from txnrisk.streaming.runner import (
    StreamJob,
    max_batch_bytes_for_run,
    new_run_id,
    max_task_bytes_for_run,
    run_until_drained,
)


@dataclass(frozen=True)
class Scorer:
    """Configuration for a streaming scoring job.

    Attributes:
        alerts: Topic to publish alerts to. If None, transactions are only stored.
        starting: Starting position in the source. Ignored once a checkpoint exists.
        run_id: Isolates the run in its own checkpoint and output directories.
        run_number: Stored with each row to identify which of several short runs wrote it.
        carry: Message columns, such as `message_id`, to pass through to both outputs.
        direct: Have each output read and score the topic independently. Alerts arrive one micro-batch sooner, but
            each message is parsed once per output and the alert's `ingest_ts` differs from the stored one.
        preview: Print a few alerts per batch, or scored rows if there is no alert topic.
        max_batch_bytes: Maximum bytes read from the scored table per alert micro-batch. The source has its own limit.
    """

    spark: SparkSession
    source: Topic
    scored_path: str
    checkpoints: str
    alerts: WritableTopic | None = None
    rules: Rules = STANDARD_RULES
    starting: Position = "latest"
    run_id: str | None = None
    run_number: int | None = None
    carry: Sequence[str] = ()
    direct: bool = False
    preview: bool = False
    max_batch_bytes: int | None = None

    def job(self) -> StreamJob:
        """Build the streaming job for this scorer's outputs."""
        return build_job_from_position(
            self.spark, self.source, self.starting, self._job
        )

    def stored_rows(self) -> DataFrame:
        run_number_schema = (
            build_schema() if self.run_number is None else build_schema(run_number=INT)
        )
        return self.spark.read.schema(
            build_schema(
                select_fields(MESSAGE_SCHEMA, *self.carry),
                SCORED_SCHEMA,
                run_number_schema,
            )
        ).parquet(self._table_path)

    def published_alerts(self) -> DataFrame:
        return decode_published_alerts(self.alert_topic.read(self.spark), self.carry)

    def stored_rows_with_alert_counts(self) -> DataFrame:
        """Return stored rows with `times_alerted` to reconcile the two outputs. Requires `message_id` in `carry`."""
        alert_counts = (
            self.published_alerts()
            .groupBy("message_id")
            .agg(F.count("*").alias("times_alerted"))
        )
        return (
            self.stored_rows()
            .join(alert_counts, "message_id", "left")
            .fillna({"times_alerted": 0})
        )

    def copies_per_output(self) -> DataFrame:
        """Count the occurrences of each message per `sink`. Requires `message_id` in `carry`."""
        outputs = {"scored": self.stored_rows(), "alerts": self.published_alerts()}
        sink_dfs = (
            df.select(F.lit(name).alias("sink"), "message_id", "score")
            for name, df in outputs.items()
        )
        return (
            reduce(DataFrame.union, sink_dfs)
            .groupBy("sink", "message_id", "score")
            .agg(F.count("*").alias("copies"))
        )

    @property
    def alert_topic(self) -> WritableTopic:
        return self.alerts.for_run(self.run_id) if self.run_id else self.alerts

    def _job(self, messages: DataFrame) -> StreamJob:
        scored = to_scored_rows(decode_messages(messages), self.rules, carry=self.carry)
        if self.run_number is not None:
            scored = scored.withColumn("run_number", F.lit(self.run_number))
        table_output = self._outputs.table("scored", scored, self._table_path)

        df, other_outputs = scored, []
        if not self.direct:
            df = stream_files(
                self.spark,
                self._table_path,
                scored.schema,
                max_bytes=self.max_batch_bytes,
            )
        if self.alerts:
            df = to_alerts(df, self.rules, self.carry)
            other_outputs.append(
                self._outputs.topic("alerts", to_alert_messages(df), self.alert_topic)
            )
        if self.preview:
            other_outputs.append(self._outputs.preview(df))
        return StreamJob(
            self.spark,
            (
                [[table_output, *other_outputs]]
                if self.direct
                else [[table_output], other_outputs]
            ),
        )

    @property
    def _outputs(self) -> OutputFactory:
        return OutputFactory(self.checkpoints, self.run_id)

    @property
    def _table_path(self) -> str:
        return f"{self.scored_path}/{self.run_id}" if self.run_id else self.scored_path


def build_replay_scorer(spark: SparkSession, data_dir: str, **overrides) -> Scorer:
    """Build a scorer that replays the transaction topic in `data_dir` from the start into a new scratch directory."""
    root = new_scratch_path(spark, "scorer")
    source = LandedTopic.in_data_folder(data_dir, "raw_messages")
    alerts = JsonLinesTopic(f"{root}/alerts")
    scorer = Scorer(
        spark,
        source,
        f"{root}/scored",
        f"{root}/checkpoints",
        alerts,
        starting="earliest",
    )
    return replace(scorer, **overrides)


def score_and_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic into the scored table, one row per message. Malformed messages score 0."""
    scorer = build_replay_scorer(spark, data_dir, alerts=None, preview=True)
    scorer.job().drain()
    return scorer.stored_rows()


def score_and_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store the transaction topic, and return the published JSON alerts."""
    scorer = build_replay_scorer(spark, data_dir, preview=True)
    scorer.job().drain()
    return scorer.published_alerts()


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to the table and the alert topic in parallel for the lowest latency, then reconcile the two outputs."""
    scorer = build_replay_scorer(spark, data_dir, carry=["message_id"], direct=True)
    scorer.job().drain()
    return scorer.stored_rows_with_alert_counts().select(
        "message_id", "transaction_id", "score", "times_alerted"
    )


def timeboxed_scoring_runs(
    spark: SparkSession, data_dir: str, run_seconds: float = 15
) -> DataFrame:
    """Drain the topic in time-boxed runs that share checkpoints, and report which run stored each message.

    Both stages size their batches so that several fit within a run. Oversized files are split before the first run.
    """
    batch_bytes = max_batch_bytes_for_run(spark, run_seconds)
    topic = replace(
        LandedTopic.in_data_folder(data_dir, "raw_messages"),
        max_batch_bytes=batch_bytes,
    )
    source = topic.in_small_files(
        spark,
        max_task_bytes_for_run(run_seconds),
        new_scratch_path(spark, "topic-pieces"),
    )
    scorer = build_replay_scorer(
        spark,
        data_dir,
        source=source,
        carry=["message_id"],
        max_batch_bytes=batch_bytes,
    )
    scorer = replace(scorer, run_number=1)
    run_until_drained(
        lambda run_number: replace(scorer, run_number=run_number).job(), run_seconds
    )
    alerted = (F.col("times_alerted") > 0).alias("alerted")
    return scorer.stored_rows_with_alert_counts().select(
        "message_id", "transaction_id", "score", alerted, "run_number"
    )


def isolated_scoring_runs(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Score the same topic concurrently under different run IDs; each run stores every message."""
    base_scorer = build_replay_scorer(
        spark, data_dir, alerts=None, carry=["message_id"]
    )
    scorers = [
        replace(base_scorer, run_id=new_run_id(), run_number=index + 1)
        for index in range(num_runs)
    ]
    reduce(StreamJob.beside, (scorer.job() for scorer in scorers)).drain()
    stored = reduce(
        DataFrame.union,
        (
            scorer.stored_rows().withColumn("run_id", F.lit(scorer.run_id))
            for scorer in scorers
        ),
    )
    return stored.select(
        "run_number", "run_id", "message_id", "transaction_id", "score"
    )
