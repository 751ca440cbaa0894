"""Score card payments for risk, raise alerts, analyse the results and train models on them.

A TOPIC is kafka://SERVERS/NAME, a landed Parquet copy whose name ends in .parquet, or a directory of JSON Lines files.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from txnrisk import catalog
from txnrisk.archive import backfill, compaction
from txnrisk.archive.upsert import CurrentScores
from txnrisk.functions.scoring import RULE_CONSTANTS, STANDARD_RULES, Rules
from txnrisk.models import online, retraining, serving, walk_forward
from txnrisk.schemas import TABLE_SCHEMAS
from txnrisk.session import build_session
from txnrisk.sources.synthetic import DEFAULT_SEED
from txnrisk.sources.tables import read_table, read_tables, stream_files, stream_table
from txnrisk.sources.topics import (
    POSITIONS,
    LandedTopic,
    Topic,
    WritableTopic,
    resolve_topic,
)
from txnrisk.streaming import (
    alert_consumers,
    card_sessions,
    cooldown,
    landing,
    live_tables,
    producers,
    repeat_use,
    scored_topic,
    watchlist,
)
from txnrisk.streaming.alert_outcomes import AlertOutcomes
from txnrisk.streaming.positions import build_job_from_position
from txnrisk.streaming.replay import JobFactory
from txnrisk.streaming.run_log import logged_run
from txnrisk.streaming.runner import StreamJob, max_batch_bytes_for_run, new_run_id
from txnrisk.streaming.scorer import Scorer

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

TOPIC_CONSUMERS: dict[str, JobFactory] = {
    "land": landing.landing_job,
    "archive-payments": landing.payment_archive_job,
    "topic-health": live_tables.topic_health_job,
    "queue-alerts": alert_consumers.queueing_job,
    "archive-alerts": alert_consumers.archiving_job,
    "first-alerts": alert_consumers.first_alerts_job,
    "score-repeat-use": repeat_use.repeat_use_job,
}
# Command name -> (source table schema name, job factory).
TABLE_CONSUMERS: dict[str, tuple[str, JobFactory]] = {
    "merchant-windows": ("transactions", live_tables.merchant_windows_job),
    "hourly-totals": ("transactions", live_tables.hourly_totals_job),
    "user-profiles": ("transactions", live_tables.user_profiles_job),
    "card-sessions": ("transactions", card_sessions.card_sessions_job),
    "current-labels": ("verdicts", live_tables.current_labels_job),
}
JOB_OPTIONS = ("path", "queue", "as_of", "cutoff", "seed")
TRAINERS = {
    "archive": retraining.retrain_fraud_model,
    "queue": retraining.retrain_from_label_queue,
    "messages": serving.retrain_for_serving,
    "weekly": walk_forward.walk_forward_retraining,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure, including that of a single streaming query, propagates to the caller."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog.jobs().items():
            print(f"{name:30}{catalog.get_job_summary(job)}")
    else:
        args.handler(build_session(f"txnrisk {args.command}", args.master), args)


def run_job(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job on a data directory."""
    job = catalog.jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(job_kwargs.keys() - parameters.keys()):
        raise SystemExit(
            f"{args.job} does not take {', '.join(map(_format_option_flag, unsupported))}"
        )
    if "as_of" in parameters:
        job_kwargs.setdefault("as_of", datetime.now(UTC))
    result_df = job(spark, args.data, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def score(spark: SparkSession, args: Arguments) -> None:
    """Score the transaction topic into a table; optionally publish alerts and queue them for labelling."""
    scorer = Scorer(
        spark,
        _get_source_topic(spark, args),
        args.output,
        args.checkpoints,
        alerts=args.alerts,
        rules=_build_rules(args),
        starting=args.starting,
        run_id=args.run_id,
        direct=args.direct,
        preview=args.preview,
        max_batch_bytes=_get_max_batch_bytes(spark, args),
    )
    job = (
        alert_consumers.scoring_and_queueing_job(scorer, args.queue)
        if args.queue
        else scorer.job()
    )
    with logged_run(spark, args.run_log) if args.run_log else nullcontext():
        _run_stream_job(job, args)


def publish_scored(spark: SparkSession, args: Arguments) -> None:
    """Score the transaction topic and publish every scored row to another topic."""
    _run_topic_consumer(
        spark, args, partial(scored_topic.scored_topic_job, rules=_build_rules(args))
    )


def consume_topic(spark: SparkSession, args: Arguments) -> None:
    _run_topic_consumer(spark, args, TOPIC_CONSUMERS[args.command])


def serve(spark: SparkSession, args: Arguments) -> None:
    """Score the transaction topic with a saved model."""
    _run_topic_consumer(
        spark,
        args,
        lambda messages, *paths: serving.model_scoring_job(
            messages, args.model, *paths
        ),
    )


def watch_cards(spark: SparkSession, args: Arguments) -> None:
    """Store messages for cards that have confirmed fraud in a data directory."""
    fraud_cards = watchlist.find_fraud_cards(
        *read_tables(spark, args.data, "transactions", "verdicts")
    )
    _run_topic_consumer(
        spark,
        args,
        lambda messages, *paths: watchlist.watchlist_job(messages, fraud_cards, *paths),
    )


def learn_online(spark: SparkSession, args: Arguments) -> None:
    """Train on a data directory's verdicts as they arrive, and score the transaction topic with the latest model."""
    model = online.OnlineModel(spark, args.models)
    verdicts = stream_table(spark, args.data, "verdicts")
    archive = read_table(spark, args.data, "transactions")
    training_job = model.learning_job(verdicts, archive, args.checkpoints)
    _run_stream_job(
        training_job.then(_build_consumer_job(spark, args, model.scoring_job)), args
    )


def pair_verdicts(spark: SparkSession, args: Arguments) -> None:
    """Read an alert topic from the earliest offset and join the alerts to their verdicts."""
    alerts = resolve_topic(args.alerts, args.max_per_batch).stream(spark)
    outcomes = AlertOutcomes(spark, args.output)
    _run_table_consumer(
        spark,
        args,
        "verdicts",
        lambda verdicts, _, checkpoints: outcomes.job(alerts, verdicts, checkpoints),
    )


def follow_table(spark: SparkSession, args: Arguments) -> None:
    _run_table_consumer(spark, args, *TABLE_CONSUMERS[args.command])


def throttle_alerts(spark: SparkSession, args: Arguments) -> None:
    """Publish at most one alert per card per hour, and store the throttling decision for every alert."""
    _run_table_consumer(
        spark,
        args,
        "transactions",
        lambda payments, *paths: cooldown.cooldown_job(payments, args.alerts, *paths),
    )


def generate(spark: SparkSession, args: Arguments) -> None:
    """Publish synthetic payments."""
    producers.publish_synthetic(
        spark,
        args.topic,
        args.checkpoints,
        args.rate,
        args.total,
        args.seed,
        args.start,
        args.run_seconds,
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a data directory's archive; with checkpoints, publish only files added since the last run."""
    if args.checkpoints:
        producers.publishing_job(
            stream_table(spark, args.data, "transactions"), args.topic, args.checkpoints
        ).drain()
    else:
        producers.publish(read_table(spark, args.data, "transactions"), args.topic)


def backfill_table(spark: SparkSession, args: Arguments) -> None:
    """Build the daily scored table from a data directory's archive, or rescore a date range."""
    transactions = read_table(spark, args.data, "transactions")
    if args.days:
        backfill.rescore_days(transactions, args.output, *args.days, _build_rules(args))
    else:
        backfill.build_daily_table(transactions, args.output, _build_rules(args))


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a data directory's archive, or a topic's messages, into the current scores table."""
    table = CurrentScores(spark, args.output)
    if args.data:
        table.merge_archive(read_table(spark, args.data, "transactions"))
    else:
        table.merge_messages(resolve_topic(args.source).read(spark))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a scored table's small files into a new table partitioned by event date."""
    compaction.compact(spark, args.source, args.output, args.file_megabytes * 2**20)


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train on the data available at the cutoff; save the model and its evaluation metrics on later payments."""
    TRAINERS[args.model](spark, args.data, args.cutoff, args.output)


def _get_max_batch_bytes(spark: SparkSession, args: Arguments) -> int | None:
    """Return a micro-batch size limit that lets a time-limited run finish its batches, or None for other runs."""
    return (
        max_batch_bytes_for_run(spark, args.run_seconds) if args.run_seconds else None
    )


def _get_source_topic(spark: SparkSession, args: Arguments) -> Topic:
    return resolve_topic(
        args.source, args.max_per_batch, _get_max_batch_bytes(spark, args)
    )


def _build_consumer_job(
    spark: SparkSession, args: Arguments, job_factory: JobFactory
) -> StreamJob:
    topic = _get_source_topic(spark, args)
    return build_job_from_position(
        spark,
        topic,
        args.starting,
        lambda stream: job_factory(stream, args.output, args.checkpoints),
    )


def _run_topic_consumer(
    spark: SparkSession, args: Arguments, job_factory: JobFactory
) -> None:
    _run_stream_job(_build_consumer_job(spark, args, job_factory), args)


def _run_table_consumer(
    spark: SparkSession, args: Arguments, table: str, job_factory: JobFactory
) -> None:
    source_df = stream_files(
        spark,
        args.source,
        TABLE_SCHEMAS[table],
        "parquet",
        args.max_per_batch,
        _get_max_batch_bytes(spark, args),
    )
    _run_stream_job(job_factory(source_df, args.output, args.checkpoints), args)


def _run_stream_job(job: StreamJob, args: Arguments) -> None:
    (job.drain if args.drain else job.every(args.batch_seconds).run)(args.run_seconds)


def _build_rules(args: Arguments) -> Rules:
    return Rules(**{name: getattr(args, name) for name in RULE_CONSTANTS})


def _format_option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_writable_topic(location: str) -> WritableTopic:
    topic = resolve_topic(location)
    if isinstance(topic, LandedTopic):
        raise argparse.ArgumentTypeError("a landed Parquet copy cannot be published to")
    return topic


def _add_stream_options(
    parser: argparse.ArgumentParser, from_topic: bool, to_topic: bool = False
) -> None:
    parser.add_argument(
        "--source", required=True, metavar="TOPIC" if from_topic else "PARQUET_FOLDER"
    )
    output_kwargs = (
        {"type": _get_writable_topic, "metavar": "TOPIC"}
        if to_topic
        else {"metavar": "FOLDER"}
    )
    parser.add_argument("--output", required=True, **output_kwargs)
    parser.add_argument("--checkpoints", required=True, metavar="FOLDER")
    parser.add_argument(
        "--run-seconds",
        type=float,
        help="stop after this long; without it the run is continuous",
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="stop once the input that is there now is worked off",
    )
    parser.add_argument(
        "--batch-seconds",
        type=float,
        default=0,
        help="least time between micro-batches",
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        help="messages of a broker, or files, per micro-batch",
    )
    if from_topic:
        parser.add_argument(
            "--starting",
            choices=POSITIONS,
            default="latest",
            help="where a new checkpoint begins",
        )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    for name in RULE_CONSTANTS:
        default_value = getattr(STANDARD_RULES, name)
        parser.add_argument(
            _format_option_flag(name),
            type=float,
            default=default_value,
            help="default %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made jobs.")

    def add_command(
        name: str, handler: Handler, doc_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(doc_source or handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    sub = add_command("run", run_job)
    sub.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    sub.add_argument("--data", required=True, metavar="FOLDER")
    sub.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its start",
    )
    sub.add_argument(
        "--path",
        metavar="FOLDER",
        help="where a job that keeps tables of its own puts them",
    )
    sub.add_argument(
        "--queue",
        metavar="FOLDER",
        help="for a job on the label queue: the live one, not the old file",
    )
    sub.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="for a job that stamps or ages its rows; by default now",
    )
    sub.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="for a job that trains on what was known at some time",
    )
    sub.add_argument("--seed", type=int, help="for a job that draws at random")

    sub = add_command("score", score)
    _add_stream_options(sub, from_topic=True)
    _add_rule_options(sub)
    sub.add_argument("--alerts", type=_get_writable_topic, metavar="TOPIC")
    sub.add_argument(
        "--queue",
        metavar="FOLDER",
        help="also consume the alerts into this label queue",
    )
    sub.add_argument(
        "--run-id",
        nargs="?",
        const=new_run_id(),
        help="own checkpoints and outputs; new if not named",
    )
    sub.add_argument(
        "--run-log",
        metavar="FOLDER",
        help="append the start and length of this run to a table",
    )
    sub.add_argument(
        "--direct",
        action="store_true",
        help="score once per output, for earlier alerts",
    )
    sub.add_argument(
        "--preview",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="print 5 rows per batch",
    )

    sub = add_command("publish-scored", publish_scored)
    _add_stream_options(sub, from_topic=True, to_topic=True)
    _add_rule_options(sub)

    for name, job_factory in TOPIC_CONSUMERS.items():
        _add_stream_options(
            add_command(name, consume_topic, job_factory), from_topic=True
        )
    for name, (_, job_factory) in TABLE_CONSUMERS.items():
        _add_stream_options(
            add_command(name, follow_table, job_factory), from_topic=False
        )

    sub = add_command("throttle-alerts", throttle_alerts)
    _add_stream_options(sub, from_topic=False)
    sub.add_argument(
        "--alerts", required=True, type=_get_writable_topic, metavar="TOPIC"
    )

    sub = add_command("serve", serve)
    _add_stream_options(sub, from_topic=True)
    sub.add_argument(
        "--model",
        required=True,
        metavar="FOLDER",
        help="OUTPUT/model of retrain --model messages",
    )

    sub = add_command("learn-online", learn_online)
    _add_stream_options(sub, from_topic=True)
    sub.add_argument("--data", required=True, metavar="FOLDER")
    sub.add_argument(
        "--models",
        required=True,
        metavar="FOLDER",
        help="gets one numbered folder per version",
    )

    sub = add_command("watch-cards", watch_cards)
    _add_stream_options(sub, from_topic=True)
    sub.add_argument("--data", required=True, metavar="FOLDER")

    sub = add_command("pair-verdicts", pair_verdicts)
    _add_stream_options(sub, from_topic=False)
    sub.add_argument("--alerts", required=True, metavar="TOPIC")

    sub = add_command("generate", generate)
    sub.add_argument("--topic", required=True, type=_get_writable_topic)
    sub.add_argument("--checkpoints", required=True, metavar="FOLDER")
    sub.add_argument(
        "--rate",
        type=float,
        default=producers.DEFAULT_RATE,
        help="per second; 0 or less is unthrottled",
    )
    sub.add_argument("--total", type=int, default=0, help="0 or less is endless")
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sub.add_argument(
        "--start",
        type=_parse_timestamp,
        help="first of evenly spaced event times; by default the current time",
    )
    sub.add_argument("--run-seconds", type=float)

    sub = add_command("publish", publish)
    sub.add_argument("--data", required=True, metavar="FOLDER")
    sub.add_argument("--topic", required=True, type=_get_writable_topic)
    sub.add_argument("--checkpoints", metavar="FOLDER")

    sub = add_command("backfill", backfill_table)
    sub.add_argument("--data", required=True, metavar="FOLDER")
    sub.add_argument("--output", required=True, metavar="FOLDER")
    sub.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="both included",
    )
    _add_rule_options(sub)

    sub = add_command("upsert", upsert)
    input_group = sub.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", metavar="FOLDER")
    input_group.add_argument("--source", metavar="TOPIC")
    sub.add_argument("--output", required=True, metavar="FOLDER")

    sub = add_command("compact", compact)
    sub.add_argument("--source", required=True, metavar="PARQUET_FOLDER")
    sub.add_argument("--output", required=True, metavar="FOLDER")
    sub.add_argument(
        "--file-megabytes", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )

    sub = add_command("retrain", retrain)
    sub.add_argument("--data", required=True, metavar="FOLDER")
    sub.add_argument(
        "--cutoff",
        required=True,
        type=_parse_timestamp,
        help="ISO-8601; UTC unless it names an offset",
    )
    sub.add_argument("--output", required=True, metavar="FOLDER")
    sub.add_argument(
        "--model",
        choices=TRAINERS,
        default="archive",
        help="weekly retrains every Monday after that",
    )
    return parser
