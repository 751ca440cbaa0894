"""Stateful velocity scoring: raise the score when a card is used repeatedly within a lookback window."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import add_duration
from txnrisk.functions.scoring import is_alert, round_score
from txnrisk.functions.values import is_present, null_to_zero
from txnrisk.operators.scoring import score_messages
from txnrisk.plans.running import agg_preceding, with_running_aggregates
from txnrisk.plans.scratch import materialize, get_checkpoint_folder
from txnrisk.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import BatchState, BatchTable
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.replay import replay
from txnrisk.streaming.runner import StreamJob

RESCORED = build_schema(
    message_id=LONG,
    card_id=STRING,
    score=DOUBLE,
    recent_count=LONG,
    stateful_score=DOUBLE,
    is_alert=BOOLEAN,
)
_CARD_USE = build_schema(card_id=STRING, broker_ts=TIMESTAMP, message_id=LONG)


@dataclass(frozen=True)
class RepeatUseRule:
    """Add `surcharge` to a message's score if its card has at least `min_uses` earlier messages within `look_back`."""

    look_back: timedelta = timedelta(minutes=10)
    min_uses: int = 3
    surcharge: float = 0.3

    def apply(self, scored: DataFrame, previous_uses: DataFrame) -> DataFrame:
        """Rescore a batch, given the card uses stored by previous batches.

        Each use emits +1 when it occurs and -1 when it expires, so a running sum gives the card's sliding-window count.
        """
        uses = scored.withColumn("is_new", F.lit(True)).unionByName(
            previous_uses, allowMissingColumns=True
        )
        events = uses.withColumn("expiry", F.explode(F.lit([False, True]))).withColumn(
            "at",
            F.when(
                F.col("expiry"), add_duration("broker_ts", self.look_back)
            ).otherwise(F.col("broker_ts")),
        )
        count_delta = F.when(
            is_present("card_id"), F.when(F.col("expiry"), -1).otherwise(1)
        )
        with_counts = with_running_aggregates(
            events,
            ["card_id"],
            ["at", "expiry", "message_id"],
            {"uses": agg_preceding(F.sum, count_delta)},
        )
        adjusted_score = F.when(
            F.col("uses") >= self.min_uses, round_score(F.col("score") + self.surcharge)
        )
        return (
            with_counts.filter("is_new AND NOT expiry")
            .withColumns(
                {
                    "recent_count": null_to_zero("uses"),
                    "stateful_score": F.coalesce(adjusted_score, "score"),
                }
            )
            .withColumn("is_alert", is_alert("stateful_score"))
        )

    def still_recent(self, uses: DataFrame) -> DataFrame:
        """Return the card uses that can still fall within a later message's lookback window."""
        cutoff = uses.agg(add_duration(F.max("broker_ts"), -self.look_back)).scalar()
        return uses.filter(F.col("broker_ts") >= cutoff)


STANDARD_REPEAT_USE = RepeatUseRule()


def repeat_use_job(
    messages: DataFrame,
    table_path: str,
    checkpoints: str,
    rule: RepeatUseRule = STANDARD_REPEAT_USE,
) -> StreamJob:
    """Build a job that appends each message's rule score and stateful score. State covers only the lookback window."""
    spark = messages.sparkSession
    outputs = OutputFactory(checkpoints)
    table = BatchTable(spark, table_path, RESCORED)
    state = BatchState(spark, outputs.checkpoint("recent_card_uses"), _CARD_USE)

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state.has(batch_id):
            return
        with get_checkpoint_folder(spark).temporary_child() as scratch:
            scored = materialize(batch_df, scratch)
            previous_uses = state.recall(batch_id)
            table.write(rule.apply(scored, previous_uses), batch_id)
            state.remember(
                rule.still_recent(scored.select(*_CARD_USE.names).union(previous_uses)),
                batch_id,
            )

    scored_messages = score_messages(messages, "card_id").select(
        *_CARD_USE.names, "score"
    )
    return StreamJob.fan_out(
        spark,
        outputs.batches(
            "stateful_scores", scored_messages, rescore_batch, table.batch_log
        ),
    )


def stream_stateful_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, adding 0.3 when the card was used at least three times in the preceding ten minutes."""
    return BatchTable(
        spark, replay(spark, data_dir, "raw_messages", repeat_use_job), RESCORED
    ).read()
