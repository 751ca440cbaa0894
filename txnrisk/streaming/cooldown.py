"""Send at most one alert per card per cooldown period, and record the suppressed alerts.

Whether an alert is sent depends on the last one sent, but this does not require one sequential task per card.
Each alert points to the alert that would be sent after it, so sent alerts form a chain, and pointer jumping
traverses a chain of n links in log2(n) joins. A batch shorter than the cooldown needs none of these joins.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import add_duration
from txnrisk.functions.values import is_present
from txnrisk.operators.alerts import to_alert_messages, to_alerts
from txnrisk.operators.deliveries import ARRIVAL_ORDER, latest_per_key
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.plans.joins import salted_join
from txnrisk.plans.running import (
    agg_following,
    agg_preceding,
    agg_cumulative,
    with_running_aggregates,
)
from txnrisk.plans.scratch import materialize, new_scratch_path, get_checkpoint_folder
from txnrisk.schemas import ALERT_SCHEMA, BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import BatchState, BatchTable
from txnrisk.sources.folders import Folder
from txnrisk.sources.tables import stream_table
from txnrisk.sources.topics import JsonLinesTopic, WritableTopic
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import StreamJob

COOLDOWN = timedelta(hours=1)
DECISION = build_schema(
    ALERT_SCHEMA,
    record_id=LONG,
    received_at=TIMESTAMP,
    sent=BOOLEAN,
    sent_record_id=LONG,
)
_CARD_ALERT = build_schema(card_id=STRING, received_at=TIMESTAMP, record_id=LONG)


def cooldown_job(
    payments: DataFrame,
    topic: WritableTopic,
    decisions_path: str,
    checkpoints: str,
    cooldown: timedelta = COOLDOWN,
) -> StreamJob:
    """Build a job that stores a send or suppress decision for every alert and publishes the unsuppressed ones."""
    spark = payments.sparkSession
    outputs = OutputFactory(checkpoints)
    decisions = BatchTable(spark, decisions_path, DECISION)
    state = BatchState(spark, outputs.checkpoint("last_sent_alerts"), _CARD_ALERT)

    def throttle_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if state.has(batch_id):
            return
        last_sent = state.recall(batch_id)
        if not decisions.has(batch_id):
            with get_checkpoint_folder(spark).temporary_child() as scratch:
                decisions.write(
                    apply_cooldown(
                        materialize(batch_df, scratch), last_sent, cooldown, scratch
                    ),
                    batch_id,
                )
        sent_alerts = decisions.read([batch_id]).filter("sent")
        state.remember(
            _get_active_cooldowns(
                _select_card_alerts(sent_alerts).union(last_sent), cooldown
            ),
            batch_id,
        )

    alerts = to_alerts(
        to_scored_rows(payments, carry=ARRIVAL_ORDER), carry=ARRIVAL_ORDER
    )
    decisions_output = outputs.batches(
        "alert_decisions", alerts, throttle_alerts, decisions.batch_log
    )
    alert_messages = to_alert_messages(
        decisions.stream().filter("sent").select(*ALERT_SCHEMA.names)
    )
    return StreamJob(
        spark,
        [[decisions_output], [outputs.topic("sent_alerts", alert_messages, topic)]],
    )


def apply_cooldown(
    alerts: DataFrame,
    last_sent: DataFrame,
    cooldown: timedelta,
    scratch: Folder | None = None,
) -> DataFrame:
    """Add `sent` and `sent_record_id` to materialized alerts, given each card's last sent alert from earlier batches."""
    cooldown_ends = last_sent.select(
        "card_id", add_duration("received_at", cooldown).alias("waits_until")
    )
    card_alerts = salted_join(
        _select_card_alerts(alerts),
        cooldown_ends,
        ["card_id"],
        "left",
        spread_by="record_id",
    )
    eligible_alerts = _select_card_alerts(
        card_alerts.filter("waits_until IS NULL OR received_at >= waits_until")
    )
    sent_ids = _find_reachable_alerts(
        _build_chain_links(eligible_alerts, cooldown, shaped_like=alerts), scratch
    )

    flagged = alerts.join(sent_ids.withColumn("sent", F.lit(True)), "record_id", "left")
    flagged = flagged.withColumn(
        "sent", F.when(is_present("card_id"), F.isnotnull("sent")).otherwise(True)
    )
    timeline = flagged.withColumn("is_new", F.lit(True)).unionByName(
        last_sent.withColumns({"sent": F.lit(True), "is_new": F.lit(False)}),
        allowMissingColumns=True,
    )
    latest_sent_agg = {
        "latest": agg_cumulative(F.max, F.when(F.col("sent"), F.struct(*ARRIVAL_ORDER)))
    }
    reference_df = alerts.withColumn("is_new", F.lit(True))
    with_latest_sent = with_running_aggregates(
        timeline,
        ["card_id"],
        ["is_new", *ARRIVAL_ORDER],
        latest_sent_agg,
        shaped_like=reference_df,
    )
    return with_latest_sent.filter("is_new").select(
        *alerts.columns, "sent", F.col("latest.record_id").alias("sent_record_id")
    )


def _select_card_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(is_present("card_id")).select(*_CARD_ALERT.names)


def _with_cooldown_end_events(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Explode each alert into two events: the alert itself and the end of the cooldown it would start."""
    events = alerts.withColumn("is_alert", F.explode(F.lit([False, True])))
    event_ts = F.when(F.col("is_alert"), F.col("received_at")).otherwise(
        add_duration("received_at", cooldown)
    )
    return events.withColumn("at", event_ts)


def _build_chain_links(
    alerts: DataFrame, cooldown: timedelta, shaped_like: DataFrame
) -> DataFrame:
    """Return, per alert, `sent` (true if it starts a chain) and `next_id` (the next alert to send if this one is sent).

    An alert that follows a full cooldown period with no alerts is always sent, so it needs no incoming link. This
    bounds chain length by the card's longest burst of alerts.
    """
    neighbour_aggs = {
        "previous_at": agg_preceding(F.max, F.when(F.col("is_alert"), F.col("at"))),
        "next": agg_following(
            F.min, F.when(F.col("is_alert"), F.struct("at", "record_id"))
        ),
    }
    events = _with_cooldown_end_events(alerts, cooldown)
    reference_df = _with_cooldown_end_events(shaped_like, cooldown)
    with_neighbours = with_running_aggregates(
        events,
        ["card_id"],
        ["at", "is_alert", "record_id"],
        neighbour_aggs,
        shaped_like=reference_df,
    )
    prev_cooldown_end = add_duration("previous_at", cooldown)
    return with_neighbours.groupBy("record_id").agg(
        F.max(
            F.col("is_alert")
            & (prev_cooldown_end.isNull() | (F.col("at") >= prev_cooldown_end))
        ).alias("sent"),
        F.max(
            F.when(
                ~F.col("is_alert") & (F.col("next.at") < prev_cooldown_end),
                F.col("next.record_id"),
            )
        ).alias("next_id"),
    )


def _find_reachable_alerts(links: DataFrame, scratch: Folder | None) -> DataFrame:
    """Return the `record_id` of every alert reachable from a sent one. Each iteration doubles the jump distance."""
    links = materialize(links, scratch)
    reachable_dfs = [links.filter("sent").select("record_id")]
    links = links.dropna(subset=["next_id"])
    while not links.filter("sent").isEmpty():
        reachable_dfs.append(
            links.filter("sent").select(F.col("next_id").alias("record_id"))
        )
        next_links = links.select(
            F.col("record_id").alias("next_id"), F.col("next_id").alias("after_next")
        )
        two_hop_links = salted_join(
            links, next_links, ["next_id"], spread_by="record_id"
        )
        flagged_links = two_hop_links.join(
            reachable_dfs[-1].withColumn("reached", F.lit(True)), "record_id", "left"
        )
        is_sent = F.coalesce("reached", "sent").alias("sent")
        links = materialize(
            flagged_links.select(
                "record_id", is_sent, F.col("after_next").alias("next_id")
            ),
            scratch,
        )
    return reduce(DataFrame.union, reachable_dfs)


def _get_active_cooldowns(sent_alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return the last sent alert for each card whose cooldown may still be active."""
    cutoff = sent_alerts.agg(add_duration(F.max("received_at"), -cooldown)).scalar()
    return latest_per_key(
        sent_alerts.filter(F.col("received_at") > cutoff), ["card_id"], ARRIVAL_ORDER
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send at most one alert per card per hour, and return every alert with the ID of the sent alert covering it."""
    root = new_scratch_path(spark, "alert-cooldown")
    payments = stream_table(spark, data_dir, "transactions")
    cooldown_job(
        payments,
        JsonLinesTopic(f"{root}/alerts"),
        f"{root}/decisions",
        f"{root}/checkpoints",
    ).drain()
    decisions = BatchTable(spark, f"{root}/decisions", DECISION).read()
    return decisions.select("record_id", "card_id", "score", "sent", "sent_record_id")
