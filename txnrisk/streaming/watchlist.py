"""Flag streaming transactions on cards with previously confirmed fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import is_present
from txnrisk.operators.labels import filter_confirmed_fraud
from txnrisk.operators.scoring import score_messages
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import materialize, new_scratch_path, get_checkpoint_folder
from txnrisk.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import BatchTable
from txnrisk.sources.tables import read_tables, stream_table
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import StreamJob

FLAGGED = build_schema(
    message_id=LONG,
    transaction_id=STRING,
    card_id=STRING,
    listed_at=TIMESTAMP,
    score=DOUBLE,
    already_alerted=BOOLEAN,
)


def find_fraud_cards(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each card with confirmed fraud, with the time of its earliest fraud label as `listed_at`."""
    confirmed_fraud = filter_confirmed_fraud(transactions, verdicts).filter(
        is_present("card_id")
    )
    return confirmed_fraud.groupBy("card_id").agg(
        F.min("labelled_at").alias("listed_at")
    )


def watchlist_job(
    messages: DataFrame, fraud_cards: DataFrame, table_path: str, checkpoints: str
) -> StreamJob:
    """Build a job that appends messages received after their card was added to the watchlist.

    The watchlist is computed once at startup. It grows with the archive, so Spark broadcasts it only while it is small.
    """
    spark = messages.sparkSession
    table = BatchTable(spark, table_path, FLAGGED)
    watchlist = materialize(fraud_cards)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        with get_checkpoint_folder(spark).temporary_child() as scratch_dir:
            matched = salted_join(
                materialize(batch, scratch_dir),
                watchlist,
                ["card_id"],
                spread_by="message_id",
            )
            table.write(
                matched.filter("broker_ts > listed_at").withColumn(
                    "already_alerted", is_alert()
                ),
                batch_id,
            )

    scored = score_messages(messages, "transaction_id", "card_id").filter(
        is_present("card_id")
    )
    projected = scored.select(
        "message_id", "broker_ts", "transaction_id", "card_id", "score"
    )
    return StreamJob.fan_out(
        spark,
        OutputFactory(checkpoints).batches(
            "flagged", projected, process_batch, table.batch_log
        ),
    )


def stream_known_fraud_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every streamed message on a card with confirmed fraud, regardless of its score."""
    root = new_scratch_path(spark, "watchlist")
    fraud_cards = find_fraud_cards(
        *read_tables(spark, data_dir, "transactions", "verdicts")
    )
    messages = stream_table(spark, data_dir, "raw_messages")
    watchlist_job(
        messages, fraud_cards, f"{root}/flagged", f"{root}/checkpoints"
    ).drain()
    return BatchTable(spark, f"{root}/flagged", FLAGGED).read()
