"""Upsert into a scored table that holds only the latest version of each transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.values import is_present
from txnrisk.operators.deliveries import ARRIVAL_ORDER, TOPIC_ORDER, latest_per_key
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import to_scored_rows
from txnrisk.plans.scratch import materialize, new_scratch_path, get_checkpoint_folder
from txnrisk.schemas import (
    BOOLEAN,
    LONG,
    PAYMENT_SCHEMA,
    SCORED_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from txnrisk.sources.batch_tables import KeyedTable, hash_partition
from txnrisk.sources.tables import read_tables

_STORED_SCHEMA = build_schema(
    SCORED_SCHEMA,
    version_ts=TIMESTAMP,
    action=STRING,
    merge_number=LONG,
    is_new=BOOLEAN,
)


class CurrentScores:
    """Scored table keyed by `transaction_id`. Each merge is atomic and writes only the changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = hash_partition("transaction_id")
        self._table = KeyedTable(
            spark,
            path,
            _STORED_SCHEMA,
            ["transaction_id"],
            is_new=F.col("is_new"),
            part=partition_expr,
        )

    def merge_archive(self, transactions: DataFrame) -> None:
        self._merge(transactions, *ARRIVAL_ORDER)

    def merge_messages(self, messages: DataFrame) -> None:
        self._merge(decode_messages(messages), *TOPIC_ORDER)

    def read(self) -> DataFrame:
        """Return every transaction with its `version_ts` and the last merge's `action`: inserted, updated or kept."""
        action = F.when(
            F.col("merge_number") == self._table.last_batch_id(), F.col("action")
        ).otherwise("kept")
        return (
            self._table.read()
            .withColumn("action", action)
            .drop("merge_number", "is_new")
        )

    def _merge(self, payments: DataFrame, time: str, tiebreaker: str) -> None:
        """Upsert the latest payment per ID, unless the stored version is newer. Rows without an ID are ignored."""
        payments_with_id = payments.filter(is_present("transaction_id"))
        versions = payments_with_id.select(
            *PAYMENT_SCHEMA.names, F.col(time).alias("version_ts"), tiebreaker
        )
        latest = latest_per_key(
            versions, ["transaction_id"], ["version_ts", tiebreaker]
        )
        last_batch_id = self._table.last_batch_id()
        if last_batch_id is None:
            self._store(
                latest.withColumns(
                    {"action": F.lit("inserted"), "is_new": F.lit(True)}
                ),
                0,
            )
        else:
            with get_checkpoint_folder(
                payments.sparkSession
            ).temporary_child() as temp_dir:
                self._store(
                    self._changes(materialize(latest, temp_dir)), last_batch_id + 1
                )

    def _changes(self, latest: DataFrame) -> DataFrame:
        existing = self._table.lookup(latest, for_join=True)
        stored_versions = existing.select(
            F.col("transaction_id").alias("stored_id"),
            F.col("version_ts").alias("stored_ts"),
        )
        joined = latest.join(
            stored_versions, F.col("transaction_id") == F.col("stored_id"), "left"
        )
        action = F.when(F.isnull("stored_ts"), "inserted").when(
            F.col("version_ts") >= F.col("stored_ts"), "updated"
        )
        # An "inserted" row does not always have a new key: it may replace a stored row with a null `version_ts`.
        return joined.withColumns(
            {"action": action, "is_new": F.isnull("stored_id")}
        ).dropna(subset=["action"])

    def _store(self, changes: DataFrame, merge_number: int) -> None:
        scored = to_scored_rows(changes, carry=["version_ts", "action", "is_new"])
        self._table.write(
            scored.withColumn("merge_number", F.lit(merge_number).cast("long")),
            merge_number,
        )


def upsert_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest archived version of each transaction, then upsert new and corrected records from the topic."""
    transactions, messages = read_tables(
        spark, data_dir, "transactions", "raw_messages"
    )
    table = CurrentScores(spark, new_scratch_path(spark, "current-scores"))
    table.merge_archive(transactions)
    table.merge_messages(messages)
    return table.read().select(
        "transaction_id",
        "ts",
        "user_id",
        "card_id",
        "amount",
        "score",
        "version_ts",
        "action",
    )
