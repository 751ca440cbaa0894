"""Online fraud model that is updated incrementally from verdicts while the scoring stream runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.features import PAYMENT_FEATURES, bin_columns, with_bins
from txnrisk.models.scorecard import Scorecard, sum_cell_counts, fit_scorecard
from txnrisk.models.serving import MODEL_SCORE_SCHEMA, bin_messages
from txnrisk.operators.deliveries import latest_per_key
from txnrisk.operators.labels import (
    VERDICT_ORDER,
    filter_decided_verdicts,
    label_deltas,
)
from txnrisk.plans.scratch import materialize, get_checkpoint_folder
from txnrisk.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, build_schema
from txnrisk.sources.batch_tables import (
    BatchState,
    BatchTable,
    KeyedTable,
    LayeredTable,
    hash_partition,
)
from txnrisk.sources.folders import Folder
from txnrisk.streaming.outputs import OutputFactory
from txnrisk.streaming.runner import StreamJob

VERSIONED_SCORE_SCHEMA = build_schema(
    MODEL_SCORE_SCHEMA, model_version=LONG, training_rows=LONG
)

_BIN_COLUMNS = bin_columns(PAYMENT_FEATURES)
_CELL_SCHEMA = build_schema(**dict.fromkeys(_BIN_COLUMNS, INT), known=LONG, fraud=LONG)
_PAYMENT_COUNTS_SCHEMA = build_schema(
    transaction_id=STRING, **dict.fromkeys(_BIN_COLUMNS, INT), count=LONG
)
_LABEL_SCHEMA = build_schema(
    transaction_id=STRING, decided_at=TIMESTAMP, verdict_id=LONG, is_fraud=BOOLEAN
)
_INITIAL_BATCH_ID = -1


class OnlineModel:
    """A versioned model stored under `path`: one stream publishes versions and another scores with the latest.

    The learning job maintains counts per bin combination. Each verdict, including a reversal, applies a delta to
    those counts, so every version is equivalent to a full retraining without reprocessing old verdicts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Folder(spark, path)

    def newest(self) -> tuple[int | None, Scorecard]:
        """Return the latest version number and model, or `None` and a model that predicts 0 if none exists yet."""
        version = max(map(int, self._versions.names()), default=None)
        return version, (
            Scorecard()
            if version is None
            else Scorecard.load(self._versions / str(version))
        )

    def learning_job(
        self, verdicts: DataFrame, transactions: DataFrame, checkpoints: str
    ) -> StreamJob:
        """Build a job that publishes a model version per verdict batch, using a startup snapshot of `transactions`.

        Labels are the only training state persisted across runs. Counts are rebuilt from them at startup, which
        picks up newly archived payments. Payments and labels are bucketed and sorted by transaction id, so each
        batch skips data that cannot contain its ids.
        """
        outputs = OutputFactory(checkpoints)
        work_dir = get_checkpoint_folder(self._spark).child_until_exit()
        table_options = {
            "keys": ["transaction_id"],
            "part": hash_partition("transaction_id"),
        }
        labels = KeyedTable(
            self._spark,
            outputs.checkpoint("learned_labels"),
            _LABEL_SCHEMA,
            **table_options,
        )
        payments = LayeredTable(
            self._spark,
            f"{work_dir.path}/payments",
            _PAYMENT_COUNTS_SCHEMA,
            **table_options,
        )
        payments.write(
            with_bins(transactions, PAYMENT_FEATURES)
            .groupBy("transaction_id", *_BIN_COLUMNS)
            .count(),
            0,
        )
        counts = BatchState(self._spark, f"{work_dir.path}/counts", _CELL_SCHEMA)
        if labels.last_batch_id() is not None:
            replayed_labels = labels.read().withColumn(
                "old", F.lit(None).cast(_LABEL_SCHEMA)
            )
            initial_counts = sum_cell_counts(
                _compute_count_deltas(payments.read(), replayed_labels),
                PAYMENT_FEATURES,
            )
            counts.remember(initial_counts, _INITIAL_BATCH_ID)

        def train_on_batch(batch: DataFrame, batch_id: int) -> None:
            if not labels.has(batch_id):
                with work_dir.temporary_child() as scratch:
                    latest = materialize(
                        latest_per_key(batch, ["transaction_id"], VERDICT_ORDER),
                        scratch,
                    )
                    updates = materialize(
                        _filter_newer_labels(latest, labels.lookup(latest)), scratch
                    )
                    merged = counts.recall(batch_id).unionByName(
                        _compute_count_deltas(payments.lookup(updates), updates)
                    )
                    counts.remember(sum_cell_counts(merged, PAYMENT_FEATURES), batch_id)
                    labels.write(updates, batch_id)
            version_dir = self._versions / str(batch_id)
            if not version_dir.exists():
                fit_scorecard(counts.recall(batch_id + 1), PAYMENT_FEATURES).save(
                    version_dir
                )

        decisions = filter_decided_verdicts(verdicts).select(*_LABEL_SCHEMA.names)
        return StreamJob.fan_out(
            self._spark,
            outputs.batches("learner", decisions, train_on_batch, self._versions.path),
        )

    def scoring_job(
        self, messages: DataFrame, table_path: str, checkpoints: str
    ) -> StreamJob:
        """Build a job that scores each micro-batch with the latest model and records the version used."""
        table = BatchTable(self._spark, table_path, VERSIONED_SCORE_SCHEMA)

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            version, model = self.newest()
            prediction_columns = {
                "fraud_probability": model.probability(),
                "model_version": F.lit(version).cast("long"),
                "training_rows": F.lit(model.training_rows).cast("long"),
            }
            table.write(batch.withColumns(prediction_columns), batch_id)

        output = OutputFactory(checkpoints).batches(
            "online_scores", bin_messages(messages), score_batch, table.batch_log
        )
        return StreamJob.fan_out(self._spark, output)


def _filter_newer_labels(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming labels that are new or supersede the stored label, which is attached as `old`."""
    label = F.struct(*VERDICT_ORDER, "is_fraud")
    joined = incoming.join(
        stored.select("transaction_id", label.alias("old")), "transaction_id", "left"
    )
    return joined.filter(F.isnull("old") | (label > F.col("old")))


def _compute_count_deltas(payments: DataFrame, label_updates: DataFrame) -> DataFrame:
    joined = payments.join(
        label_updates.select("transaction_id", *label_deltas("old")), "transaction_id"
    )
    return joined.select(
        *_BIN_COLUMNS,
        *(
            (F.col("count") * F.col(f"{name}_step")).alias(name)
            for name in ("known", "fraud")
        ),
    )
