"""Scratch space on shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.folders import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint folder. Only a local session falls back to a temporary directory."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for the tables and checkpoints of a job with no configured location."""
    return (get_checkpoint_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning in later passes and gives Spark an accurate size for join
    planning. The files last as long as `parent_folder` if given, otherwise until the application exits.
    """
    spark = df.sparkSession
    folder = (
        parent_folder / uuid.uuid4().hex
        if parent_folder
        else get_checkpoint_folder(spark).child_until_exit()
    )
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize `df` bucketed by `keys`, one file per bucket, so a join on `keys` shuffles only the other side."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    folder = get_checkpoint_folder(spark).child_until_exit()
    df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=folder.path
    )
    try:
        return spark.table(table_name)
    finally:
        # Spark needs the catalog entry only to read the bucket spec. Dropping it leaves the files in place.
        spark.sql(f"DROP TABLE {table_name}")


class LoopState:
    """Materializes a loop's state on each iteration and keeps only the latest version."""

    def __init__(self):
        self._folder: Folder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = (
            self._folder,
            get_checkpoint_folder(df.sparkSession).child_until_exit(),
        )
        materialized = materialize(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return materialized
