"""Run a streaming job once over a table in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.scratch import new_scratch_path
from txnrisk.sources.tables import stream_table
from txnrisk.streaming.runner import StreamJob

# Builds a job from a streaming DataFrame, an output path and a checkpoint path.
JobFactory = Callable[[DataFrame, str, str], StreamJob]


def replay(
    spark: SparkSession, data_dir: str, table_name: str, job_factory: JobFactory
) -> str:
    """Run the job from `job_factory` over the whole table in a new scratch directory, and return its output path."""
    root = new_scratch_path(spark, f"{table_name}-replay")
    job_factory(
        stream_table(spark, data_dir, table_name),
        f"{root}/output",
        f"{root}/checkpoints",
    ).drain()
    return f"{root}/output"
