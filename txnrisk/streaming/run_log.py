"""Log scorer runs so that coverage gaps left by short runs can be identified later."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import TABLE_SCHEMAS
from txnrisk.streaming.runner import new_run_id


@contextmanager
def logged_run(spark: SparkSession, path: str) -> Iterator[None]:
    """Append the block's start time and duration to a table with the `scorer_runs` schema, even if the block raises."""
    run_id = new_run_id()
    started_at = datetime.now(UTC)
    try:
        yield
    finally:
        entry = (
            run_id,
            started_at,
            math.ceil((datetime.now(UTC) - started_at).total_seconds()),
        )
        run_df = (
            spark.range(1, numPartitions=1)
            .select(*map(F.lit, entry))
            .toDF(*TABLE_SCHEMAS["scorer_runs"].names)
        )
        run_df.write.mode("append").parquet(path)
