"""Control exactly how rows are partitioned into output files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.plans.running import agg_cumulative, with_running_aggregates
from txnrisk.plans.scratch import materialize


def one_task_per_file(
    df: DataFrame, group_counts: DataFrame, rows_per_file: int, spread_by: Column
) -> DataFrame:
    """Repartition so that each group has one partition per output file and no partition mixes groups.

    `group_counts` is a materialized table with the nullable grouping column and each group's `count`. `spread_by`
    must vary within a group and be deterministic across task retries.
    """
    key, _ = group_counts.columns
    file_counts = group_counts.withColumn(
        "_files", F.ceil(F.col("count") / rows_per_file)
    )
    cumulative = with_running_aggregates(
        file_counts, [], [key], {"_tasks_through": agg_cumulative(F.sum, "_files")}
    )
    ranges = materialize(
        cumulative.select(F.col(key).alias("_key"), "_files", "_tasks_through")
    )
    num_partitions = ranges.agg(F.max("_tasks_through")).first()[0] or 1

    joined = df.withColumn("_lot", F.xxhash64(spread_by)).join(
        ranges, F.col(key).eqNullSafe(F.col("_key")), "left"
    )
    partition_id = F.col("_tasks_through") - 1 - F.pmod("_lot", "_files")
    return joined.repartitionById(num_partitions, partition_id.cast("int")).select(
        *df.columns
    )
