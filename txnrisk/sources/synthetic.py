"""Reproducible synthetic payments for load tests.

Every field is a hash of the seed and the row's sequence number, so rows are generated independently and are
deterministic regardless of partitioning, in batch or streaming mode.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import to_micros, now
from txnrisk.schemas import CURRENCIES
from txnrisk.sources.tables import read_table

# Synthetic payments are sampled uniformly from this population.
NUM_USERS = 2000
NUM_CARDS = 5000
NUM_DEVICES = 3000
MERCHANTS = ("store_A", "store_B", "store_C", "online_X")
MAX_AMOUNT = 1000
HIGH_RISK_PERCENT = 2

DEFAULT_SEED = 42
FIRST_EVENT_TIME = datetime(2025, 11, 1, tzinfo=UTC)
EVENT_INTERVAL = timedelta(milliseconds=200)


def generate_payments_from_sequence(
    sequence_df: DataFrame,
    seed: int = DEFAULT_SEED,
    start: datetime | None = FIRST_EVENT_TIME,
) -> DataFrame:
    """Generate one payment per `sequence_no`, evenly spaced from `start`, or at the current time if it is None."""

    def field_hash(field: str) -> Column:
        return F.xxhash64(F.lit(f"{seed}:{field}"), "sequence_no")

    def random_int(field: str, upper_bound: int) -> Column:
        return F.pmod(field_hash(field), F.lit(upper_bound)).cast("int")

    def random_id(prefix: str, count: int) -> Column:
        return F.concat(F.lit(prefix), (random_int(prefix, count) + 1).cast("string"))

    def random_choice(field: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[random_int(field, len(choices))]

    elapsed_micros = (
        0 if start is None else F.col("sequence_no") * to_micros(EVENT_INTERVAL)
    )
    host_octets = [
        random_int("subnet", 256).cast("string"),
        (random_int("host", 254) + 1).cast("string"),
    ]
    return sequence_df.select(
        "sequence_no",
        _uuid(
            field_hash("id"),
            field_hash("id filler"),
            random_choice("id variant", "89ab"),
        ).alias("transaction_id"),
        F.timestamp_micros(F.unix_micros(now(start)) + elapsed_micros).alias("ts"),
        random_id("user_", NUM_USERS).alias("user_id"),
        random_id("card_", NUM_CARDS).alias("card_id"),
        (random_int("cents", MAX_AMOUNT * 100 + 1) / 100).alias("amount"),
        random_choice("currency", CURRENCIES).alias("currency"),
        random_choice("merchant", MERCHANTS).alias("merchant"),
        random_id("dev_", NUM_DEVICES).alias("device_id"),
        F.concat_ws(".", F.lit("192.168"), *host_octets).alias("ip"),
        (random_int("country", 100) < HIGH_RISK_PERCENT).alias("is_high_risk_country"),
        F.array().cast("array<string>").alias("labels"),
    )


def _uuid(unique_bits: Column, filler_bits: Column, variant: Column) -> Column:
    """Build a version-4 UUID with all 64 `unique_bits`. Hashing a single long is one-to-one, so IDs never collide."""
    head, tail = (
        F.lower(F.lpad(F.hex(bits), 16, "0")) for bits in (unique_bits, filler_bits)
    )
    return F.concat_ws(
        "-",
        head.substr(1, 8),
        head.substr(9, 4),
        F.concat(F.lit("4"), head.substr(13, 3)),
        F.concat(variant, head.substr(16, 1), tail.substr(1, 2)),
        tail.substr(3, 12),
    )


def generate_transactions(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    return generate_payments_from_sequence(
        spark.range(num_rows).toDF("sequence_no"), seed
    )


def synthetic_transactions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many synthetic payments as the archive has rows, to load-test the scorer at production volume."""
    return generate_transactions(
        spark, read_table(spark, data_dir, "transactions").count(), seed
    )
