"""Payment features for the models. Each feature assigns a payment to one of a few bins.

Binning lets any amount of history be aggregated in a single pass into counts per combination of bins, and training
iterates on those counts alone. Missing and invalid values get their own bin, so every row can be scored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import add_duration, utc_hour_of_day
from txnrisk.functions.scoring import high_risk_flag
from txnrisk.functions.values import (
    double_array_lit,
    empty_to_null,
    is_finite,
    is_present,
    null_to_zero,
)
from txnrisk.plans.joins import salted_join
from txnrisk.schemas import CURRENCIES

AMOUNT_BIN_EDGES = (0, 5, 20, 100, 250, 500, 700, 1000, 2000)
HOURS_PER_BIN = 2
MERCHANT_HASH_BUCKETS = 64
# A device counts as new for this long after a user first pays from it.
NEW_DEVICE_PERIOD = timedelta(days=1)


@dataclass(frozen=True)
class Feature:
    """A binned feature.

    `band` returns a row's index into the bin labels in `bands`, with null meaning the first bin. `shown` optionally
    returns a display value for the row.
    """

    name: str
    bands: Sequence[str]
    band: Callable[[], Column]
    shown: Callable[[], Column] | None = None

    @property
    def column(self) -> str:
        return f"{self.name}_band"

    def description(self) -> Column:
        value = (
            self.shown() if self.shown else F.lit(list(self.bands))[F.col(self.column)]
        )
        return F.concat(
            F.lit(f"{self.name}: "),
            F.coalesce(empty_to_null(value), F.lit(self.bands[0])),
        )


def _amount_bin() -> Column:
    edges_exceeded = reduce(
        add, ((F.col("amount") > edge).cast("int") for edge in AMOUNT_BIN_EDGES)
    )
    return F.when(is_finite("amount"), edges_exceeded + 1)


def _merchant_first_word() -> Column:
    """Extract the first word of the merchant name, which usually indicates its category or chain."""
    return F.lower(F.regexp_extract("merchant", r"\p{L}+", 0))


def _merchant_bin() -> Column:
    """Hash the merchant's first word into a bin. MD5 keeps the bins reproducible in any tool that loads the model."""
    first_byte = F.conv(F.substring(F.md5(_merchant_first_word()), 1, 2), 16, 10).cast(
        "int"
    )
    return F.when(is_present("merchant"), first_byte % MERCHANT_HASH_BUCKETS + 1)


def _device_bin() -> Column:
    return (
        F.when(
            F.col("received_at") >= add_duration("device_since", NEW_DEVICE_PERIOD), 1
        )
        .when(F.col("device_since") == F.col("user_since"), 2)
        .when(F.col("device_since") > F.col("user_since"), 3)
    )


AMOUNT = Feature(
    "amount",
    (
        "unknown",
        "zero or a refund",
        *(f"{low} to {high}" for low, high in pairwise(AMOUNT_BIN_EDGES)),
        f"above {AMOUNT_BIN_EDGES[-1]}",
    ),
    _amount_bin,
)
HOUR = Feature(
    "hour",
    (
        "unknown",
        *(
            f"{hour} to {hour + HOURS_PER_BIN} UTC"
            for hour in range(0, 24, HOURS_PER_BIN)
        ),
    ),
    lambda: F.floor(utc_hour_of_day("ts") / HOURS_PER_BIN) + 1,
)
COUNTRY = Feature("country", ("not high-risk", "high-risk"), high_risk_flag)
CURRENCY = Feature(
    "currency",
    ("other", *CURRENCIES),
    lambda: F.array_position(F.lit(list(CURRENCIES)), F.col("currency")),
)
MERCHANT = Feature(
    "merchant",
    ("unknown", *(f"name group {n}" for n in range(MERCHANT_HASH_BUCKETS))),
    _merchant_bin,
)
DEVICE = Feature(
    "device",
    ("unknown", "familiar", "the user's first", "new to this user"),
    _device_bin,
)

# These features depend only on the payment itself, so they also work on a stream.
PAYMENT_FEATURES = (AMOUNT, HOUR, COUNTRY, CURRENCY, MERCHANT)
# These features require the transaction archive and are added by `with_archive_bins`.
ARCHIVE_FEATURES = (*PAYMENT_FEATURES, DEVICE)


def bin_columns(features: Sequence[Feature]) -> list[str]:
    return [feature.column for feature in features]


def with_bins(payments: DataFrame, features: Sequence[Feature]) -> DataFrame:
    return payments.withColumns(
        {
            feature.column: null_to_zero(feature.band()).cast("int")
            for feature in features
        }
    )


def with_archive_bins(transactions: DataFrame) -> DataFrame:
    """Add a bin column for each of `ARCHIVE_FEATURES`.

    The device bin needs the user's first payment time on that device and on any device. Both are minimums that
    include the current row, so later arrivals cannot change them.
    """
    keys = ["user_id", "device_id"]
    devices = (
        transactions.filter(is_present(*keys))
        .groupBy(*keys)
        .agg(F.min("received_at").alias("device_since"))
    )
    users = devices.groupBy("user_id").agg(F.min("device_since").alias("user_since"))
    history = salted_join(
        devices, users, ["user_id"], spread_by="device_id", shaped_like=transactions
    )
    # Bin before the join so that it shuffles small integers instead of strings.
    binned = with_bins(transactions, PAYMENT_FEATURES)
    return with_bins(
        salted_join(binned, history, keys, "left", spread_by="record_id"), [DEVICE]
    )


def sum_counts_by_bin(
    df: DataFrame, features: Sequence[Feature], *count_cols: str
) -> list[dict[Feature, list[int]]]:
    """Sum each of `count_cols` by feature and bin. Collects about a hundred values per column for any input size."""
    exploded = df.select(
        F.posexplode(F.array(*bin_columns(features))).alias("feature", "band"),
        *count_cols,
    )
    totals = [
        {feature: [0] * len(feature.bands) for feature in features} for _ in count_cols
    ]
    for feature_idx, bin_idx, *sums in (
        exploded.groupBy("feature", "band").sum(*count_cols).collect()
    ):
        for per_feature, total in zip(totals, sums, strict=True):
            per_feature[features[feature_idx]][bin_idx] = total
    return totals


def lookup_bin_value(feature: Feature, values: Sequence[float]) -> Column:
    """Return the element of `values` at the row's bin index."""
    return double_array_lit(values)[F.col(feature.column)]
