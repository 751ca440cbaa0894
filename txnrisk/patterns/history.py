"""Per-payment features computed from prior card and user activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import to_micros, seconds_between, utc_date
from txnrisk.functions.values import is_present, null_to_zero, spend
from txnrisk.operators.deliveries import (
    ARRIVAL_ORDER,
    earliest_per_key,
    first_deliveries,
)
from txnrisk.plans.joins import salted_join
from txnrisk.plans.running import (
    agg_following,
    agg_preceding,
    agg_cumulative,
    with_running_aggregates,
)
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_table

_HOUR_MICROS = to_micros(timedelta(hours=1))
# Offsets in hours from each window event back to its payment. Exits are negative, so they sort before entries on ties.
_EVENT_HOUR_OFFSETS = (0, -1, -24)
# Signal name -> the column that triggers it when a value is first seen for a user.
_FIRST_SEEN_COLUMNS = {"new_device": "device_id", "new_ip": "ip"}


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """For each payment, compute the card's rolling 1h and 24h counts, 24h spend and time since its previous use.

    A sliding window frame is quadratic in a hot card's payment count. Instead, each card and timestamp is exploded
    into three events: window entry, 1h window exit and 24h window exit. The counts are then running sums.
    """
    deliveries = first_deliveries(transactions, "card_id", "ts", "amount")
    valid = deliveries.filter(F.isnotnull("ts") & is_present("card_id"))
    payments = materialize(
        valid.select("record_id", "card_id", "ts", spend("amount").alias("spend"))
    )
    totals_by_ts = payments.groupBy("card_id", "ts").agg(
        F.count("*").alias("uses"), F.sum("spend").alias("spend")
    )

    use_count = F.col("uses")
    is_entry, is_1h_exit, is_24h_exit = (
        F.col("event") == offset for offset in _EVENT_HOUR_OFFSETS
    )
    aggs = {
        "count_1h": agg_cumulative(
            F.sum, F.when(is_entry, use_count).when(is_1h_exit, -use_count)
        ),
        "count_24h": agg_cumulative(
            F.sum, F.when(is_entry, use_count).when(is_24h_exit, -use_count)
        ),
        # Subtracting a huge amount would leave floating-point error in every later sum, so spend is only added:
        # today's running total plus the part of yesterday's spend that is still in the window.
        "spend_today": agg_cumulative(
            F.sum, F.when(is_entry, F.col("spend")), period="day"
        ),
        "spend_yesterday": agg_following(
            F.sum, F.when(is_24h_exit, F.col("spend")), period="day"
        ),
        "previous_ts": agg_preceding(F.max, F.when(is_entry, F.col("ts"))),
    }
    order_by = ["day", "ts", "event"]
    activity = with_running_aggregates(
        _explode_window_events(totals_by_ts),
        ["card_id"],
        order_by,
        aggs,
        shaped_like=_explode_window_events(payments),
    )
    velocity = activity.filter(is_entry).select(
        "card_id",
        "ts",
        "count_1h",
        "count_24h",
        (null_to_zero("spend_today") + null_to_zero("spend_yesterday")).alias(
            "spend_24h"
        ),
        seconds_between("previous_ts", "ts").alias("seconds_since_previous"),
    )
    joined = salted_join(
        payments.drop("spend"), velocity, ["card_id", "ts"], spread_by="record_id"
    )
    return joined.select("record_id", *velocity.columns)


def _explode_window_events(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `event`, with `ts` shifted to the time of that event."""
    ts = F.timestamp_micros(F.unix_micros("ts") - F.col("event") * _HOUR_MICROS)
    return df.withColumn(
        "event", F.explode(F.lit(list(_EVENT_HOUR_OFFSETS)))
    ).withColumns({"ts": ts, "day": utc_date(ts)})


def compare_with_user_history(transactions: DataFrame) -> DataFrame:
    """Compare each payment's amount with the user's earlier arrivals, and flag a new device or IP.

    The first use of each device and IP is found by aggregation and inserted into the user's timeline as a marker
    row just before its payment, so all features are computed in a single pass over the timeline.
    """
    has_user_id = is_present("user_id")
    deliveries = first_deliveries(
        transactions, "user_id", "amount", *_FIRST_SEEN_COLUMNS.values()
    ).filter(has_user_id)
    payments = materialize(
        deliveries.withColumn("spend", spend("amount")).drop("transaction_id", "amount")
    )
    unpivoted = payments.unpivot(
        ["user_id", *ARRIVAL_ORDER], list(_FIRST_SEEN_COLUMNS.values()), "mark", "trace"
    )
    first_seen = earliest_per_key(
        unpivoted.filter(is_present("trace")),
        ["user_id", "mark", "trace"],
        ARRIVAL_ORDER,
    )

    with_flags = payments.withColumns(
        {column: is_present(column) for column in _FIRST_SEEN_COLUMNS.values()}
    )
    timeline = with_flags.unionByName(
        first_seen.drop("trace"), allowMissingColumns=True
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    is_payment = F.isnull("mark")
    aggs = {
        "payments_before": agg_preceding(F.sum, is_payment.cast("int")),
        "spend_before": agg_preceding(F.sum, "spend"),
        "spends_before": agg_preceding(F.sum, F.isnotnull("spend").cast("int")),
        **{
            f"last_{signal}": agg_preceding(
                F.max, F.when(F.col("mark") == column, arrival)
            )
            for signal, column in _FIRST_SEEN_COLUMNS.items()
        },
    }
    skew_proxy = transactions.filter(has_user_id).withColumn("is_payment", F.lit(True))
    with_history = with_running_aggregates(
        timeline.withColumn("is_payment", is_payment),
        ["user_id"],
        [*ARRIVAL_ORDER, "is_payment"],
        aggs,
        skew_proxy,
    )
    prior_mean = F.try_divide("spend_before", "spends_before")
    return with_history.filter("is_payment").select(
        "record_id",
        "user_id",
        null_to_zero("payments_before").alias("prior_count"),
        prior_mean.alias("prior_mean"),
        F.try_divide("spend", prior_mean).alias("amount_ratio"),
        *(
            F.when(F.col(column), F.equal_null(f"last_{signal}", arrival)).alias(signal)
            for signal, column in _FIRST_SEEN_COLUMNS.items()
        ),
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's exact rolling count and spend for each payment, even for high-volume cards."""
    return compute_card_velocity(read_table(spark, data_dir, "transactions"))


def user_history_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account takeover signals for each payment: an unusual amount, a new device or a new IP address."""
    return compare_with_user_history(read_table(spark, data_dir, "transactions"))
