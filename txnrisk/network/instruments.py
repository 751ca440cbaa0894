"""Map users to the cards, devices and IP addresses they use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import is_alert
from txnrisk.functions.values import empty_to_null, is_present
from txnrisk.operators.labels import filter_confirmed_fraud
from txnrisk.operators.scoring import with_score
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_table

UNKNOWN_IP = "unknown"
MIN_SHARING_USERS = 3


def build_user_instruments(transactions: DataFrame) -> DataFrame:
    """Materialize the distinct (`user_id`, `instrument`) pairs. The instrument is null if its id is missing."""
    # The prefix prevents collisions between card ids and device ids.
    instruments = [
        F.concat(F.lit(f"{kind}:"), empty_to_null(f"{kind}_id"))
        for kind in ("card", "device")
    ]
    usage = transactions.filter(is_present("user_id")).withColumn(
        "instrument", F.explode(F.array(*instruments))
    )
    return materialize(usage.select("user_id", "instrument").distinct())


def find_shared_instruments(
    user_instruments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return rows whose instrument has multiple users, with its smallest user id. A left join also keeps the rest."""
    non_null = user_instruments.dropna(subset=["instrument"])
    instruments = non_null.groupBy("instrument").agg(
        F.count("*").alias("users"), F.min("user_id").alias("first_user")
    )
    return salted_join(
        user_instruments,
        instruments.filter("users > 1").drop("users"),
        ["instrument"],
        how,
        spread_by="user_id",
    )


def find_fraud_users(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each distinct `user_id` with a payment labelled as fraud."""
    return (
        filter_confirmed_fraud(transactions, verdicts)
        .filter(is_present("user_id"))
        .select("user_id")
        .distinct()
    )


def find_shared_identifiers(
    scored: DataFrame, min_users: int = MIN_SHARING_USERS
) -> DataFrame:
    """Return the devices and IP addresses shared by at least `min_users` users."""
    identifiers = F.stack(
        F.lit(2),
        F.lit("device"),
        "device_id",
        F.lit("ip"),
        F.nullif("ip", F.lit(UNKNOWN_IP)),
    )
    usage = scored.select("*", identifiers.alias("kind", "identifier")).filter(
        is_present("identifier")
    )
    id_columns = [empty_to_null(name).alias(name) for name in ("user_id", "card_id")]
    # Two distinct counts triple their input, so pre-aggregate the payments to one row per user and card.
    pre_aggregated = usage.groupBy("kind", "identifier", *id_columns).agg(
        F.count("*").alias("rows"),
        F.count_if(is_alert()).alias("alerts"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    totals = pre_aggregated.groupBy("kind", "identifier").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("card_id").alias("card_count"),
        F.sum("rows").alias("row_count"),
        F.sum("alerts").alias("alert_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return totals.filter(F.col("user_count") >= min_users)


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices and IP addresses shared by three or more users, with their alert counts."""
    return find_shared_identifiers(
        with_score(read_table(spark, data_dir, "transactions"))
    )
