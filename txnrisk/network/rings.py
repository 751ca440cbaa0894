"""Fraud rings: connected components of users linked through shared instruments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.network.instruments import (
    find_fraud_users,
    build_user_instruments,
    find_shared_instruments,
)
from txnrisk.plans.components import connected_components
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_tables


def find_rings(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each user with their ring's id (its smallest user id), size and number of fraud users."""
    user_instruments = build_user_instruments(transactions)
    components = connected_components(
        find_shared_instruments(user_instruments).select("user_id", "first_user")
    ).toDF("user_id", "root")
    fraud_users = find_fraud_users(transactions, verdicts).withColumn(
        "has_fraud", F.lit(True)
    )
    users = (
        user_instruments.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(fraud_users, "user_id", "left")
    )
    members = materialize(
        users.select(
            "user_id", F.coalesce("root", "user_id").alias("ring_id"), "has_fraud"
        )
    )
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count("has_fraud").alias("ring_fraud_users")
    )
    return salted_join(members, rings, ["ring_id"], spread_by="user_id").select(
        "user_id", *rings.columns
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who share cards or devices into rings, and count the users with confirmed fraud in each."""
    return find_rings(*read_tables(spark, data_dir, "transactions", "verdicts"))
