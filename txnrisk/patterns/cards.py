"""Card-level patterns: reactivation of dormant cards, and fraud losses before and after detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import period_start, add_duration
from txnrisk.functions.scoring import is_alert, risk_score
from txnrisk.functions.values import is_present, null_to_zero, spend, sum_where
from txnrisk.operators.deliveries import first_deliveries
from txnrisk.operators.labels import filter_confirmed_fraud
from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import materialize
from txnrisk.sources.tables import read_table, read_tables

DORMANCY_PERIOD = timedelta(days=14)


def find_reactivated_cards(
    transactions: DataFrame, dormancy_period: timedelta = DORMANCY_PERIOD
) -> DataFrame:
    """Return the payments that follow at least `dormancy_period` of inactivity on their card.

    Only the first payment in a period of that length can qualify, so each card's window holds one row per period.
    """
    deliveries = first_deliveries(
        transactions, "card_id", "ts", "amount", "is_high_risk_country"
    )
    payments = deliveries.filter(F.isnotnull("ts") & is_present("card_id"))
    periods = payments.groupBy(
        "card_id", period_start("ts", dormancy_period).alias("period")
    ).agg(
        F.min(F.struct("ts", "record_id", "amount", "is_high_risk_country")).alias(
            "first"
        ),
        F.max("ts").alias("last"),
    )
    previous_ts = F.lag("last").over(Window.partitionBy("card_id").orderBy("period"))
    first_payments = periods.select(
        "card_id", "first.*", previous_ts.alias("previous_ts")
    )
    return first_payments.filter(
        F.col("ts") >= add_duration("previous_ts", dormancy_period)
    ).select(
        "record_id",
        "card_id",
        "ts",
        "previous_ts",
        "amount",
        is_alert(risk_score()).alias("already_alerted"),
    )


def losses_per_card(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate fraud per card: in total, before the first alert on a fraudulent payment, and after confirmation.

    Amounts are summed without currency conversion.
    """
    columns = ["card_id", "amount", "is_high_risk_country", "labelled_at"]
    deliveries = first_deliveries(
        filter_confirmed_fraud(transactions, verdicts), *columns
    )
    fraud_payments = materialize(deliveries.filter(is_present("card_id")))
    detection_times = fraud_payments.groupBy("card_id").agg(
        F.min(F.when(is_alert(risk_score()), F.col("received_at"))).alias(
            "first_alert_at"
        ),
        F.min("labelled_at").alias("confirmed_at"),
    )
    is_before_alert = F.isnull("first_alert_at") | (
        F.col("received_at") < F.col("first_alert_at")
    )
    is_after_verdict = F.col("received_at") > F.col("confirmed_at")
    by_card = salted_join(
        fraud_payments, detection_times, ["card_id"], spread_by="record_id"
    ).groupBy(*detection_times.columns)
    return by_card.agg(
        F.count("*").alias("fraud_count"),
        null_to_zero(F.sum(spend("amount"))).alias("fraud_amount"),
        F.count_if(is_before_alert).alias("count_before_alert"),
        sum_where(is_before_alert, spend("amount")).alias("amount_before_alert"),
        F.count_if(is_after_verdict).alias("count_after_verdict"),
        sum_where(is_after_verdict, spend("amount")).alias("amount_after_verdict"),
    )


def dormant_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments on cards that had been inactive for two weeks, a common pattern for lost and resold cards."""
    return find_reactivated_cards(read_table(spark, data_dir, "transactions"))


def card_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the losses per card that earlier alerts, or blocking at the first fraud verdict, would have prevented."""
    return losses_per_card(*read_tables(spark, data_dir, "transactions", "verdicts"))
