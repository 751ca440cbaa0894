"""Convert transaction amounts to USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.operators.deliveries import latest_per_key
from txnrisk.plans.joins import as_of_join

BASE_CURRENCY = "USD"


def with_usd_amount(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add `usd_rate`, the latest rate as of the payment date, and `amount_usd`. Both are null if no rate exists.

    Currency matching ignores case and leading or trailing spaces.
    """
    currency_code = F.upper(F.trim("currency"))
    valid_rates = fx_rates.filter("usd_per_unit > 0").select(
        currency_code.alias("code"), "rate_date", "rate_id", "usd_per_unit"
    )
    daily_rates = latest_per_key(valid_rates, ["code", "rate_date"], ["rate_id"])
    with_join_keys = transactions.withColumns(
        {"code": currency_code, "rate_date": utc_date("ts")}
    )
    joined = as_of_join(
        with_join_keys,
        daily_rates,
        ["code"],
        "rate_date",
        row_id="record_id",
        name="rate",
    )
    rate = F.when(F.col("code") == BASE_CURRENCY, 1.0).otherwise(
        F.col("rate.usd_per_unit")
    )
    return joined.select(
        *transactions.columns,
        rate.alias("usd_rate"),
        (F.col("amount") * rate).alias("amount_usd")
    )
