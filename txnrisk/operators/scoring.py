"""Apply the scoring rules to DataFrames. Streaming and batch jobs share this implementation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from txnrisk.functions.clock import now
from txnrisk.functions.scoring import (
    STANDARD_RULES,
    Rules,
    base_score,
    high_risk_flag,
    large_amount_flag,
    risk_score,
)
from txnrisk.operators.messages import decode_messages
from txnrisk.schemas import SCORED_SCHEMA


def with_score(payments: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    return payments.withColumn("score", risk_score(rules=rules))


def with_rule_components(
    payments: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add a column with the unweighted result of each rule."""
    return payments.withColumns(
        {
            "base_score": base_score(rules=rules),
            "high_risk_flag": high_risk_flag(),
            "large_amount_flag": large_amount_flag(rules=rules),
        }
    )


def with_ingest_time(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return df.withColumn("ingest_ts", now(as_of))


def to_scored_rows(
    payments: DataFrame,
    rules: Rules = STANDARD_RULES,
    as_of: datetime | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one row of the scored table per payment, with the `carry` columns first."""
    scored = with_ingest_time(
        with_score(with_rule_components(payments, rules), rules), as_of
    )
    return scored.select(*carry, *SCORED_SCHEMA.names)


def score_messages(
    messages: DataFrame, *keys: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add each message's score, decoding only `keys` and the fields required by the rules."""
    return with_score(
        decode_messages(messages, "amount", "is_high_risk_country", *keys), rules
    )
