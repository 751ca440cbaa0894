"""The three scoring rules: amount, country risk and a penalty for large payments.

The score is not a probability: under the standard rules it can reach 1.9, has no lower bound and ignores currency.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.values import ColumnOrName, as_column

SCORE_DECIMALS = 3
_SCORE_SCALE = 10**SCORE_DECIMALS


@dataclass(frozen=True)
class Rules:
    """Scoring parameters, defaulting to the standard rules. Pass Columns to vary them by row."""

    amount_scale: float | Column = 1000.0
    base_cap: float | Column = 1.0
    risk_weight: float | Column = 0.5
    large_weight: float | Column = 0.4
    large_above: float | Column = 700.0
    alert_threshold: float | Column = 1.0

    def __post_init__(self) -> None:
        if not isinstance(self.amount_scale, Column) and not self.amount_scale > 0:
            raise ValueError(f"amount_scale must be above 0, not {self.amount_scale}")

    @classmethod
    def from_struct(cls, rule_set: Column) -> "Rules":
        """Build rules from a struct column, falling back to the defaults for null values."""
        return cls(
            **{
                field.name: F.coalesce(rule_set[field.name], F.lit(field.default))
                for field in fields(cls)
            }
        )


STANDARD_RULES = Rules()
RULE_CONSTANTS = tuple(field.name for field in fields(Rules))


def base_score(
    amount: ColumnOrName = "amount", rules: Rules = STANDARD_RULES
) -> Column:
    """Return the scaled amount capped at `base_cap`, or 0 if it is null. NaN compares greater than any number."""
    amount = as_column(amount)
    return F.when(amount.isNull(), 0.0).otherwise(
        F.least(F.lit(rules.base_cap), amount / rules.amount_scale)
    )


def high_risk_flag(is_high_risk: ColumnOrName = "is_high_risk_country") -> Column:
    """Return 1 for a payment from a high-risk country, otherwise 0 (including for null)."""
    return F.when(as_column(is_high_risk), 1).otherwise(0)


def large_amount_flag(
    amount: ColumnOrName = "amount", rules: Rules = STANDARD_RULES
) -> Column:
    """Return 1 for an amount strictly greater than `large_above`, otherwise 0 (including for null)."""
    return F.when(as_column(amount) > rules.large_above, 1).otherwise(0)


def risk_score(
    amount: ColumnOrName = "amount",
    is_high_risk: ColumnOrName = "is_high_risk_country",
    rules: Rules = STANDARD_RULES,
) -> Column:
    """Return the weighted sum of the three rules, rounded half-up to three decimal places."""
    raw_score = (
        base_score(amount, rules)
        + high_risk_flag(is_high_risk) * rules.risk_weight
        + large_amount_flag(amount, rules) * rules.large_weight
    )
    return round_score(raw_score)


def round_score(raw_score: Column) -> Column:
    """Round a score with the same result as `F.round(raw_score, 3)`.

    `F.round` converts every double to a string, so it is only a fallback for near-ties and very large values.
    """
    scaled = raw_score * _SCORE_SCALE
    rounded = F.rint(scaled)
    can_use_rint = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e9)
    # A tiny refund rounds to -0.0; adding zero normalises it to 0.0.
    return F.when(can_use_rint, rounded / _SCORE_SCALE + 0.0).otherwise(
        F.round(raw_score, SCORE_DECIMALS)
    )


def is_alert(score: ColumnOrName = "score", rules: Rules = STANDARD_RULES) -> Column:
    """Return whether a score is at or above the alert threshold."""
    return as_column(score) >= rules.alert_threshold


def to_thousandths(score: ColumnOrName = "score") -> Column:
    """Convert a score to integer thousandths for exact grouping; return null if a huge refund overflows a long."""
    return F.rint(as_column(score) * _SCORE_SCALE).try_cast("long")
