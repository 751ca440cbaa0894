"""Risk scoring, alerting and fraud analytics for card payments, built on Spark."""

from txnrisk.functions.scoring import STANDARD_RULES, Rules
from txnrisk.session import build_session

__all__ = ["STANDARD_RULES", "Rules", "build_session"]
