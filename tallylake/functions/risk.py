"""Column expressions for the bank's risk tiers, flags, fraud-suspect rules and alert rule."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.settings import THRESHOLDS, Thresholds

RISK_TIERS = ("low", "medium", "high", "critical")


def risk_tier(score: Column, limits: Thresholds = THRESHOLDS) -> Column:
    """Map a transaction's score to a risk tier. A null score maps to low."""
    return (
        F.when(score >= limits.critical_score, "critical")
        .when(score >= limits.high_score, "high")
        .when(score >= limits.medium_score, "medium")
        .otherwise("low")
    )


def account_tier(mean_score: Column, limits: Thresholds = THRESHOLDS) -> Column:
    """Map an account's mean score to a risk tier."""
    return (
        F.when(mean_score >= limits.high_score, "high_risk")
        .when(mean_score >= limits.medium_score, "medium_risk")
        .otherwise("low_risk")
    )


def is_large(amount: Column, limits: Thresholds = THRESHOLDS) -> Column:
    """Return whether the amount is at or above the large-transaction threshold."""
    return amount >= limits.large_amount


def is_after_hours(hour: Column, limits: Thresholds = THRESHOLDS) -> Column:
    """Return whether the hour of day is outside business hours."""
    return ~hour.between(limits.opening_hour, limits.closing_hour - 1)


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def build_suspect_rules(limits: Thresholds = THRESHOLDS) -> dict[str, Column]:
    """Build named predicates over staged transactions. Matching any one marks a transaction as a fraud suspect.

    A predicate that evaluates to null is treated as false.
    """
    amount = F.col("amount")
    score = F.col("risk_score")
    is_international = F.col("is_international")
    conditions = {
        "flagged_status": F.col("status") == "flagged",
        "critical_score": score >= limits.critical_score,
        "international_amount": is_international
        & (amount > limits.international_amount),
        "large_after_hours": is_large(amount, limits)
        & is_after_hours(F.col("txn_hour"), limits),
        "international_score": is_international & (score >= limits.high_score),
    }
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def is_fraud_suspect(limits: Thresholds = THRESHOLDS) -> Column:
    """Return whether a staged transaction matches any fraud-suspect rule. Never null."""
    return reduce(or_, build_suspect_rules(limits).values())


def threshold_independent_alert_condition(limits: Thresholds = THRESHOLDS) -> Column:
    """Return the part of the alert condition that does not depend on the main `alert_score` threshold."""
    meets_amount_threshold = F.col("amount") >= limits.alert_amount
    has_elevated_risk = F.col("risk_score") >= limits.alert_score_if_large
    return (meets_amount_threshold & has_elevated_risk) | (F.col("status") == "flagged")


def alert_condition(limits: Thresholds = THRESHOLDS) -> Column:
    """Return whether a transaction has a high score, is large with elevated risk, or is already flagged."""
    return (
        F.col("risk_score") >= limits.alert_score
    ) | threshold_independent_alert_condition(limits)


def alert_text(transaction_id: Column, score: Column) -> Column:
    """Format the one-line alert message; null if the score is null."""
    return F.concat(
        F.lit("[ALERT] TXN#"),
        transaction_id.cast("string"),
        F.lit(" | risk="),
        score.cast("string"),
    )


def device_fingerprint(ip_address: Column) -> Column:
    """Compute the device fingerprint as the MD5 hash of the IP address, matching the source system."""
    return F.md5(ip_address)
