from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.functions import risk
from tallylake.schemas import MONEY, SCORE
from tallylake.settings import Thresholds
from tests.support.probes import evaluate_column_function
from tests.support.rows import frame

COLUMNS = {
    "amount": MONEY,
    "risk_score": SCORE,
    "status": "string",
    "is_international": "boolean",
    "txn_hour": "int",
}


def evaluate_condition(spark, condition, rows):
    return [
        value for (value,) in frame(spark, COLUMNS, rows).select(condition).collect()
    ]


def test_risk_tier_lower_bounds_are_inclusive(spark):
    expected_tiers = {
        None: "low",
        "0.399": "low",
        "0.400": "medium",
        "0.699": "medium",
        "0.700": "high",
        "0.899": "high",
        "0.900": "critical",
    }
    assert evaluate_column_function(
        spark, risk.risk_tier, SCORE, expected_tiers
    ) == list(expected_tiers.values())


def test_account_tier_lower_bounds_are_inclusive(spark):
    tiers = evaluate_column_function(
        spark, risk.account_tier, SCORE, [None, "0.399", "0.400", "0.699", "0.700"]
    )
    assert tiers == ["low_risk", "low_risk", "medium_risk", "medium_risk", "high_risk"]


def test_large_amount_after_hours_and_weekend_flags(spark):
    friday_to_monday = [date(2025, 3, day) for day in (7, 8, 9, 10)]
    assert evaluate_column_function(
        spark, risk.is_large, MONEY, ["4999.99", "5000.00"]
    ) == [False, True]
    assert evaluate_column_function(
        spark, risk.is_after_hours, "int", [5, 6, 22, 23]
    ) == [True, False, False, True]
    assert evaluate_column_function(
        spark, risk.is_weekend, "date", friday_to_monday
    ) == [False, True, True, False]


def test_any_single_rule_flags_suspected_fraud(spark):
    suspicious_rows = [
        {"status": "flagged"},
        {"risk_score": "0.900"},
        {"is_international": True, "amount": "3000.01"},
        {"amount": "5000.00", "txn_hour": 23},
        {"is_international": True, "risk_score": "0.700"},
    ]
    assert (
        evaluate_condition(spark, risk.is_fraud_suspect(), suspicious_rows)
        == [True] * 5
    )


def test_below_threshold_and_null_values_are_not_flagged_as_fraud(spark):
    benign_rows = [
        {},
        {"risk_score": "0.899"},
        {"is_international": True, "amount": "3000.00", "risk_score": "0.699"},
        {"amount": "4999.99", "txn_hour": 23},
        {"amount": "5000.00", "txn_hour": 6},
    ]
    assert (
        evaluate_condition(spark, risk.is_fraud_suspect(), benign_rows) == [False] * 5
    )


def test_alert_condition_uses_configured_thresholds(spark):
    rows = [
        {"risk_score": "0.850"},
        {"risk_score": "0.849", "amount": "4999.99"},
        {"risk_score": "0.600", "amount": "5000.00"},
        {"risk_score": "0.599", "amount": "5000.00"},
        {"status": "flagged"},
        {"status": "Flagged"},
    ]

    def get_alert_indices(thresholds):
        return [
            i
            for i, is_alert in enumerate(
                evaluate_condition(spark, risk.alert_condition(thresholds), rows)
            )
            if is_alert
        ]

    assert get_alert_indices(Thresholds()) == [0, 2, 4]
    assert get_alert_indices(
        Thresholds(alert_score=Decimal("0.9"), alert_amount=Decimal(100))
    ) == [1, 2, 4]


def test_alert_text_formats_score_to_three_decimal_places(spark):
    texts = evaluate_column_function(
        spark,
        lambda score: risk.alert_text(F.lit(42), score),
        SCORE,
        ["0.870", "0.000", None],
    )
    assert texts == ["[ALERT] TXN#42 | risk=0.870", "[ALERT] TXN#42 | risk=0.000", None]


@pytest.mark.parametrize(
    "limit", [{"high_score": "0.95"}, {"alert_score": "85"}, {"large_amount": "0"}]
)
def test_rejects_invalid_thresholds(limit):
    with pytest.raises(ValueError, match="must"):
        Thresholds(**{name: Decimal(value) for name, value in limit.items()})
