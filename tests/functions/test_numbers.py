from decimal import Decimal

from pyspark.sql import functions as F

from tallylake.functions import numbers
from tallylake.schemas import SCORE
from tests.support.probes import evaluate_column_function


def test_as_money_rounds_half_away_from_zero(spark):
    amounts = evaluate_column_function(
        spark, numbers.as_money, "double", [1.005, -1.005, 0.004, 4999.995]
    )
    assert amounts == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("0.00"),
        Decimal("5000.00"),
    ]


def test_non_finite_and_overflowing_values_cast_to_null(spark):
    assert (
        evaluate_column_function(
            spark, numbers.as_money, "double", [float("nan"), float("inf"), 1e13]
        )
        == [None] * 3
    )
    assert evaluate_column_function(
        spark, numbers.as_score, "double", [9.9994, 9.9995]
    ) == [Decimal("9.999"), None]


def test_rounded_mean_avoids_double_rounding(spark):
    def mean(count):
        return numbers.rounded_mean(F.lit(Decimal("500000.000")), count, SCORE)

    means = evaluate_column_function(spark, mean, "bigint", [10**9, 10**9 + 1, 0])
    assert means == [Decimal("0.001"), Decimal("0.000"), None]


def test_mean_score_ignores_nulls(spark):
    assert evaluate_column_function(
        spark, numbers.mean_score, SCORE, ["0.001", None, "0.002"]
    ) == [Decimal("0.002")]
    assert evaluate_column_function(spark, numbers.mean_score, SCORE, [None]) == [None]


def test_percent_is_null_for_zero_denominator(spark):
    percentages = evaluate_column_function(
        spark, lambda total: numbers.percent(F.lit(1), total), "bigint", [1, 3, 800, 0]
    )
    assert percentages == [Decimal("100.00"), Decimal("33.33"), Decimal("0.13"), None]
