"""Exact arithmetic for amounts and scores: sum as decimals, divide once and round half up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.schemas import MONEY, MONEY_TOTAL, PERCENT, SCORE


def as_money(captured: Column) -> Column:
    """Cast a raw amount to a decimal rounded to cents; null if it is non-numeric or overflows."""
    return captured.try_cast(MONEY)


def as_score(captured: Column) -> Column:
    """Cast a raw risk score to a decimal rounded to three places; null if it is non-numeric or overflows."""
    return captured.try_cast(SCORE)


def coalesce_to_zero(value: Column, sql_type: str) -> Column:
    """Replace null with zero, returning exactly the given SQL type."""
    return F.coalesce(value.cast(sql_type), F.lit(0).cast(sql_type))


def sum_amounts(amount: Column | str) -> Column:
    """Return an aggregate expression that sums amounts or their subtotals."""
    return F.sum(amount).cast(MONEY_TOTAL)


def widen_score(score: Column) -> Column:
    """Widen a score's precision so a trillion values sum without overflow, still using 64-bit arithmetic."""
    return score.cast("decimal(8,3)")


def rounded_mean(total: Column, count: Column, sql_type: str) -> Column:
    """Divide a total by a count, rounding half up to the given decimal type; null if the count is zero.

    The quotient has 16 decimal places. Spark's `avg` adds only four to its input's scale, so rounding
    its result a second time can be off by one in the last digit.
    """
    return F.try_divide(total.cast("decimal(25,3)"), count).cast(sql_type)


def mean_score(score: Column) -> Column:
    """Return an aggregate expression for the mean of non-null scores, rounded to three decimal places."""
    return rounded_mean(F.sum(widen_score(score)), F.count(score), SCORE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide exact totals for an unrounded result independent of partitioning; null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, to two decimal places; null if `total` is zero."""
    return rounded_mean(count * 100, total, PERCENT)
