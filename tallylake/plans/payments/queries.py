"""Entry points that build the payment reports from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.payments.flows import (
    compute_hops_from_frozen,
    propagated_risk,
    find_round_trips,
)
from tallylake.plans.payments.summary import daily_summary
from tallylake.sources.extracts import Extracts


def payment_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, fees, failure rate and median settlement time per payment method."""
    return daily_summary(Extracts(spark, data_dir).payments())


def payment_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment cycles that return money to the sender through two other accounts within a day."""
    return find_round_trips(Extracts(spark, data_dir).payments())


def frozen_account_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum number of payment hops from a frozen account to each reachable account."""
    reader = Extracts(spark, data_dir)
    return compute_hops_from_frozen(reader.payments(), reader.accounts())


def payment_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by the fraud risk propagated from flagged accounts through the payment graph."""
    reader = Extracts(spark, data_dir)
    return propagated_risk(reader.payments(), reader.flags())
