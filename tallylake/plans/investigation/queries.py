"""Investigation reports that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.investigation.casework import (
    GATEWAY_ACCOUNT_THRESHOLD,
    find_address_rings,
    build_review_queue,
    detect_structuring,
)
from tallylake.plans.investigation.features import compute_trailing_features
from tallylake.plans.investigation.statuses import (
    find_blocked_activity,
    build_status_periods,
    build_status_records,
)
from tallylake.sources.extracts import Extracts


def flag_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's backlog of unreviewed fraud flags and its exposure."""
    reader = Extracts(spark, data_dir)
    return build_review_queue(reader.flags(), reader.transactions(), reader.accounts())


def split_amount_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account made multiple transactions just under the large-transaction limit."""
    return detect_structuring(Extracts(spark, data_dir).transactions())


def account_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each account was active, frozen, closed or deleted."""
    reader = Extracts(spark, data_dir)
    return build_status_periods(
        build_status_records(reader.accounts(), reader.messages())
    )


def blocked_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose account was frozen, closed or deleted as of the transaction time."""
    reader = Extracts(spark, data_dir)
    return find_blocked_activity(
        reader.transactions(),
        build_status_records(reader.accounts(), reader.messages()),
    )


def shared_address_rings(
    spark: SparkSession,
    data_dir: str,
    gateway_accounts: int = GATEWAY_ACCOUNT_THRESHOLD,
) -> DataFrame:
    """Find rings of accounts linked, directly or transitively, by shared IP addresses."""
    return find_address_rings(
        Extracts(spark, data_dir).transactions(), gateway_accounts
    )


def account_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's trailing 1-hour and 7-day activity and an amount spike flag."""
    return compute_trailing_features(Extracts(spark, data_dir).transactions())
