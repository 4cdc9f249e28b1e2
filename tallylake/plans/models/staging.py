"""Staging models: validate and clean source rows, and identify rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import coalesce_to_zero
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.schemas import ACCOUNT_COLUMNS, MONEY, SCORE
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.table import TableSpec

REJECTS = TableSpec("quarantine/staging_rejects")

# Default values that replace null strings in reports.
TEXT_DEFAULTS = {
    "merchant": "Unknown",
    "category": "uncategorized",
    "device_type": "unknown",
    "location_city": "Unknown",
    "location_country": "USA",
}

STAGED_COLUMNS = (
    "transaction_id",
    "account_id",
    "txn_type",
    "amount",
    "merchant",
    "category",
    "status",
    "risk_score",
    "device_type",
    "location_city",
    "location_country",
    "is_international",
    "txn_timestamp",
    "txn_date",
    "txn_hour",
    "day_of_week",
)

# An extract may contain several versions of a transaction; analyses that deduplicate keep the earliest.
FIRST_VERSION = DeduplicationPolicy(
    ("transaction_id",), ("created_at", "account_id", "amount"), "least"
)


def _rejection_conditions(limits: Thresholds) -> dict[str, Column]:
    amount = F.col("amount")
    return {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_account_id": F.col("account_id").isNull(),
        "null_amount": amount.isNull(),
        "amount_not_positive": amount <= 0,
        "amount_too_large": amount >= limits.implausible_amount,
    }


def filter_valid_transactions(
    transactions: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Keep rows with non-null transaction and account IDs and an amount in the valid range."""
    for is_invalid in _rejection_conditions(limits).values():
        transactions = transactions.filter(~is_invalid)
    return transactions


def filter_timestamped_transactions(
    transactions: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Keep valid transactions with a non-null `created_at`."""
    return filter_valid_transactions(transactions, limits).filter(
        "created_at IS NOT NULL"
    )


def find_rejected_transactions(
    transactions: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return invalid rows with all their columns and a `reason` naming the first failed check."""
    reason = F.coalesce(
        *[
            F.when(is_invalid, name)
            for name, is_invalid in _rejection_conditions(limits).items()
        ]
    )
    return transactions.select(reason.alias("reason"), "*").filter("reason IS NOT NULL")


def stage_transactions(
    transactions: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return valid transactions with defaults for null strings, lowercase labels and calendar fields."""
    created_at = F.col("created_at")
    column_exprs = {
        "amount": F.col("amount").cast(MONEY),
        "risk_score": F.col("risk_score").cast(SCORE),
        "category": F.lower("category"),
        "status": F.lower("status"),
        "txn_timestamp": created_at,
        "txn_date": created_at.cast("date"),
        "txn_hour": F.hour(created_at),
        "day_of_week": F.dayofweek(created_at) - 1,
    }
    valid = filter_valid_transactions(transactions, limits)
    return valid.fillna(TEXT_DEFAULTS).withColumns(column_exprs).select(*STAGED_COLUMNS)


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Drop accounts with a null ID, cast amounts to two decimal places and default null credit limits to zero."""
    money_columns = {
        "balance": F.col("balance").cast(MONEY),
        "credit_limit": coalesce_to_zero(F.col("credit_limit"), MONEY),
    }
    return (
        accounts.filter("account_id IS NOT NULL")
        .withColumns(money_columns)
        .select(*ACCOUNT_COLUMNS)
    )
