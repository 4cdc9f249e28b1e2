"""Validation and deduplication rules for the bronze transaction change log.

Delivery is at-least-once and unordered: a change may be duplicated, replayed days later under a new
offset, or arrive after a newer one. Changes are ordered by source timestamp; offset and partition are
only tie-breakers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.schemas import CHANGE_ORDER, OPERATIONS

CHANGE_KEY = ("transaction_id", "__source_ts_ms")
POSITION_ORDER = ("msg_offset", "msg_partition")
ARRIVAL_ORDER = ("ingested_at", *POSITION_ORDER)

LATEST_CHANGE = DeduplicationPolicy(("transaction_id",), CHANGE_ORDER, "greatest")
FIRST_DELIVERY = DeduplicationPolicy(CHANGE_KEY, POSITION_ORDER, "least")
LAST_DELIVERY = DeduplicationPolicy(CHANGE_KEY, POSITION_ORDER, "greatest")


def is_valid_change() -> Column:
    """Return whether a row has a transaction ID, a source timestamp and a known operation. Never null."""
    has_required_fields = F.expr(
        "transaction_id IS NOT NULL AND __source_ts_ms IS NOT NULL AND __op IS NOT NULL"
    )
    return has_required_fields & F.col("__op").isin(*OPERATIONS)


def is_delete() -> Column:
    """Return whether a change is a delete. Most delete records contain only the key."""
    return F.col("__op") == "d"


def filter_valid_changes(bronze: DataFrame) -> DataFrame:
    """Return only the valid change records."""
    return bronze.filter(is_valid_change())


def latest_changes(bronze: DataFrame) -> DataFrame:
    """Return the latest valid change for each transaction, which may be a delete."""
    return LATEST_CHANGE.winners(filter_valid_changes(bronze))
