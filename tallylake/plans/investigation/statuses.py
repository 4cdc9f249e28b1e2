"""Account status history and detection of transactions on blocked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import from_epoch_millis
from tallylake.operators import cdc
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.joins import KeySet
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.operators.sequences import (
    first_after,
    last_before,
    add_window_aggregates,
)
from tallylake.plans.bronze.changes import is_delete
from tallylake.schemas import ACCOUNTS
from tallylake.storage.scratch import truncate_lineage

BLOCKED_STATUSES = ("frozen", "closed", "deleted")

# Tie-break order for equal timestamps: extract, CDC messages, then transactions, which see the resulting status.
_EXTRACT, _MESSAGE, _TRANSACTION = range(3)
_LATEST_PER_TIMESTAMP = DeduplicationPolicy(
    ("account_id", "at"), ("rank", "msg_offset", "msg_partition"), "greatest"
)


def build_status_records(accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Combine the accounts extract and CDC messages into one status record per account and effective time."""
    extract_records = accounts.filter("updated_at IS NOT NULL").select(
        "account_id",
        *alias_columns(
            at=F.col("updated_at"), rank=F.lit(_EXTRACT), account_status=F.col("status")
        ),
    )
    cdc_records = cdc.decode(
        cdc.get_valid_changes(messages, [ACCOUNTS]), ACCOUNTS
    ).select(
        "account_id",
        *alias_columns(
            at=from_epoch_millis(F.col("__source_ts_ms")),
            rank=F.lit(_MESSAGE),
            account_status=F.when(is_delete(), "deleted").otherwise(F.col("status")),
        ),
        "msg_offset",
        "msg_partition",
    )
    return truncate_lineage(
        _LATEST_PER_TIMESTAMP.winners(union_by_name([extract_records, cdc_records]))
    )


def build_status_periods(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 status periods, each with its previous status. The current period has a null `valid_to`."""
    status = F.struct("account_status")
    starts = add_window_aggregates(
        records, ["account_id"], ["at"], previous=last_before(status)
    )
    starts = starts.filter(~F.col("previous").eqNullSafe(status))
    periods = add_window_aggregates(
        starts,
        ["account_id"],
        ["at"],
        sample_from=records,
        until=first_after(F.col("at")),
    )
    return periods.selectExpr(
        "account_id",
        "account_status",
        "at AS valid_from",
        "until AS valid_to",
        "previous.account_status AS previous_status",
    )


def find_blocked_activity(transactions: DataFrame, records: DataFrame) -> DataFrame:
    """Find transactions made while their account was frozen, closed or deleted.

    This is an as-of join. An account's status records and distinct transaction timestamps are unioned
    into one timeline, and the latest status is forward-filled to each timestamp. Accounts that were
    never blocked are filtered out first.
    """
    is_blocked = F.col("account_status").isin(*BLOCKED_STATUSES)
    blocked_account_ids = KeySet(records.filter(is_blocked).select("account_id"))
    candidates = blocked_account_ids.keep(transactions.filter("created_at IS NOT NULL"))
    txn_timestamps = candidates.selectExpr(
        "account_id", "created_at AS at", f"{_TRANSACTION} AS rank"
    ).distinct()

    is_transaction = F.col("rank") == _TRANSACTION
    status_record = F.when(
        ~is_transaction, F.struct("account_status", F.col("at").alias("status_as_of"))
    )
    timeline = union_by_name([blocked_account_ids.keep(records), txn_timestamps])
    blocked_timestamps = (
        add_window_aggregates(
            timeline,
            ["account_id"],
            ["at", "rank"],
            in_force=last_before(status_record),
        )
        .filter(is_transaction)
        .selectExpr("account_id", "at AS created_at", "in_force.*")
        .filter(is_blocked)
    )
    return candidates.join(blocked_timestamps, ["account_id", "created_at"]).select(
        "transaction_id",
        "account_id",
        "amount",
        "status",
        "created_at",
        "account_status",
        "status_as_of",
    )
