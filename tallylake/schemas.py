"""Schemas for the bank's source tables, broker messages and the bronze log.

A schema is an ordered mapping from column name to SQL type. All timestamps are `timestamp_ntz` in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

Columns = Mapping[str, str]

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
SCORE = "decimal(4,3)"
SCORE_TOTAL = "decimal(18,3)"
PERCENT = "decimal(5,2)"
TIME = "timestamp_ntz"

ACCOUNT_COLUMNS: Columns = {
    "account_id": "bigint",
    "user_id": "bigint",
    "full_name": "string",
    "email": "string",
    "account_type": "string",
    "balance": MONEY,
    "credit_limit": MONEY,
    "currency": "string",
    "status": "string",
    "country": "string",
    "created_at": TIME,
    "updated_at": TIME,
}

TRANSACTION_COLUMNS: Columns = {
    "transaction_id": "bigint",
    "account_id": "bigint",
    "txn_type": "string",
    "amount": MONEY,
    "merchant": "string",
    "merchant_category": "string",
    "category": "string",
    "status": "string",
    "risk_score": SCORE,
    "ip_address": "string",
    "device_type": "string",
    "location_city": "string",
    "location_country": "string",
    "is_international": "boolean",
    "created_at": TIME,
}

PAYMENT_COLUMNS: Columns = {
    "payment_id": "bigint",
    "from_account": "bigint",
    "to_account": "bigint",
    "amount": MONEY,
    "payment_method": "string",
    "status": "string",
    "fee": "decimal(10,2)",
    "reference_id": "string",
    "created_at": TIME,
    "completed_at": TIME,
}

FLAG_COLUMNS: Columns = {
    "flag_id": "bigint",
    "transaction_id": "bigint",
    "account_id": "bigint",
    "flag_reason": "string",
    "risk_score": SCORE,
    "flagged_by": "string",
    "reviewed": "boolean",
    "created_at": TIME,
}

POSITION_COLUMNS: Columns = {"msg_partition": "int", "msg_offset": "bigint"}

MESSAGE_COLUMNS: Columns = {
    "topic": "string",
    **POSITION_COLUMNS,
    "msg_time": TIME,
    "msg_key": "string",
    "msg_value": "string",
}

# CDC metadata stored in bronze alongside the row image.
CHANGE_COLUMNS: Columns = {
    "__op": "string",
    "__source_ts_ms": "bigint",
    **POSITION_COLUMNS,
    "ingested_at": TIME,
}

# CDC operations: create, snapshot read, update, delete.
OPERATIONS = ("c", "r", "u", "d")

# Sort order for change events with the same key.
CHANGE_ORDER = ("__source_ts_ms", "msg_offset", "msg_partition")

# Values allowed by the source database.
ACCOUNT_TYPES = ("checking", "savings", "credit", "investment")
ACCOUNT_STATUSES = ("active", "frozen", "closed", "pending")
TRANSACTION_TYPES = ("deposit", "withdrawal", "payment", "transfer", "refund", "fee")
TRANSACTION_STATUSES = ("pending", "completed", "failed", "flagged", "reversed")
PAYMENT_METHODS = ("ACH", "wire", "card", "peer", "crypto")
PAYMENT_STATUSES = ("initiated", "processing", "completed", "failed", "reversed")


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def pick_columns(columns: Columns, *names: str) -> Columns:
    """Return a schema with only the named columns, in the order given."""
    return {name: columns[name] for name in names}


def to_cdc_type(sql_type: str) -> str:
    """Map a source type to its CDC message type: decimals become doubles and timestamps become strings."""
    if sql_type.startswith("decimal"):
        return "double"
    return "string" if sql_type == TIME else sql_type


@dataclass(frozen=True)
class AddedColumn:
    """A column added to the source after CDC started. Older rows get the default value."""

    name: str
    sql_type: str
    default: str | int | float | bool | None = None


@dataclass(frozen=True)
class CapturedTable:
    """A source table whose change events are published to a broker topic.

    Its bronze log is partitioned by the date of `dated_by`. That timestamp should be recent in most events;
    otherwise every micro-batch writes small files across all historical partitions.
    """

    name: str
    topic: str
    key: str
    original_columns: Columns
    dated_by: str | None = "created_at"
    added_columns: tuple[AddedColumn, ...] = ()

    @property
    def columns(self) -> Columns:
        """The source schema, including added columns."""
        return {
            **self.original_columns,
            **{column.name: column.sql_type for column in self.added_columns},
        }

    @property
    def change_columns(self) -> Columns:
        """The schema of a decoded change event."""
        row_image = {
            name: to_cdc_type(sql_type) for name, sql_type in self.columns.items()
        }
        return {**row_image, **CHANGE_COLUMNS}

    @property
    def schema_version(self) -> int:
        """The schema version, starting at 1 and incremented for each added column."""
        return 1 + len(self.added_columns)

    def widened(self, *new_columns: AddedColumn) -> CapturedTable:
        """Return a copy with columns added. Reject redefinitions, which would break stored rows."""
        conflicts = [
            column.name for column in new_columns if column.name in self.change_columns
        ]
        if conflicts:
            raise ValueError(
                f"{self.name} already has {', '.join(conflicts)}; only new columns can be added"
            )
        return replace(self, added_columns=(*self.added_columns, *new_columns))


TRANSACTIONS = CapturedTable(
    "transactions", "bank.public.transactions", "transaction_id", TRANSACTION_COLUMNS
)
ACCOUNTS = CapturedTable(
    "accounts", "bank.public.accounts", "account_id", ACCOUNT_COLUMNS, "updated_at"
)
PAYMENTS = CapturedTable(
    "payments", "bank.public.payments", "payment_id", PAYMENT_COLUMNS
)
FRAUD_FLAGS = CapturedTable(
    "fraud_flags", "bank.public.fraud_flags", "flag_id", FLAG_COLUMNS
)
CAPTURED_TABLES = (TRANSACTIONS, ACCOUNTS, PAYMENTS)

EVOLVED_TRANSACTIONS = TRANSACTIONS.widened(
    AddedColumn("device_fingerprint", "string"),
    AddedColumn("txn_channel", "string", default="app"),
)
