"""Data quality rule definitions, by table."""

from tallylake import schemas
from tallylake.functions.risk import RISK_TIERS
from tallylake.operators.rules import (
    RulesByTable,
    accepted_values,
    in_range,
    not_null,
    positive,
    relationships,
    unique,
)

# Expectations for the source tables that the models depend on.
SOURCE_RULES: RulesByTable = {
    "bank_transactions": (
        not_null("transaction_id"),
        unique("transaction_id"),
        not_null("account_id"),
        relationships("account_id", "bank_accounts", "account_id"),
        not_null("amount"),
        not_null("risk_score"),
        in_range("risk_score", 0, 1),
        accepted_values("status", schemas.TRANSACTION_STATUSES),
    ),
    "bank_accounts": (
        not_null("account_id"),
        unique("account_id"),
        accepted_values("status", schemas.ACCOUNT_STATUSES),
    ),
}

# Expectations for the marts that downstream consumers depend on.
MART_RULES: RulesByTable = {
    "mart_fraud_metrics": (
        not_null("transaction_id"),
        unique("transaction_id"),
        not_null("risk_score"),
        in_range("risk_score", 0, 1),
        accepted_values("risk_tier", RISK_TIERS),
        not_null("is_fraud_suspect"),
    ),
    "mart_transaction_summary": (
        not_null("txn_date"),
        not_null("total_transactions"),
        in_range("total_transactions", low=0),
    ),
}

# The source database's CHECK and UNIQUE constraints, which are not enforced in the extracts.
CONSTRAINTS: RulesByTable = {
    "bank_accounts": (
        accepted_values("account_type", schemas.ACCOUNT_TYPES),
        accepted_values("status", schemas.ACCOUNT_STATUSES),
        unique("email"),
    ),
    "bank_transactions": (
        accepted_values("txn_type", schemas.TRANSACTION_TYPES),
        accepted_values("status", schemas.TRANSACTION_STATUSES),
        positive("amount"),
        in_range("risk_score", 0, 1),
    ),
    "bank_payments": (
        accepted_values("payment_method", schemas.PAYMENT_METHODS),
        accepted_values("status", schemas.PAYMENT_STATUSES),
        positive("amount"),
        unique("reference_id"),
    ),
}

# Source foreign keys: maps each (parent table, key) to the (child table, column) pairs that reference it.
FOREIGN_KEYS = {
    ("bank_accounts", "account_id"): (
        ("bank_transactions", "account_id"),
        ("bank_payments", "from_account"),
        ("bank_payments", "to_account"),
        ("fraud_flags", "account_id"),
    ),
    ("bank_transactions", "transaction_id"): (("fraud_flags", "transaction_id"),),
}

# The timestamp column used to check each table's freshness.
LOADED_AT_COLUMNS = {
    "bank_transactions": "created_at",
    "bank_accounts": "updated_at",
    "bank_payments": "created_at",
    "fraud_flags": "created_at",
}
