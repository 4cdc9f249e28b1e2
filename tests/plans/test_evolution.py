import hashlib

import pytest

from tallylake.plans.evolution.added_columns import backfill_fingerprints
from tallylake.plans.evolution.drift import compare_period_schemas
from tallylake.schemas import TRANSACTIONS, AddedColumn
from tests.support.compare import to_sorted_tuples
from tests.support.rows import NOON, envelope, flat, frame, message, millis, transaction


def test_removed_and_retyped_fields_are_breaking(spark):
    before = flat(
        {"transaction_id": 1, "amount": 1.5, "merchant": "a", "geo": None},
        "c",
        millis(NOON) - 1,
    )
    after = envelope(
        {"transaction_id": 2, "amount": "1.5", "geo": {}}, "c", millis(NOON)
    )
    messages = frame(spark, "change_messages", [message(before), message(after)])
    drift = compare_period_schemas(messages, TRANSACTIONS, NOON)
    assert to_sorted_tuples(
        drift, "field_name", "after_types", "difference", "is_breaking"
    ) == [
        ("amount", "string", "retyped", True),
        ("geo", "object", "added", False),
        ("merchant", None, "removed", True),
        ("transaction_id", "number", "same", False),
    ]


def test_adding_existing_column_raises():
    with pytest.raises(ValueError, match="already has amount"):
        TRANSACTIONS.widened(AddedColumn("amount", "string"))


def test_fingerprint_backfill_fills_only_nulls_and_is_idempotent(spark):
    rows = [
        transaction(1, ip_address=""),
        transaction(2, ip_address="", device_fingerprint="own"),
    ]
    backfilled = backfill_fingerprints(
        frame(spark, "bank_transactions", [*rows, transaction(3)])
    )
    assert to_sorted_tuples(
        backfilled, "transaction_id", "device_fingerprint", "was_filled"
    ) == [
        (1, hashlib.md5(b"").hexdigest(), True),
        (2, "own", False),
        (3, None, False),
    ]
    assert backfill_fingerprints(backfilled).filter("was_filled").isEmpty()
