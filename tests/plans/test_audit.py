from tallylake.plans.audit.delivery import find_offset_gaps
from tallylake.plans.audit.reconciliation import (
    compare_daily_counts,
    find_mismatches,
    compute_fingerprint,
)
from tallylake.schemas import POSITION_COLUMNS
from tests.support.compare import to_sorted_tuples
from tests.support.rows import change, frame, later, transaction


def test_finds_offset_gaps_within_and_across_64_bit_words(spark):
    offsets = [5, 5, *range(7, 63), *range(65, 200), 2**40]
    positions = [*[("a", 0, offset) for offset in offsets], ("a", 1, 6), ("b", 0, 64)]
    gaps = find_offset_gaps(
        frame(spark, {"topic": "string", **POSITION_COLUMNS}, positions)
    )
    assert to_sorted_tuples(gaps, "first_missing", "last_missing") == [
        (6, 6),
        (63, 64),
        (200, 2**40 - 1),
    ]


def test_key_reconciliation_finds_mismatches_when_row_counts_match(spark):
    delayed_txn = transaction(5, created_at=later(seconds=1))
    source_df = frame(
        spark, "bank_transactions", [*map(transaction, (1, 2, 3)), delayed_txn]
    )
    inserts = [change(key, "c", 1) for key in (1, 4, 6)]
    bronze_df = frame(
        spark,
        "txn_changes",
        [*inserts, change(2, "c", 1, amount=10.01), change(3, "d", 1)],
    )

    assert to_sorted_tuples(
        compare_daily_counts(source_df, bronze_df), "shortfall", "verdict"
    ) == [(0, "pass")]
    assert to_sorted_tuples(
        find_mismatches(source_df, bronze_df), "transaction_id", "issue"
    ) == [
        (2, "differs"),
        (3, "missing_in_lake"),
        (4, "missing_in_source"),
        (5, "delayed"),
        (6, "missing_in_source"),
    ]


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def fingerprint_rows(*rows):
        return compute_fingerprint(frame(spark, {"left": "int", "right": "int"}, rows))

    assert (
        fingerprint_rows((1, None), (2, 3))
        == fingerprint_rows((2, 3), (1, None))
        != fingerprint_rows((None, 1), (2, 3))
    )
