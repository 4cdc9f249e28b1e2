from decimal import Decimal

from tallylake.plans.silver.history import (
    compute_transition_statistics,
    build_version_history,
)
from tallylake.plans.silver.tables import (
    CHANGE_LOG,
    backfill,
    resolve_current_state,
    merge_change_log,
)
from tests.support.compare import to_sorted_tuples
from tests.support.probes import list_data_files, partitions
from tests.support.rows import change, append_extract_file, frame


def test_current_state_uses_latest_change_without_falling_back(spark):
    changes = [
        *[change(1, "u", 2, status="newer"), change(1, "c", 1)],
        *[change(2, "c", 1), change(2, "d", 2), change(2, "c", 1)],
        *[change(3, "d", 1), change(3, "r", 2, status="revived")],
        *[change(4, "c", 1), change(4, "u", 2, created_at="unreadable")],
        *[
            change(5, "c", 1),
            change(5, "u", 1, status="later offset"),
            change(5, "x", 9),
        ],
    ]
    state = to_sorted_tuples(
        resolve_current_state(frame(spark, "txn_changes", changes)),
        "transaction_id",
        "status",
    )
    assert state == [(1, "newer"), (3, "revived"), (5, "later offset")]


def test_backfill_creates_silver_then_merges_incrementally(spark, tmp_path):
    bronze_path = f"{tmp_path}/txn_changes.parquet"
    silver_path = f"{tmp_path}/silver"
    append_extract_file(tmp_path, "txn_changes", [change(1, "c", 1), change(2, "c", 1)])
    backfill(spark, bronze_path, silver_path)
    assert partitions(silver_path) == {"txn_date=2025-03-05"}

    append_extract_file(
        tmp_path,
        "txn_changes",
        [change(1, "d", 2), change(2, "u", 2, amount=None), change(3, "c", 2)],
    )
    merged = backfill(spark, bronze_path, silver_path).filter(
        "processed_at IS NOT NULL"
    )
    assert to_sorted_tuples(merged, "transaction_id", "amount") == [
        (2, Decimal(0)),
        (3, Decimal(10)),
    ]

    files_before = list_data_files(silver_path)
    backfill(spark, bronze_path, silver_path)
    assert list_data_files(silver_path) == files_before


def test_change_log_keeps_first_delivery_when_merged_out_of_order(lake):
    originals = [
        change(1, "c", 1, status="original"),
        change(2, "d", 1),
        change(1, "u", 2, status="next"),
    ]
    replays = [change(1, "c", 1, status="replay"), change(2, "u", 1)]
    log = lake.table(CHANGE_LOG)
    for batch in (replays, originals):
        merge_change_log(frame(lake.spark, "txn_changes", batch), log)
    assert to_sorted_tuples(log.read(), "__source_ts_ms", "status") == [
        (1, "original"),
        (2, "next"),
    ]


def make_transaction_lifecycle(spark):
    pending = [
        change(1, "c", 10, status="pending"),
        change(1, "u", 20, status="Pending"),
    ]
    return frame(
        spark,
        "txn_changes",
        [change(1, "c", 70), change(1, "d", 40), *pending, *pending],
    )


def test_versions_are_numbered_and_closed_by_next_change(spark):
    history = build_version_history(make_transaction_lifecycle(spark))
    periods = to_sorted_tuples(
        history, "version_no", "valid_from_ms", "valid_to_ms", "ended_by_delete"
    )
    assert periods == [(1, 10, 20, False), (2, 20, 40, True), (3, 70, None, False)]


def test_transition_duration_is_measured_from_state_start(spark):
    transitions = to_sorted_tuples(
        compute_transition_statistics(make_transaction_lifecycle(spark)),
        "from_state",
        "to_state",
        "max_ms",
    )
    assert transitions == [("deleted", "completed", 30), ("pending", "deleted", 30)]
