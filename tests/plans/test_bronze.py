import pytest

from tallylake.plans.bronze.changes import latest_changes
from tallylake.plans.bronze.compaction import (
    INVALID_CHANGES,
    compact_changes,
    compact_log,
)
from tallylake.plans.bronze.landing import QUARANTINE_LOG, quarantine_messages
from tallylake.plans.bronze.snapshot import load_snapshot
from tallylake.plans.silver.tables import to_source_rows, resolve_current_state
from tallylake.schemas import CAPTURED_TABLES, TRANSACTION_COLUMNS
from tallylake.sources.files import SchemaMismatchError
from tallylake.storage.lake import open_table
from tests.support.compare import to_sorted_tuples
from tests.support.probes import partitions
from tests.support.rows import (
    NOON,
    change,
    append_extract_file,
    flat,
    frame,
    later,
    message,
    millis,
    transaction,
)


def test_quarantine_rerun_does_not_duplicate_messages(lake):
    # The malformed messages are synthetic test data.
    first_batch = [message("{cut"), message(flat({"transaction_id": 1}))]
    log = lake.log(QUARANTINE_LOG)
    for messages in (first_batch, [*first_batch, message("{}")]):
        quarantine_messages(
            frame(lake.spark, "change_messages", messages), CAPTURED_TABLES, log
        )
    assert to_sorted_tuples(log.read(), "reason", "msg_value") == [
        ("bad_operation", "{}"),
        ("not_json_object", "{cut"),
    ]


def test_snapshot_overwrites_previous_load_and_resolves_to_source_rows(lake, tmp_path):
    next_day = later(days=1, microseconds=1)
    rows = [
        transaction(1, amount="9999999999999.99"),
        transaction(2, created_at=next_day),
    ]
    append_extract_file(
        tmp_path, "bank_transactions", [*rows, rows[0], transaction(None)]
    )
    for snapshot_time in (later(days=2), later(days=3)):
        bronze = load_snapshot(
            f"{tmp_path}/bank_transactions.parquet", lake, snapshot_time
        )

    assert (
        to_sorted_tuples(bronze, "__op", "__source_ts_ms")
        == [("r", millis(later(days=3)))] * 2
    )
    assert partitions(lake.root) == {"event_date=2025-03-05", "event_date=2025-03-06"}
    resolved = to_sorted_tuples(
        to_source_rows(resolve_current_state(bronze).drop("created_at")),
        *TRANSACTION_COLUMNS,
    )
    assert resolved == to_sorted_tuples(frame(lake.spark, TRANSACTION_COLUMNS, rows))


def test_snapshot_rejects_mismatched_schema(lake, small_dir):
    with pytest.raises(SchemaMismatchError, match="transaction_id is missing"):
        load_snapshot(f"{small_dir}/bank_payments.parquet", lake, NOON)


def test_compaction_preserves_latest_state_and_recent_changes(lake):
    cutoff = later(days=1)
    replayed = change(1, "c", 1, ingested_at=cutoff)
    old_changes = [
        change(1, "c", 1),
        change(1, "d", 2),
        change(2, "c", 1),
        change(2, "u", 3),
        change(None, "u", 4),
    ]
    bronze = frame(lake.spark, "txn_changes", [*old_changes, replayed, replayed])
    compacted = compact_log(bronze, lake, cutoff)

    retained = to_sorted_tuples(compacted, "transaction_id", "__op", "segment")
    assert retained == [(1, "c", "tail"), (1, "d", "snapshot"), (2, "u", "snapshot")]
    assert to_sorted_tuples(
        latest_changes(compacted), *bronze.columns
    ) == to_sorted_tuples(latest_changes(bronze))
    assert to_sorted_tuples(compact_changes(compacted, cutoff)) == to_sorted_tuples(
        compacted
    )
    assert to_sorted_tuples(
        open_table(lake.spark, lake.path(INVALID_CHANGES)), "__source_ts_ms"
    ) == [(4,)]
