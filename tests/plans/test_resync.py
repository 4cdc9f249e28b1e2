import pytest

from tallylake.plans.audit import resync as resync_module
from tallylake.plans.audit.resync import (
    CONFLICTS,
    ResyncMismatchError,
    apply_to_layers,
    resync,
)
from tallylake.plans.bronze.changes import latest_changes
from tallylake.plans.bronze.landing import bronze_log_spec, import_changes
from tallylake.plans.gold.tables import VOLUME_BY_MINUTE
from tallylake.plans.silver.tables import CURRENT
from tallylake.schemas import TRANSACTIONS
from tallylake.storage.lake import Lake
from tallylake.storage.log import MessageLog
from tests.support.compare import to_sorted_tuples
from tests.support.probes import list_data_files
from tests.support.rows import change, frame, later, millis, transaction


def test_repairs_propagate_to_all_layers_and_survive_rerun_and_replay(spark, lake):
    exported_at = later(days=1)
    bronze = lake.log(bronze_log_spec(TRANSACTIONS))
    existing = [
        change(key, "c", 1, merchant="Shop", is_international=False)
        for key in (1, 2, 3, 4)
    ]
    changes = frame(
        spark, "txn_changes", [*existing, change(5, "c", millis(exported_at))]
    )
    import_changes(changes, bronze)
    apply_to_layers(bronze.read(), lake)
    amounts = [
        (1, "10.00"),
        (1, "11.00"),
        (2, "20.00"),
        (4, "41.00"),
        (4, "42.00"),
        (6, "60.00"),
        (6, "60.00"),
    ]
    export = frame(
        spark,
        "bank_transactions",
        [transaction(key, amount=amount) for key, amount in amounts],
    )

    repairs = to_sorted_tuples(
        resync(export, lake, exported_at), "transaction_id", "repair", "amount"
    )
    assert repairs == [
        (2, "update", 20),
        (3, "delete", None),
        (4, "conflict", 10),
        (6, "insert", 60),
    ]
    apply_to_layers(changes, lake)
    assert to_sorted_tuples(resync(export, lake, exported_at), "repair") == [
        ("conflict",)
    ]

    assert bronze.read().count() == 5 + 3
    current = to_sorted_tuples(lake.table(CURRENT).read(), "transaction_id", "amount")
    assert current == [(1, 10), (2, 20), (4, 10), (5, 10), (6, 60)]
    assert to_sorted_tuples(
        lake.table(VOLUME_BY_MINUTE.spec).read(), "total_volume"
    ) == [(110,)]
    assert to_sorted_tuples(
        lake.table(CONFLICTS).read(), "transaction_id", "amount"
    ) == [(4, 41), (4, 42)]


def test_full_row_comparison_runs_only_on_mismatched_transactions(
    spark, lake, monkeypatch
):
    original_differences = resync_module._differences
    compared_ids = []

    def spy_differences(exported, history, exported_at):
        compared_ids.append(
            {
                key
                for df in (exported, history)
                for (key,) in to_sorted_tuples(df, "transaction_id")
            }
        )
        return original_differences(exported, history, exported_at)

    def make_fields(merchant, category):
        return {
            "merchant": merchant,
            "merchant_category": category,
            "is_international": False,
        }

    monkeypatch.setattr(resync_module, "_differences", spy_differences)
    existing = {
        1: make_fields("a", "b"),
        2: make_fields("a,b", "c"),
        3: make_fields("a", None),
        4: make_fields("a", ""),
    }
    exported = {
        1: make_fields("a", "b"),
        2: make_fields("a", "b,c"),
        3: make_fields(None, "a"),
        4: make_fields("a", None),
    }
    changes = frame(
        spark,
        "txn_changes",
        [change(key, "c", 1, **fields) for key, fields in existing.items()],
    )
    import_changes(changes, lake.log(bronze_log_spec(TRANSACTIONS)))
    export = frame(
        spark,
        "bank_transactions",
        [transaction(key, **fields) for key, fields in exported.items()],
    )

    repairs = to_sorted_tuples(
        resync(export, lake, later(days=1)), "transaction_id", "repair"
    )
    assert (repairs, compared_ids) == (
        [(2, "update"), (3, "update"), (4, "update")],
        [{2, 3, 4}, set()],
    )


def test_verification_covers_transactions_outside_repair_set(spark, lake, monkeypatch):
    def inject_concurrent_write(*_):
        import_changes(
            frame(spark, "txn_changes", [change(9, "c", 1)]),
            lake.log(bronze_log_spec(TRANSACTIONS)),
        )

    monkeypatch.setattr(resync_module, "apply_to_layers", inject_concurrent_write)
    with pytest.raises(ResyncMismatchError):
        resync(frame(spark, "bank_transactions", [transaction(1)]), lake, later(days=1))


def append_to_bronze(lake, *changes):
    import_changes(
        frame(lake.spark, "txn_changes", changes),
        lake.log(bronze_log_spec(TRANSACTIONS)),
    )


def make_exported_change(key, **fields):
    return change(
        key, "c", 1, **{"merchant": "Shop", "is_international": False} | fields
    )


def test_matching_unchanged_transaction_is_resolved_once(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "a 100% lake"))
    resolved_ids = []

    def spy_latest_changes(history):
        resolved_ids.extend(
            {key for (key,) in to_sorted_tuples(history, "transaction_id")}
        )
        return latest_changes(history)

    monkeypatch.setattr(resync_module, "latest_changes", spy_latest_changes)
    duplicate = make_exported_change(1)
    undated = transaction(2, created_at=None, merchant=None)
    append_to_bronze(
        lake,
        duplicate,
        duplicate,
        make_exported_change(2),
        make_exported_change(3),
        make_exported_change(None),
    )
    conflicts = [transaction(3, amount=None), transaction(3, amount="30.00")]
    export = frame(
        spark,
        "bank_transactions",
        [transaction(1), transaction(None), undated, undated, *conflicts, *conflicts],
    )

    repairs = to_sorted_tuples(
        resync(export, lake, later(days=1)), "transaction_id", "repair"
    )
    assert repairs == [(2, "update"), (3, "conflict")]
    assert to_sorted_tuples(
        lake.table(CONFLICTS).read(), "transaction_id", "amount"
    ) == [(3, 30), (3, None)]
    assert resolved_ids.count(1) == 1


def test_verification_fails_when_repairs_are_not_written(spark, lake, monkeypatch):
    append_to_bronze(lake, make_exported_change(1, amount=11.0))
    monkeypatch.setattr(MessageLog, "append", lambda *_: None)
    with pytest.raises(ResyncMismatchError):
        resync(frame(spark, "bank_transactions", [transaction(1)]), lake, later(days=1))


@pytest.mark.parametrize("mishap", ["deleted", "file lost"])
def test_verification_fails_when_matching_transaction_is_removed(
    spark, lake, monkeypatch, mishap
):
    append_to_bronze(lake, make_exported_change(1))
    (data_file,) = list_data_files(lake.root)
    faults = {
        "deleted": lambda *_: append_to_bronze(lake, change(1, "d", 2)),
        "file lost": lambda *_: data_file.unlink(),
    }
    monkeypatch.setattr(resync_module, "apply_to_layers", faults[mishap])
    with pytest.raises(ResyncMismatchError):
        resync(
            frame(spark, "bank_transactions", [transaction(1), transaction(2)]),
            lake,
            later(days=1),
        )
