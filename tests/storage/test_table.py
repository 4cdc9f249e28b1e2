from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.operators.joins import SALT_BUCKET_ROWS_SETTING
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.storage import epochs
from tallylake.storage import table as table_module
from tallylake.storage.epochs import EpochKind, TableNotFoundError
from tallylake.storage.lake import open_table
from tallylake.storage.table import SIGN_COLUMN, Table, TableSpec
from tests.support.compare import to_sorted_tuples
from tests.support.probes import list_data_files, failing, partitions, get_physical_plan
from tests.support.rows import frame

COLUMNS = {"id": "bigint", "version": "bigint", "shelf": "string"}
ITEMS = TableSpec("items", COLUMNS, keys=("id",))
LATEST_VERSION = DeduplicationPolicy(("id",), ("version",))


def merge(table, *changes):
    """Merge the changes into the table, treating a null shelf as a delete."""
    table.merge(
        frame(table.spark, COLUMNS, changes),
        LATEST_VERSION,
        deleted=F.col("shelf").isNull(),
    )


def test_merge_inserts_updates_and_deletes(lake):
    items = lake.table(ITEMS)
    merge(items, (1, 1, "a"), (2, 1, "a"), (3, 1, "a"))
    before_df = items.read()
    merge(items, (2, 3, "c"), (2, 2, "b"), (3, 2, None), (4, 1, "a"))

    assert to_sorted_tuples(items.read()) == [(1, 1, "a"), (2, 3, "c"), (4, 1, "a")]
    assert to_sorted_tuples(open_table(lake.spark, items.path)) == to_sorted_tuples(
        items.read()
    )
    assert to_sorted_tuples(before_df) == [(1, 1, "a"), (2, 1, "a"), (3, 1, "a")]


def test_stale_and_duplicate_changes_write_no_data_files(lake):
    items = lake.table(ITEMS)
    merge(items, (1, 5, "a"), (2, 5, None))
    files_before = list_data_files(items.path)
    merge(items, (1, 5, "b"), (2, 4, "b"))
    assert list_data_files(items.path) == files_before

    merge(items, (2, 6, "c"))
    assert to_sorted_tuples(items.read()) == [(1, 5, "a"), (2, 6, "c")]


def test_empty_batches_leave_empty_table_unchanged(lake):
    items = lake.table(ITEMS)
    for _ in range(3):
        merge(items)
    assert items.version() == 1


def test_row_moves_between_partitions_without_rewriting_them(lake):
    items = lake.table(replace(ITEMS, partition_by=("shelf",)))
    merge(items, *[(item_id, 1, "a") for item_id in range(100)])
    files_before = list_data_files(items.path)
    merge(items, (7, 2, "b"))

    assert files_before.items() <= list_data_files(items.path).items()
    assert [
        pq.read_metadata(path).num_rows
        for path in list_data_files(items.path).keys() - files_before
    ] == [1]
    assert partitions(items.path) == {"shelf=a", "shelf=b"}
    assert to_sorted_tuples(
        items.read().filter("shelf = 'a' AND id BETWEEN 6 AND 8"), "id"
    ) == [(6,), (8,)]


def test_failed_write_leaves_table_readable_and_can_be_retried(lake):
    items = lake.table(ITEMS)
    changes_df = frame(lake.spark, COLUMNS, [(1, 2, "b")])
    merge(items, (1, 1, "a"))
    with pytest.raises(Exception, match="made to fail"):
        items.merge(changes_df, LATEST_VERSION, failing)
    with pytest.raises(Exception, match="made to fail"):
        items.replace(failing(changes_df))
    assert to_sorted_tuples(items.read()) == [(1, 1, "a")]

    items.merge(changes_df, LATEST_VERSION)
    assert to_sorted_tuples(items.read()) == [(1, 2, "b")]


def test_superseded_folders_are_retained_and_listed_for_cleanup(lake):
    items = lake.table(ITEMS)
    merge(items, (1, 1, "a"))
    merge(items, (1, 2, "b"))
    assert items.epochs.superseded() == []

    before_df = items.read()
    epochs_before = items.epochs.all()
    items.compact()
    assert items.epochs.superseded() == [
        items.epochs.folder(epoch) for epoch in epochs_before
    ]
    assert (
        to_sorted_tuples(before_df) == to_sorted_tuples(items.read()) == [(1, 2, "b")]
    )


def test_sync_writes_only_changed_rows(lake):
    items = lake.table(ITEMS)
    expected = [(1, 1, "a"), (2, 1, None), (4, 1, "a"), (None, 2, "a")]
    items.sync(
        frame(
            lake.spark, COLUMNS, [(1, 1, "a"), (2, 1, "a"), (3, 1, "a"), (None, 1, "a")]
        )
    )
    for _ in range(2):
        items.sync(frame(lake.spark, COLUMNS, expected))
        assert (to_sorted_tuples(items.read()), items.version()) == (expected, 2)


def test_change_feed_reports_added_and_removed_rows(lake):
    items = lake.table(replace(ITEMS, tracks_changes=True))
    merge(items, (1, 1, "a"), (2, 1, "a"), (3, 1, None))
    merge(items, (1, 2, "b"), (2, 2, None), (3, 2, "c"))

    changes = to_sorted_tuples(items.changes_since(1), "id", "shelf", SIGN_COLUMN)
    assert changes == [(1, "a", -1), (1, "b", 1), (2, "a", -1), (3, "c", 1)]
    assert items.changes_since(0) is None


@pytest.mark.parametrize(
    ("size", "kinds"),
    [
        (3, [EpochKind.SNAPSHOT]),
        (100, [EpochKind.FULL, EpochKind.PATCH, EpochKind.PATCH]),
    ],
)
def test_auto_compaction_snapshots_only_when_cost_effective_and_keeps_tombstones(
    lake, monkeypatch, size, kinds
):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(table_module, "OPENING_COST_ROWS", 0)
    items = lake.table(ITEMS)
    merge(items, *[(item_id, 1, "a") for item_id in range(size)])
    merge(items, (0, 2, "b"), (1, 3, None))
    merge(items, (0, 3, "c"))
    assert [epoch.kind for epoch in items.epochs.current()] == kinds

    merge(items, (1, 2, "stale"))
    assert to_sorted_tuples(items.read()) == [
        (0, 3, "c"),
        *[(item_id, 1, "a") for item_id in range(2, size)],
    ]


def test_merge_during_compaction_is_not_lost(lake, monkeypatch):
    items = lake.table(ITEMS)
    original_write = epochs.write_measured
    merge(items, (1, 1, "a"))
    merge(items, (2, 1, "a"))

    def write_with_concurrent_merge(*args):
        monkeypatch.undo()
        merge(items, (1, 2, "meanwhile"))
        return original_write(*args)

    monkeypatch.setattr(epochs, "write_measured", write_with_concurrent_merge)
    Table.at(lake.spark, items.path).compact()
    assert [epoch.kind for epoch in items.epochs.current()] == [
        EpochKind.SNAPSHOT,
        EpochKind.PATCH,
    ]
    assert to_sorted_tuples(items.read()) == [(1, 2, "meanwhile"), (2, 1, "a")]


@pytest.mark.parametrize(
    "changes", [[], [(1, 1, None)], [(1, 1, "007")]], ids=["none", "delete", "digits"]
)
def test_partitioned_table_keeps_schema_when_opened_without_spec(lake, changes):
    items = lake.table(replace(ITEMS, partition_by=("shelf",)))
    merge(items, *changes)
    df = open_table(lake.spark, items.path)
    assert (df.dtypes, to_sorted_tuples(df)) == (
        list(COLUMNS.items()),
        to_sorted_tuples(items.read()),
    )


def test_table_not_found_error_includes_path(lake):
    with pytest.raises(TableNotFoundError, match="cannot read a table at .*/nowhere"):
        open_table(lake.spark, lake.path("nowhere"))


@pytest.mark.parametrize(("lot_rows", "shuffles"), [(100, 1), (2, 2)])
def test_initial_load_shuffles_once_unless_keys_are_skewed(
    configured, tmp_path, monkeypatch, lot_rows, shuffles
):
    items = Table(
        configured({SALT_BUCKET_ROWS_SETTING: lot_rows}), str(tmp_path), ITEMS
    )
    original_write, plans = epochs.write_measured, []

    def write_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(epochs, "write_measured", write_spy)
    changes_df = frame(
        items.spark, COLUMNS, [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "a")]
    )
    items.merge(changes_df, LATEST_VERSION, is_stored=True)
    assert to_sorted_tuples(items.read()) == [(1, 3, "c"), (2, 1, "a")]
    assert [plan.count(") Exchange") for plan in plans] == [shuffles]
