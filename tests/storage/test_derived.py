import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.operators.totals import GroupedSums
from tallylake.storage.epochs import EpochKind
from tallylake.storage.derived import RunningTotals, UnrelatedSourceError
from tallylake.storage.table import TableSpec
from tests.support.compare import to_sorted_tuples
from tests.support.rows import frame

COLUMNS = {"id": "bigint", "version": "bigint", "shelf": "string"}
ITEMS = TableSpec("items", COLUMNS, keys=("id",), tracks_changes=True)
STOCK = RunningTotals(
    TableSpec("stock", {"shelf": "string", "items": "bigint"}, keys=("shelf",)),
    GroupedSums(("shelf",), {"items": "1"}),
)


class InventorySimulator:
    """Applies the same random item moves to a table and to an in-memory reference dict."""

    def __init__(self, lake):
        self.items = lake.table(ITEMS)
        self.stock = lake.table(STOCK.spec)
        self._shelves, self._draw = {}, random.Random(6)

    def move_some(self):
        moves = {
            self._draw.randrange(8): self._draw.choice(["a", "b", None, "sold"])
            for _ in range(5)
        }
        self._shelves |= moves
        changes = [(key, self.items.version(), shelf) for key, shelf in moves.items()]
        dedup_policy = DeduplicationPolicy(("id",), ("version",))
        self.items.merge(
            frame(self.items.spark, COLUMNS, changes),
            dedup_policy,
            deleted=F.col("shelf") == "sold",
        )

    def refresh_and_compare(self):
        STOCK.refresh(self.stock, self.items)
        expected = Counter(shelf for shelf in self._shelves.values() if shelf != "sold")
        assert Counter(to_sorted_tuples(self.stock.read())) == Counter(expected.items())


@pytest.fixture
def warehouse(lake, monkeypatch):
    monkeypatch.setattr("tallylake.storage.table.MAX_PATCHES", 2)
    warehouse = InventorySimulator(lake)
    warehouse.move_some()
    warehouse.refresh_and_compare()
    return warehouse


def test_totals_refresh_incrementally_across_source_compactions(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse.stock, "replace", None)
    for _ in range(5):
        warehouse.move_some()
        warehouse.refresh_and_compare()


def test_totals_are_rebuilt_when_unprocessed_patches_were_deleted(warehouse):
    for _ in range(4):
        warehouse.move_some()
    for folder in warehouse.items.epochs.superseded():
        shutil.rmtree(folder)
    warehouse.refresh_and_compare()
    assert [epoch.kind for epoch in warehouse.stock.epochs.all()] == [
        EpochKind.FULL,
        EpochKind.FULL,
    ]


def test_refresh_does_not_overwrite_populated_table_from_unrelated_source(lake):
    warehouse = InventorySimulator(lake)
    warehouse.stock.replace(frame(lake.spark, STOCK.spec.columns, [("a", 1_000)]))
    warehouse.move_some()
    with pytest.raises(UnrelatedSourceError):
        STOCK.refresh(warehouse.stock, warehouse.items)
    assert to_sorted_tuples(warehouse.stock.read()) == [("a", 1_000)]
