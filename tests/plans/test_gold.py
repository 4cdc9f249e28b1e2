from datetime import date
from decimal import Decimal

from tallylake.plans.gold import tables as gold
from tallylake.storage.epochs import EpochKind
from tests.support.compare import to_sorted_tuples
from tests.support.probes import partitions
from tests.support.rows import NOON, change, frame

INITIAL_CHANGES = [
    change(1, "c", 1),
    change(2, "c", 1, created_at="2025-03-06T12:00:00Z"),
    change(3, "c", 1, created_at="2025-03-07T12:00:00Z", account_id=2),
]
# The second batch deletes account 1's latest transaction and leaves account 2 with no transactions.
SECOND = [
    change(2, "d", 2),
    change(
        3,
        "u",
        2,
        created_at="2025-03-08T12:00:00Z",
        account_id=None,
        txn_type=None,
        risk_score=0.95,
    ),
]


def test_incremental_refresh_matches_full_rebuild_after_partial_run(lake):
    layer = gold.GoldLayer(lake)
    second_batch = frame(lake.spark, "txn_changes", SECOND)
    layer.apply(frame(lake.spark, "txn_changes", INITIAL_CHANGES))
    contributions = lake.table(gold.CONTRIBUTIONS)
    gold.merge_contributions(second_batch, contributions)
    gold.FRAUD_SUMMARY.refresh(lake.table(gold.FRAUD_SUMMARY.spec), contributions)
    layer.apply(second_batch)

    live_transactions = gold.resolve_live_transactions(
        frame(lake.spark, "txn_changes", INITIAL_CHANGES + SECOND)
    )
    for definition in gold.GOLD_TABLES:
        table = lake.table(definition.spec)
        stored = table.read().drop("processed_at")
        assert to_sorted_tuples(stored) == to_sorted_tuples(
            definition.build(live_transactions), *stored.columns
        )
        assert [epoch.kind for epoch in table.epochs.all()] == [
            EpochKind.FULL,
            EpochKind.PATCH,
        ]
    assert to_sorted_tuples(
        stored.filter("account_id = 1"), "total_txns", "last_txn"
    ) == [(1, NOON)]


def test_refresh_writes_only_changed_date_partitions(lake):
    contributions = lake.table(gold.CONTRIBUTIONS)
    summary = lake.table(gold.DAILY_SUMMARY.spec)
    for batch in (INITIAL_CHANGES, SECOND, SECOND):
        gold.merge_contributions(frame(lake.spark, "txn_changes", batch), contributions)
        gold.DAILY_SUMMARY.refresh(summary, contributions)

    _, refresh_epoch = summary.epochs.all()
    assert partitions(summary.epochs.folder(refresh_epoch)) == {
        f"txn_date=2025-03-0{day}" for day in (6, 7, 8)
    }
    assert to_sorted_tuples(summary.read()) == [
        (date(2025, 3, 5), "payment", 1, Decimal(10)),
        (date(2025, 3, 8), None, 1, Decimal(10)),
    ]
