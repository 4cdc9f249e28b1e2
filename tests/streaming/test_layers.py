import shutil
import time
from contextlib import ExitStack
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallylake.plans.bronze.landing import bronze_log_spec, import_changes
from tallylake.plans.gold.reports import union_gold_tables
from tallylake.plans.gold.tables import CONTRIBUTIONS, GOLD_TABLES
from tallylake.plans.silver.tables import (
    CHANGE_LOG,
    CURRENT,
    merge_change_log,
    merge_current,
)
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.files import BATCH_BYTES_SETTING
from tallylake.storage.lake import Lake, open_table
from tallylake.storage.table import Table
from tallylake.streaming import jobs, layers, queries, recovery
from tests.support.compare import to_sorted_tuples
from tests.support.probes import failing, delete_last_checkpoint_commit
from tests.support.rows import change, append_extract_file, flat, frame, message


def test_running_streams_propagate_message_to_silver_in_empty_lake(bank, lake):
    interval = timedelta(milliseconds=200)
    messages = bank.stream("change_messages")
    silver = lake.table(CHANGE_LOG)
    with ExitStack() as stack:
        for job in layers.ingest_to_silver_jobs(
            messages, lake, ingest_interval=interval, silver_interval=interval
        ):
            stack.callback(job.start().stop)
        empty_version = silver.version()
        deadline = time.monotonic() + 120
        append_extract_file(
            bank.folder,
            "change_messages",
            [message(flat({"transaction_id": 1, "amount": 5000}))],
        )
        while silver.version() == empty_version and time.monotonic() < deadline:
            time.sleep(0.2)
    assert to_sorted_tuples(
        silver.read(), "transaction_id", "is_large_transaction"
    ) == [(1, True)]


def test_gold_job_initializes_tables_and_counts_replayed_batch_once(bank, lake):
    append_extract_file(
        bank.folder, "txn_changes", [change(1, "c", 1), change(2, "c", 1, account_id=2)]
    )
    job = layers.gold_job(bank.stream("txn_changes"), lake)
    for gold in GOLD_TABLES:
        assert (
            dict(open_table(lake.spark, lake.path(gold.spec.name)).dtypes)
            == gold.spec.columns
        )

    job.catch_up()
    delete_last_checkpoint_commit(job)
    append_extract_file(
        bank.folder, "txn_changes", [change(2, "d", 2), change(3, "c", 2)]
    )
    layers.gold_job(bank.stream("txn_changes"), lake).catch_up()
    assert to_sorted_tuples(
        union_gold_tables(lake), "gold_table", "account_id", "txn_count"
    ) == [
        ("account_risk_profile", 1, 2),
        ("fraud_summary", None, 2),
        ("volume_by_minute", None, 2),
    ]


def test_redelivery_detects_and_repairs_missed_change(bank, lake):
    append_extract_file(bank.folder, "txn_changes", [change(1, "c", 1)])
    layers.current_state_job(bank.stream("txn_changes"), lake).catch_up()
    append_extract_file(bank.folder, "txn_changes", [change(1, "u", 2)])
    with pytest.raises(recovery.ReplayChangedStateError):
        recovery.verify_redelivery(bank.stream("txn_changes"), lake)
    recovery.verify_redelivery(bank.stream("txn_changes"), lake)


def test_stream_reads_silver_change_log_incrementally(lake):
    silver, batches = lake.table(CHANGE_LOG), []

    def record_batch(batch_df):
        batches.append(
            to_sorted_tuples(
                batch_df, "transaction_id", "__source_ts_ms", "txn_date", "is_removed"
            )
        )

    consumer_job = jobs.foreach_batch_job(
        "follower", lake, silver.stream(), record_batch, jobs.DEFAULT_INTERVAL
    )
    for changes in (
        [change(1, "c", 1)],
        [change(1, "c", 1), change(1, "u", 2), change(1, "d", 3)],
    ):
        merge_change_log(frame(lake.spark, "txn_changes", changes), silver)
        consumer_job.catch_up()
    txn_date = date(2025, 3, 5)
    assert batches == [
        [(1, 1, txn_date, False)],
        [(1, 2, txn_date, False), (1, 3, None, True)],
    ]


def test_gold_misses_no_changes_when_unprocessed_silver_patches_were_deleted(
    lake, monkeypatch
):
    monkeypatch.setattr("tallylake.storage.table.MAX_PATCHES", 2)
    silver = lake.table(CURRENT)
    job = layers.gold_from_silver_job(lake)
    merge_current(
        frame(lake.spark, "txn_changes", [change(1, "c", 1, account_id=9)]), silver
    )
    job.catch_up()
    for event in [change(1, "d", 2), *[change(key, "c", 3) for key in range(2, 6)]]:
        merge_current(frame(lake.spark, "txn_changes", [event]), silver)
    for folder in silver.epochs.superseded():
        shutil.rmtree(folder)
    job.catch_up()
    assert to_sorted_tuples(
        union_gold_tables(lake).filter("account_id IS NOT NULL"),
        "account_id",
        "txn_count",
    ) == [(1, 4)]


def append_to_bronze(lake, *changes):
    import_changes(
        frame(lake.spark, "txn_changes", changes),
        lake.log(bronze_log_spec(TRANSACTIONS)),
    )


def collect_account_counts(gold_df):
    return to_sorted_tuples(
        gold_df.filter("gold_table = 'account_risk_profile'"), "account_id", "txn_count"
    )


def test_live_streams_merge_only_changes_after_backfill(bank, monkeypatch):
    original_merge, merge_calls = Table.merge, []

    def merge_spy(table, changes, *args, **kwargs):
        merge_calls.append(
            (
                table.spec.name,
                {key for (key,) in to_sorted_tuples(changes, "transaction_id")},
            )
        )
        original_merge(table, changes, *args, **kwargs)

    monkeypatch.setattr(Table, "merge", merge_spy)
    duplicate = change(1, "c", 1)
    edge_cases = [
        change(None, "c", 1),
        change(3, "c", 1, account_id=None),
        change(4, "d", 5),
    ]
    append_extract_file(
        bank.folder,
        "txn_changes",
        [duplicate, duplicate, change(2, "c", 1), *edge_cases],
    )
    stale_row = {
        "transaction_id": 4,
        "account_id": 1,
        "amount": 5,
        "created_at": "2025-03-05T12:00:00Z",
    }
    append_extract_file(
        bank.folder,
        "change_messages",
        [message(flat({"transaction_id": 2}, "d", 2)), message(flat(stale_row))],
    )

    assert collect_account_counts(
        queries.backfill_to_live_run(bank.spark, bank.folder)
    ) == [(1, 1), (None, 1)]
    silver, gold = CURRENT.name, CONTRIBUTIONS.name
    assert merge_calls == [
        (silver, {1, 2, 3, 4}),
        (gold, {1, 2, 3, 4}),
        (silver, {2, 4}),
        (gold, {2}),
    ]


def test_live_streams_process_change_that_arrives_during_backfill(
    configured, bank, lake, monkeypatch
):
    def merge_with_concurrent_append(bronze_df, silver):
        merge_current(bronze_df, silver)
        append_to_bronze(lake, change(3, "c", 1))

    for key in (1, 2):
        append_to_bronze(lake, change(key, "c", 1))
    with monkeypatch.context() as patcher:
        patcher.setattr(layers, "merge_current", merge_with_concurrent_append)
        layers.backfill(Lake(configured({BATCH_BYTES_SETTING: 1}), lake.root))
    assert collect_account_counts(union_gold_tables(lake)) == [(1, 2)]
    jobs.run(layers.live_jobs(bank.stream("change_messages"), lake), once=True)
    assert collect_account_counts(union_gold_tables(lake)) == [(1, 3)]


def test_live_streams_process_backlog_after_failed_backfill(bank, lake, monkeypatch):
    append_to_bronze(lake, change(1, "c", 1))
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patcher.setattr(
            layers,
            "merge_current",
            lambda bronze_df, silver: merge_current(failing(bronze_df), silver),
        )
        layers.backfill(lake)
    jobs.run(layers.live_jobs(bank.stream("change_messages"), lake), once=True)
    assert collect_account_counts(union_gold_tables(lake)) == [(1, 1)]


def test_backfill_creates_tables_in_empty_lake(lake):
    layers.backfill(lake)
    for spec in (CURRENT, *[gold.spec for gold in GOLD_TABLES]):
        assert open_table(lake.spark, lake.path(spec.name)).isEmpty()
