"""Tests for streaming ingestion. The malformed messages are synthetic."""

import pytest

from tallylake.operators import cdc
from tallylake.plans.bronze.landing import bronze_log_spec, import_changes
from tallylake.plans.evolution.added_columns import read_with_evolved_schema
from tallylake.schemas import ACCOUNTS, TRANSACTIONS, EVOLVED_TRANSACTIONS, AddedColumn
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake
from tallylake.streaming import ingest
from tests.support.compare import to_sorted_tuples
from tests.support.probes import (
    list_data_files,
    delete_last_checkpoint_commit,
    partitions,
)
from tests.support.rows import (
    NOON,
    account,
    change,
    append_extract_file,
    flat,
    frame,
    message,
    millis,
)


def send_messages(bank, *messages):
    append_extract_file(bank.folder, "change_messages", messages)


def about(transaction_id, **fields):
    row_image = {
        "transaction_id": transaction_id,
        "created_at": "2025-03-05T23:30:00-01:00",
    }
    return message(flat(row_image | fields))


def test_messages_are_ingested_exactly_once_after_crash_and_restart(bank, lake):
    def build_job():
        return ingest.ingest_job(bank.stream("change_messages"), lake, [TRANSACTIONS])

    send_messages(
        bank,
        about(1),
        message("{cut"),
        message(None),
        message("{}", topic="heartbeat.bank"),
    )
    build_job().catch_up()
    delete_last_checkpoint_commit(build_job())
    send_messages(bank, about(2))
    build_job().catch_up()

    report = to_sorted_tuples(
        ingest.routing_report(lake, [TRANSACTIONS]), "destination", "message_count"
    )
    assert report == [
        ("bronze_transactions", 2),
        ("ignored", 1),
        ("quarantine", 1),
        ("tombstone", 1),
    ]
    assert partitions(lake.path(bronze_log_spec(TRANSACTIONS).name)) == {
        "event_date=2025-03-06"
    }


def test_schema_evolution_preserves_old_files_and_recovers_previously_undeclared_fields(
    bank, lake
):
    bronze = lake.log(bronze_log_spec(TRANSACTIONS))
    import_changes(frame(lake.spark, "txn_changes", [change(1, "c", 1)]), bronze)
    send_messages(bank, about(2, txn_channel="web"))
    ingest.ingest_job(bank.stream("change_messages"), lake, [TRANSACTIONS]).catch_up()
    files_before = list_data_files(bronze.path)
    send_messages(bank, about(3, txn_channel=None, retries=4))
    ingest.ingest_job(
        bank.stream("change_messages"), lake, [EVOLVED_TRANSACTIONS]
    ).catch_up()

    assert files_before.items() <= list_data_files(bronze.path).items()
    evolved_df = read_with_evolved_schema(
        lake, EVOLVED_TRANSACTIONS.widened(AddedColumn("retries", "bigint", default=0))
    )
    rows = to_sorted_tuples(evolved_df, "transaction_id", "txn_channel", "retries")
    assert rows == [(1, "app", 0), (2, "web", 0), (3, None, 4)]


def test_replica_ignores_stale_changes(bank, lake):
    def make_change(account_id, op, ms_after_extract):
        row_image = {"account_id": account_id, "status": "frozen"}
        return message(
            flat(row_image, op, millis(NOON) + ms_after_extract), topic=ACCOUNTS.topic
        )

    first_batch = [
        make_change(1, "u", -1),
        make_change(2, "u", 0),
        make_change(3, "d", 5),
        message("?", topic=ACCOUNTS.topic),
    ]
    for messages in (first_batch, [make_change(3, "u", 4), make_change(4, "c", 1)]):
        send_messages(bank, *messages)
        ingest.seed_replica(
            frame(lake.spark, "bank_accounts", map(account, (1, 2, 3))), lake, ACCOUNTS
        )
        ingest.replica_merge_job(
            bank.stream("change_messages"), lake, ACCOUNTS, extracted_at=NOON
        ).catch_up()

    replica = to_sorted_tuples(
        ingest.read_replica(lake, ACCOUNTS),
        "account_id",
        "status",
        "full_name",
        "last_op",
    )
    assert replica == [
        (1, "active", "Holder 1", None),
        (2, "frozen", None, "u"),
        (4, "frozen", None, "c"),
    ]
    assert to_sorted_tuples(
        lake.log(ingest.replica_quarantine(ACCOUNTS)).read(), "msg_value"
    ) == [("?",)]


def test_undeclared_field_counts_stay_correct_after_crash(bank, lake):
    job = ingest.undeclared_fields_job(
        bank.stream("change_messages"), lake, [TRANSACTIONS]
    )
    send_messages(bank, about(1, note=None))
    job.catch_up()
    delete_last_checkpoint_commit(job)
    send_messages(bank, about(2, note="a", geo={"lat": 1}))
    job.catch_up()

    report_df = lake.table(ingest.UNDECLARED_FIELDS).read()
    assert to_sorted_tuples(
        report_df, "field_name", "message_count", "filled_count"
    ) == [("geo", 1, 1), ("note", 2, 1)]


@pytest.mark.parametrize(("chosen", "used"), [(None, "16m"), ("64m", "64m")])
def test_ingest_uses_small_input_splits_unless_session_overrides_size(
    configured, bank, lake, monkeypatch, chosen, used
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_classify = cdc.classify
    observed_values = []
    session = configured({conf_key: chosen} if chosen else {})

    def classify_spy(batch_df, tables):
        observed_values.append(batch_df.sparkSession.conf.get(conf_key))
        return original_classify(batch_df, tables)

    monkeypatch.setattr(cdc, "classify", classify_spy)
    send_messages(bank, about(1))
    messages = Extracts(session, bank.folder).stream("change_messages")
    ingest.ingest_job(messages, Lake(session, lake.root), [TRANSACTIONS]).catch_up()
    assert (observed_values, session.conf.get(conf_key, None)) == ([used], chosen)


def test_batch_stats_are_collected_once_for_all_logs(bank, lake, monkeypatch):
    dataframe_cls = type(bank.messages())
    collect_calls = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collect_calls.append(df)
        return original_collect(df)

    null_date_message = message(
        flat({"account_id": 1, "updated_at": None}), topic=ACCOUNTS.topic
    )
    unusable_messages = [
        about(None),
        message("{cut", topic=ACCOUNTS.topic),
        message(None),
        message("{}", topic=None),
    ]
    send_messages(
        bank,
        about(1),
        about(1),
        about(2, created_at=5),
        null_date_message,
        *unusable_messages
    )
    with monkeypatch.context() as patcher:
        patcher.setattr(dataframe_cls, "collect", collect_spy)
        ingest.ingest_job(bank.stream("change_messages"), lake).catch_up()

    assert to_sorted_tuples(
        ingest.routing_report(lake),
        "destination",
        "topic",
        "message_count",
        "key_count",
    ) == [
        ("bronze_accounts", ACCOUNTS.topic, 1, 1),
        ("bronze_transactions", TRANSACTIONS.topic, 3, 2),
        ("quarantine", ACCOUNTS.topic, 1, 0),
        ("quarantine", TRANSACTIONS.topic, 1, 0),
        ("quarantine", None, 1, 0),
        ("tombstone", TRANSACTIONS.topic, 1, 0),
    ]
    assert len(collect_calls) == 1


def test_small_partition_is_written_as_one_file_when_same_date_is_large_in_another_log(
    bank, lake, monkeypatch
):
    monkeypatch.setattr("tallylake.storage.log.GATHERED_ROWS", 10)
    for _ in range(2):
        row_image = {"account_id": 1, "updated_at": "2025-03-06T00:30:00Z"}
        send_messages(
            bank,
            *map(about, range(10)),
            *[message(flat(row_image), topic=ACCOUNTS.topic) for _ in range(5)]
        )
    ingest.ingest_job(bank.stream("change_messages"), lake).catch_up()

    assert len(list_data_files(lake.path(bronze_log_spec(TRANSACTIONS).name))) > 1
    assert len(list_data_files(lake.path(bronze_log_spec(ACCOUNTS).name))) == 1
