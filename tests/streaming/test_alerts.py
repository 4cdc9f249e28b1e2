import pytest

from tallylake.sources.files import SchemaMismatchError
from tallylake.storage.lake import open_table
from tallylake.streaming.alerts import (
    ALERTS,
    CHANGE_ALERTS,
    build_alert_job,
    build_change_alert_job,
)
from tests.support.compare import to_sorted_tuples
from tests.support.probes import list_data_files, delete_last_checkpoint_commit
from tests.support.rows import account, change, append_extract_file, later, transaction


def test_alerts_skip_duplicates_but_include_new_versions_late_rows_and_new_accounts(
    bank, lake
):
    job = build_alert_job(bank.stream("bank_transactions"), bank.accounts, lake)
    high_risk_txn = transaction(1, risk_score="0.870")
    append_extract_file(bank.folder, "bank_accounts", [account(1)])
    append_extract_file(
        bank.folder, "bank_transactions", [high_risk_txn, high_risk_txn, transaction(2)]
    )
    job.catch_up()
    delete_last_checkpoint_commit(job)

    late_txn = transaction(
        3, account_id=2, risk_score="0.850", created_at=later(days=-400)
    )
    append_extract_file(bank.folder, "bank_accounts", [account(2)])
    append_extract_file(
        bank.folder,
        "bank_transactions",
        [high_risk_txn, transaction(1, risk_score="0.900"), late_txn],
    )
    job.catch_up()
    assert to_sorted_tuples(lake.table(ALERTS).read(), "alert_text", "full_name") == [
        ("[ALERT] TXN#1 | risk=0.870", "Holder 1"),
        ("[ALERT] TXN#1 | risk=0.900", "Holder 1"),
        ("[ALERT] TXN#3 | risk=0.850", "Holder 2"),
    ]


def test_pending_alert_is_raised_when_account_arrives_while_stream_is_idle(bank, lake):
    job = build_alert_job(bank.stream("bank_transactions"), bank.accounts, lake)
    pending_path = lake.path(f"{ALERTS.name}_waiting")
    append_extract_file(
        bank.folder,
        "bank_transactions",
        [transaction(key, account_id=key, status="flagged") for key in (1, 2)],
    )
    job.catch_up()
    files_before = list_data_files(pending_path)
    append_extract_file(bank.folder, "bank_transactions", [transaction(3)])
    job.catch_up()
    assert list_data_files(pending_path) == files_before

    append_extract_file(bank.folder, "bank_accounts", [account(1)])
    job.catch_up()
    assert to_sorted_tuples(lake.table(ALERTS).read(), "transaction_id") == [(1,)]
    assert to_sorted_tuples(open_table(lake.spark, pending_path), "transaction_id") == [
        (2,)
    ]


def test_alert_job_rejects_account_table_with_wrong_schema(bank, lake):
    with pytest.raises(
        SchemaMismatchError, match="the account table .* full_name is missing"
    ):
        build_alert_job(bank.stream("bank_transactions"), bank.flags, lake)


def test_change_alert_is_not_duplicated_or_retracted(bank, lake):
    append_extract_file(bank.folder, "bank_accounts", [account(1)])
    first_batch = [change(1, "c", 1), change(2, "c", 1, risk_score=0.9)]
    second_batch = [
        change(1, "u", 2, status="flagged"),
        change(2, "u", 2, risk_score=1.0),
        change(2, "d", 3),
    ]
    for changes in (first_batch, second_batch):
        append_extract_file(bank.folder, "txn_changes", changes)
        build_change_alert_job(
            bank.stream("txn_changes"), bank.accounts, lake
        ).catch_up()
    assert to_sorted_tuples(
        lake.table(CHANGE_ALERTS).read(), "transaction_id", "__op"
    ) == [(1, "u"), (2, "c")]
