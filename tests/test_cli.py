import json

import pytest

from tallylake import cli
from tallylake.catalog import discover_queries
from tallylake.cli.options import parse_table_location
from tallylake.declarations import tables_from_settings
from tallylake.plans.evolution.added_columns import compute_column_conformance
from tallylake.schemas import ACCOUNTS, EVOLVED_TRANSACTIONS
from tallylake.sources.relational import RelationalTable
from tallylake.storage.lake import open_table
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    NOON,
    account,
    change,
    append_extract_file,
    flat,
    inserted,
    later,
    message,
    millis,
    transaction,
)


@pytest.fixture
def run(spark, bank, lake, monkeypatch):
    """Return a CLI runner that expands `{lake}`, `{data}` and extract name placeholders to their paths."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    extracts = (
        "bank_accounts",
        "bank_transactions",
        "fraud_flags",
        "txn_changes",
        "change_messages",
    )
    paths = {
        "lake": lake.root,
        "data": bank.folder,
        **{name: bank.path(name) for name in extracts},
    }
    return lambda command: cli.main([arg.format(**paths) for arg in command.split()])


def read_stored_rows(lake, table_name, *columns):
    return to_sorted_tuples(open_table(lake.spark, lake.path(table_name)), *columns)


def test_pipeline_runs_from_snapshot_to_serving_table(run, bank, lake, capsys):
    append_extract_file(
        bank.folder,
        "bank_transactions",
        [transaction(1), transaction(2), transaction(3, account_id=2)],
    )
    new_txn = {
        "transaction_id": 4,
        "account_id": 3,
        "amount": 5,
        "created_at": "2025-03-07T12:00:00Z",
    }
    after_snapshot_ms = millis(later(days=2))
    changes = [
        flat(new_txn, "c", after_snapshot_ms),
        flat({"transaction_id": 3}, "d", after_snapshot_ms),
    ]
    append_extract_file(bank.folder, "change_messages", map(message, changes))

    assert (
        run(
            "snapshot --lake {lake} --transactions {bank_transactions} --as-of 2025-03-06"
        )
        == 0
    )
    assert run("ingest --lake {lake} --messages {change_messages} --once") == 0
    assert run("gold --lake {lake} --once") == 0
    assert run("publish --lake {lake} --target {lake}/served") == 0
    assert run("redeliver --lake {lake}") == 0
    assert read_stored_rows(lake, "silver/transactions", "transaction_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert read_stored_rows(lake, "served", "account_id", "total_txns") == [
        (1, 2),
        (3, 1),
    ]

    run(
        "check-silver --changes {lake}/silver/transaction_changes --silver {lake}/silver/transactions"
    )
    assert "|current|3 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "streams",
    [
        ["ingest --messages {change_messages}", "gold"],
        ["live --messages {change_messages}"],
    ],
)
def test_streams_resume_after_batch_rebuild_of_gold(run, bank, lake, streams):
    def make_cdc_message(key, op, source_ts_ms, account_id):
        row = {
            "transaction_id": key,
            "account_id": account_id,
            "amount": 5,
            "created_at": "2025-03-05T12:00:00Z",
        }
        return message(flat(row | {"txn_type": "payment"}, op, source_ts_ms))

    append_extract_file(
        bank.folder,
        "txn_changes",
        [*[change(key, "c", 1, account_id=key) for key in range(4)], change(3, "d", 2)],
    )
    append_extract_file(
        bank.folder,
        "change_messages",
        [
            make_cdc_message(1, "u", 3, 0),
            make_cdc_message(2, "d", 3, 2),
            make_cdc_message(3, "c", 1, 3),
        ],
    )
    run("rebuild --lake {lake} --bronze {txn_changes} --accounts {bank_accounts}")
    for command in streams:
        assert run(f"{command} --lake {{lake}} --once") == 0
    assert read_stored_rows(
        lake, "gold/account_risk_profile", "account_id", "total_txns"
    ) == [(0, 2)]
    assert read_stored_rows(
        lake, "gold/volume_by_minute", "txn_count", "total_volume"
    ) == [(2, 15)]


def test_settings_file_declares_table_and_added_columns(run, bank, lake, tmp_path):
    def ingest(settings):
        rows = [
            {"id": 1, "fee": "high", "lot": 5},
            {"id": 2, "fee": 1e9, "lot": 5.0, "kind": None},
        ]
        append_extract_file(
            bank.folder,
            "change_messages",
            [message(flat(row), topic="cards") for row in rows],
        )
        (tmp_path / "tables.json").write_text(json.dumps({"cards": settings}))
        return run(
            f"ingest --lake {{lake}} --messages {{change_messages}} --settings {tmp_path}/tables.json --once"
        )

    config = {"topic": "cards", "columns": {"id": "bigint", "fee": "decimal(4,2)"}}
    added_columns = [
        {"name": "lot", "type": "bigint"},
        {"name": "kind", "type": "string", "default": "debit"},
    ]
    assert (
        ingest(config),
        ingest(config | {"added_columns": added_columns}),
        ingest(config | {"key": "fee"}),
    ) == (0, 0, 2)
    [table] = tables_from_settings({"cards": config | {"added_columns": added_columns}})
    assert [
        row[1:] for row in to_sorted_tuples(compute_column_conformance(lake, table))
    ] == [
        ("fee", 4, 0, 0, 4),
        ("id", 4, 4, 0, 0),
        ("kind", 4, 2, 2, 0),
        ("lot", 4, 2, 0, 2),
    ]


def test_resync_compact_and_publish_dashboards(run, bank, lake):
    append_extract_file(bank.folder, "bank_transactions", [transaction(1)])
    run("snapshot --lake {lake} --transactions {bank_transactions} --as-of 2025-03-06")
    append_extract_file(bank.folder, "bank_transactions", [transaction(2)])
    assert (
        run(
            "resync --lake {lake} --transactions {bank_transactions} --exported-at 2025-03-07"
        )
        == 0
    )
    assert run("compact --table {lake}/silver/transactions") == 0
    assert (
        run(
            "dashboards --lake {lake} --accounts {bank_accounts} --target {lake}/out --since 2025-03-05"
        )
        == 0
    )
    assert read_stored_rows(
        lake, "reports/resync_repairs", "transaction_id", "repair"
    ) == [(2, "insert")]
    assert read_stored_rows(lake, "out/panels/fraud_totals", "total_transactions") == [
        (2,)
    ]


def test_alerter_writes_no_data_alarm_for_empty_input(run, lake):
    assert (
        run(
            "alerter --lake {lake} --messages {change_messages} --accounts {bank_accounts} --once"
        )
        == 0
    )
    assert set(read_stored_rows(lake, "alerter/alarms", "alarm")) == {("no_data",)}


def test_show_settings_round_trips_builtin_tables(run, capsys):
    run("show-settings --tables accounts transactions")
    assert tables_from_settings(json.loads(capsys.readouterr().out)) == [
        ACCOUNTS,
        EVOLVED_TRANSACTIONS,
    ]


def test_alerts_use_replica_account_names_and_cli_thresholds(run, bank, lake):
    account_insert = flat(
        {"account_id": 1, "full_name": "New Holder"}, "c", millis(NOON)
    )
    append_extract_file(
        bank.folder, "change_messages", [message(account_insert, topic=ACCOUNTS.topic)]
    )
    append_extract_file(
        bank.folder,
        "bank_transactions",
        [transaction(1, risk_score="0.300"), transaction(2)],
    )

    source_args = "--messages {change_messages} --extract {bank_accounts} --extracted-at 2025-03-05"
    run(f"replicate --lake {{lake}} --table accounts {source_args} --once")
    input_args = (
        "--transaction-files {bank_transactions} --accounts {lake}/replicas/accounts"
    )
    run(f"alerts --lake {{lake}} {input_args} --risk-threshold 0.3 --once")
    assert read_stored_rows(
        lake, "alerts/transactions", "transaction_id", "full_name"
    ) == [(1, "New Holder")]


def test_feeds_and_detectors_are_selected_by_name(run, bank, lake):
    inserts = [inserted(1, NOON, NOON), inserted(2, later(hours=1), later(hours=1))]
    append_extract_file(bank.folder, "txn_changes", inserts)
    append_extract_file(
        bank.folder,
        "bank_transactions",
        [transaction(1), transaction(2, risk_score="0.700")],
    )

    run("feed minute-windows --lake {lake} --bronze {txn_changes} --once")
    run(
        "detect --lake {lake} --transaction-files {bank_transactions} --patterns double-charges --once"
    )
    run(
        "match-flags --lake {lake} --transaction-files {bank_transactions} --flag-files {fraud_flags} --once"
    )
    assert read_stored_rows(
        lake, "patterns/flag_matches", "transaction_id", "flag_id"
    ) == [(2, None)]
    assert read_stored_rows(lake, "windows/closed", "window_start", "txn_count") == [
        (NOON, 1)
    ]
    assert read_stored_rows(lake, "patterns/double_charges", "transaction_id") == [(2,)]


def test_alarms_on_silver_set_exit_code(run, bank):
    append_extract_file(bank.folder, "txn_changes", [change(1, "c", 1)])
    run("backfill --bronze {txn_changes} --silver {lake}/silver")
    assert (
        run("alarms --transactions {lake}/silver --as-of 2025-03-05T13:00:30+01:00")
        == 0
    )
    assert run("alarms --transactions {lake}/silver --as-of 2025-03-05T13:00:30") == 1


def test_builds_dashboards_after_rebuild_from_compacted_bronze(run, bank, lake):
    append_extract_file(bank.folder, "bank_accounts", [account(1)])
    late_insert = inserted(2, later(minutes=-45), NOON)
    append_extract_file(
        bank.folder,
        "txn_changes",
        [change(1, "c", 1), change(1, "u", 2, risk_score=0.9), late_insert],
    )

    run("compact-bronze --lake {lake} --bronze {txn_changes} --horizon 2025-03-06")
    run(
        "rebuild --lake {lake} --bronze {lake}/bronze/transactions_compacted --accounts {bank_accounts}"
    )
    input_args = "--transactions {lake}/silver/transactions --accounts {bank_accounts}"
    run(f"boards --lake {{lake}} {input_args} --as-of 2025-03-05T12:00")
    assert read_stored_rows(lake, "boards/fraud_totals", "total_transactions") == [(2,)]
    assert read_stored_rows(
        lake, "boards/fraud_high_risk_list", "transaction_id", "full_name"
    ) == [(1, "Holder 1")]
    assert read_stored_rows(
        lake, "boards/health_minute_series", "minute_start", "txn_count"
    ) == [(NOON, 1)]


def test_failed_data_tests_set_exit_code_only_in_strict_mode(run, bank, capsys):
    append_extract_file(bank.folder, "bank_transactions", [transaction(1)])
    command = "models --lake {lake} --transactions {bank_transactions} --accounts {bank_accounts} --tags staging"
    assert (run(command), run(f"{command} --strict")) == (0, 1)
    assert "relationships" in capsys.readouterr().out

    run("superseded --table {lake}/reports/model_tests")
    [superseded_dir] = capsys.readouterr().out.split()
    assert "/epoch=0000000001-" in superseded_dir


def test_jdbc_credentials_are_read_from_environment(monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("TALLYLAKE_JDBC_USER", "reader")
    monkeypatch.setenv("TALLYLAKE_JDBC_PASSWORD", "made-up")
    url = "jdbc:postgresql://db.example/bank"
    credentials = {"user": "reader", "password": "made-up"}
    assert parse_table_location(f"{url}#public.accounts") == RelationalTable(
        url, "public.accounts", credentials
    )


def test_poll_prints_next_page_options(run, bank, capsys):
    append_extract_file(bank.folder, "bank_accounts", [account(1)])
    append_extract_file(
        bank.folder, "bank_transactions", [transaction(1, status="flagged")]
    )
    run(
        "poll --transactions {bank_transactions} --accounts {bank_accounts} --after 2025-03-01"
    )
    assert (
        "next page: --after 2025-03-05T12:00:00 --delivered 1"
        in capsys.readouterr().out
    )


def test_query_accepts_parameters_and_writes_result(run, bank, lake):
    append_extract_file(bank.folder, "bank_transactions", [transaction(1)])
    run(
        "query health_board_totals --data {data} --set as_of=2025-03-05T12:00:07 --output {lake}/totals"
    )
    assert read_stored_rows(lake, "totals", "events_last_60s", "lag_seconds") == [
        (1, 7)
    ]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("check-bronze --bronze {lake}/nowhere", "cannot read a table at"),
        (
            "alarms --transactions {bank_accounts}",
            "the transaction table does not match",
        ),
        (
            "alarms --transactions jdbc:postgresql://db.example/bank",
            "given as jdbc:URL#TABLE",
        ),
        (
            "query stg_accounts --data {data} --set colour=3",
            "stg_accounts takes no parameters, not colour",
        ),
        (
            "change-alerts --lake {lake} --accounts {bank_accounts} --risk-threshold 85",
            "between 0 and 1",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, line, complaint):
    assert run(line) == 2
    assert complaint in capsys.readouterr().err


def test_missing_required_options_are_reported(run, capsys):
    with pytest.raises(SystemExit):
        run("alerts --lake {lake}")
    assert "required: --transaction-files, --accounts" in capsys.readouterr().err


def test_list_prints_every_query_with_its_docstring(run, capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }
