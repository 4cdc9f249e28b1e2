import time
from datetime import timedelta

from tallylake.schemas import ACCOUNTS
from tallylake.streaming.alerter import (
    CYCLES,
    RAISED_ALARMS,
    RAISED_ALERTS,
    PENDING_ALERTS,
    Alerter,
)
from tests.support.compare import to_sorted_tuples
from tests.support.probes import delete_last_checkpoint_commit
from tests.support.rows import NOON, append_extract_file, flat, later, message


def made(key, **fields):
    return message(
        flat(
            {
                "transaction_id": key,
                "account_id": key,
                "created_at": "2025-03-05T12:00:00Z",
                **fields,
            }
        )
    )


def test_pending_alert_survives_restart_and_idle_cycles_raise_no_data_alarms(
    bank, lake
):
    def run_until(hours):
        alerter = Alerter(lake, bank.accounts, NOON)
        job = alerter.job(
            bank.stream("change_messages"), NOON, later(hours=hours), timedelta(hours=1)
        )
        job.catch_up()
        return job

    append_extract_file(
        bank.folder,
        "change_messages",
        [made(1, risk_score=0.9), made(2, status="flagged")],
    )
    delete_last_checkpoint_commit(run_until(hours=1))
    account_message = message(
        flat({"account_id": 1, "full_name": "New Holder"}),
        topic=ACCOUNTS.topic,
        msg_time=later(hours=3),
    )
    append_extract_file(bank.folder, "change_messages", [account_message])
    run_until(hours=3)
    append_extract_file(bank.folder, "change_messages", [made(1, risk_score=0.95)])
    run_until(hours=4)

    counts = [row[1:3] for row in to_sorted_tuples(lake.table(CYCLES).read())]
    assert counts == [(0, 2), (0, 2), (0, 2), (1, 1), (0, 1)]
    alerts = to_sorted_tuples(
        lake.table(RAISED_ALERTS).read(), "cycle_at", "full_name", "alert_text"
    )
    assert alerts == [(later(hours=3), "New Holder", "[ALERT] TXN#1 | risk=0.900")]
    assert to_sorted_tuples(lake.table(PENDING_ALERTS).read(), "transaction_id") == [
        (2,)
    ]
    no_data_alarms = [(later(hours=hours), "no_data", 0) for hours in (1, 2, 3, 4)]
    assert to_sorted_tuples(lake.table(RAISED_ALARMS).read()) == [
        (NOON, "null_rate", 50),
        *no_data_alarms,
    ]


def test_running_alerter_recovers_from_failed_cycle_and_raises_no_data_alarm(
    bank, lake, caplog
):
    clock_values = iter([None])

    def fake_clock():
        return next(clock_values, NOON)

    alerter = Alerter(lake, bank.accounts, NOON)
    running_job = alerter.job(
        bank.stream("change_messages"),
        NOON,
        interval=timedelta(seconds=1),
        clock=fake_clock,
    ).start()
    deadline = time.monotonic() + 120
    while not lake.table(CYCLES).version() and time.monotonic() < deadline:
        time.sleep(0.2)
    running_job.stop()
    assert "a cycle of alerter failed" in caplog.text
    assert to_sorted_tuples(lake.table(RAISED_ALARMS).read()) == [(NOON, "no_data", 0)]
