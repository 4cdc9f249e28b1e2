from tallylake.plans.alerts.alarms import evaluate_alarms, find_past_incidents
from tallylake.plans.alerts.polling import Cursor, poll
from tests.support.compare import to_sorted_tuples
from tests.support.rows import NOON, account, frame, later, transaction


def test_pagination_does_not_skip_tied_alerts_at_page_boundary(spark):
    timestamps = {
        0: NOON,
        1: later(seconds=1),
        2: later(seconds=1),
        3: later(seconds=2),
    }
    rows = [
        transaction(key, status="flagged", created_at=timestamps[key])
        for key in (3, 2, 2, 2, 2, 1, 0)
    ]
    transactions = frame(spark, "bank_transactions", rows)
    accounts = frame(spark, "bank_accounts", [account(1)])

    cursor, pages = Cursor(NOON), []
    for _ in range(4):
        alerts, cursor = poll(transactions, accounts, cursor, page_size=2)
        pages.append([alert.transaction_id for alert in alerts.collect()])
    assert pages == [[1, 2], [2, 2], [2, 3], []]
    assert cursor == Cursor(timestamps[3], 1)


def test_alarms_fire_only_when_thresholds_are_breached(spark):
    rows = [
        transaction(txn_id, risk_score="0.1" if txn_id else None)
        for txn_id in range(10)
    ]

    def get_alarm_states(rows, as_of):
        state_df = evaluate_alarms(frame(spark, "bank_transactions", rows), as_of)
        return to_sorted_tuples(state_df, "no_data_alarm", "null_rate_alarm")

    assert get_alarm_states(rows, later(seconds=59)) == [(False, False)]
    assert get_alarm_states(rows[:9], later(seconds=60)) == [(True, True)]
    assert get_alarm_states(rows[:9], later(minutes=5)) == [(True, False)]


def test_consecutive_polls_in_alarm_are_grouped_into_incidents(spark):
    rows = [
        transaction(1, risk_score=None),
        transaction(2, created_at=later(minutes=7, microseconds=1)),
    ]
    incidents = find_past_incidents(
        frame(spark, "bank_transactions", rows), later(minutes=-1), later(minutes=9)
    )
    assert to_sorted_tuples(incidents) == [
        ("no_data", later(minutes=-1), later(seconds=-30), 2),
        ("no_data", later(minutes=1), later(minutes=7), 13),
        ("no_data", later(minutes=8.5), later(minutes=9), 2),
        ("null_rate", NOON, later(minutes=4.5), 10),
    ]
