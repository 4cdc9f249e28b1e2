"""Each test stops its stream after the first batch, then restarts it to process late-arriving data."""

from tallylake.streaming import patterns
from tests.support.compare import to_sorted_tuples
from tests.support.rows import NOON, append_extract_file, later, transaction


def at(minutes, transaction_id, **fields):
    return transaction(transaction_id, created_at=later(minutes=minutes), **fields)


def run_detector(rows, detector, bank, lake, table="bank_transactions"):
    append_extract_file(bank.folder, table, rows)
    detector.job(lake).catch_up()
    return detector.results(lake)


def test_earlier_version_moves_transaction_out_of_burst(bank, lake):
    detector = patterns.burst_detector(bank.stream("bank_transactions"), min_count=2)
    result_df = run_detector([at(0, 1), at(4, 2), at(-60, 3)], detector, bank, lake)
    assert to_sorted_tuples(result_df, "window_start") == [
        (later(minutes=-5),),
        (NOON,),
    ]
    result_df = run_detector([at(-51, 2)], detector, bank, lake)
    assert to_sorted_tuples(result_df, "window_start") == [(later(minutes=-60),)]


def test_late_transaction_merges_two_sessions(bank, lake):
    detector = patterns.session_detector(bank.stream("bank_transactions"))
    assert run_detector([at(0, 1), at(60, 2)], detector, bank, lake).count() == 2
    result_df = run_detector([at(30, 3), at(60, 2)], detector, bank, lake)
    assert to_sorted_tuples(result_df, "first_at", "last_at", "txn_count") == [
        (NOON, later(minutes=60), 3)
    ]


def test_country_hop_is_reassigned_to_late_transaction(bank, lake):
    detector = patterns.country_hop_detector(bank.stream("bank_transactions"))
    result_df = run_detector(
        [at(0, 1), at(60, 2, location_country="DEU")], detector, bank, lake
    )
    assert to_sorted_tuples(
        result_df, "transaction_id", "previous_country", "gap_seconds"
    ) == [(2, "USA", 3600)]
    result_df = run_detector([at(59, 3, location_country="DEU")], detector, bank, lake)
    assert to_sorted_tuples(result_df, "transaction_id", "previous_transaction_id") == [
        (3, 1)
    ]


def test_late_charge_with_earlier_event_time_becomes_original(bank, lake):
    detector = patterns.double_charge_detector(bank.stream("bank_transactions"))
    result_df = run_detector(
        [at(0, 1), at(0.5, 2), at(1, 3, amount="10.01")], detector, bank, lake
    )
    assert to_sorted_tuples(result_df, "transaction_id", "original_transaction_id") == [
        (2, 1)
    ]
    result_df = run_detector([at(-0.5, 4)], detector, bank, lake)
    assert to_sorted_tuples(result_df, "transaction_id", "original_transaction_id") == [
        (1, 4),
        (2, 4),
    ]


def test_late_flag_replaces_unmatched_row(bank, lake):
    detector = patterns.flag_match_detector(
        bank.stream("bank_transactions"), bank.stream("fraud_flags")
    )
    result_df = run_detector(
        [at(0, 1, risk_score="0.700"), at(0, 2, risk_score="0.699")],
        detector,
        bank,
        lake,
    )
    assert to_sorted_tuples(result_df, "transaction_id", "flag_id") == [(1, None)]
    delays = (0, 3600, 3601)
    flags = [
        {"flag_id": delay, "transaction_id": 1, "created_at": later(seconds=delay)}
        for delay in delays
    ]
    result_df = run_detector(flags, detector, bank, lake, "fraud_flags")
    assert to_sorted_tuples(result_df, "transaction_id", "flag_id") == [
        (1, 0),
        (1, 3600),
    ]
