from decimal import Decimal

import pytest

from tallylake.plans.investigation import casework, patterns, statuses
from tallylake.plans.investigation.features import compute_trailing_features
from tallylake.schemas import ACCOUNTS
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    NOON,
    account,
    flat,
    frame,
    later,
    message,
    millis,
    transaction,
)


@pytest.fixture
def frozen_for_an_hour(spark):
    def make_status_change(status, time):
        return message(
            flat({"account_id": 1, "status": status}, "u", millis(time)),
            topic=ACCOUNTS.topic,
        )

    reactivation = make_status_change("active", later(hours=1))
    changes = [
        reactivation,
        make_status_change("frozen", NOON),
        make_status_change("frozen", later(minutes=5)),
    ]
    accounts = frame(spark, "bank_accounts", [account(1, updated_at=later(days=-1))])
    return statuses.build_status_records(
        accounts, frame(spark, "change_messages", changes)
    )


def test_status_periods_merge_consecutive_identical_statuses(frozen_for_an_hour):
    periods = to_sorted_tuples(
        statuses.build_status_periods(frozen_for_an_hour),
        "valid_from",
        "valid_to",
        "account_status",
    )
    assert periods == [
        (later(days=-1), NOON, "active"),
        (NOON, later(hours=1), "frozen"),
        (later(hours=1), None, "active"),
    ]


def test_blocked_period_includes_start_and_excludes_end(spark, frozen_for_an_hour):
    times = [later(microseconds=-1), NOON, NOON, later(hours=1)]
    df = frame(
        spark, "bank_transactions", [transaction(1, created_at=time) for time in times]
    )
    assert to_sorted_tuples(
        statuses.find_blocked_activity(df, frozen_for_an_hour), "created_at"
    ) == [(NOON,), (NOON,)]


def test_structuring_counts_distinct_transactions_just_below_threshold(spark):
    amounts = ["3999.99", "4000.00", "4999.99", "5000.00"]
    rows = [transaction(key, amount=amount) for key, amount in enumerate(amounts)]
    duplicates = [transaction(9, account_id=2, amount="4500.00")] * 2
    flagged_days = casework.detect_structuring(
        frame(spark, "bank_transactions", rows + duplicates)
    )
    assert to_sorted_tuples(flagged_days, "account_id", "total_amount") == [
        (1, Decimal("8999.99"))
    ]


def test_rings_link_shared_ips_transitively_and_exclude_gateways(spark):
    accounts_by_ip = {"a": [1, 2], "b": [2, 3], "gateway": [3, 4, 5], "": [6, 7]}
    rows = [
        transaction(1, account_id=key, ip_address=ip)
        for ip in accounts_by_ip
        for key in accounts_by_ip[ip]
    ]
    rings = casework.find_address_rings(
        frame(spark, "bank_transactions", rows), gateway_accounts=2
    )
    assert to_sorted_tuples(rings, "account_id", "ring_id", "ring_size") == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


def test_trailing_window_includes_lower_bound_and_excludes_current_timestamp(spark):
    times = [NOON, NOON, later(hours=1), later(hours=1, microseconds=1)]
    rows = [transaction(key, created_at=time) for key, time in enumerate(times)]
    features = compute_trailing_features(frame(spark, "bank_transactions", rows))
    counts = to_sorted_tuples(features, "transaction_id", "count_1h", "count_7d")
    assert counts == [(0, 0, 0), (1, 0, 0), (2, 2, 2), (3, 1, 3)]


def test_double_charges_avoids_quadratic_self_join(spark):
    """Self-joining these identical charges would produce 20 billion rows and hang the test."""
    charges = spark.range(200_000).selectExpr(
        "id AS transaction_id",
        "id * 0 AS account_id",
        "'Shop' AS merchant",
        "10.00 AS amount",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2025-03-05 12:00:00') AS created_at",
    )
    duplicate_counts = (
        patterns.double_charges(charges).groupBy("original_transaction_id").count()
    )
    assert to_sorted_tuples(duplicate_counts) == [(0, 199_999)]
