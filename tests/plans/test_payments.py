import random
from datetime import timedelta
from decimal import Decimal
from itertools import permutations

import pytest

from tallylake.plans.payments.flows import find_round_trips
from tests.support.compare import to_sorted_tuples
from tests.support.rows import frame, later, payment


def test_round_trip_requires_increasing_timestamps_within_24_hours(spark):
    outbound = [
        payment(1, 1, 2),
        payment(2, 2, 3, created_at=later(hours=1), amount="7.00"),
    ]
    return_times = [later(hours=1), later(hours=24), later(hours=24, microseconds=1)]
    inbound = [
        payment(key, 3, 1, created_at=time)
        for key, time in enumerate(return_times, start=3)
    ]
    trips = find_round_trips(frame(spark, "bank_payments", outbound + inbound))
    assert to_sorted_tuples(
        trips, "first_payment_id", "third_payment_id", "returned_amount"
    ) == [(1, 4, Decimal(7))]


def test_round_trips_avoid_join_explosion_on_hub_account(spark):
    """Joining the hub's inbound and outbound payments would produce 2.5 billion rows and hang the test."""
    hub_payments = spark.range(100_000).selectExpr(
        "id AS payment_id",
        "IF(id < 50000, id, -1) AS from_account",
        "IF(id < 50000, -1, id) AS to_account",
        "10.00 AS amount",
        "'completed' AS status",
        "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2025-03-05 12:00:00') AS created_at",
    )
    closing_payment = frame(
        spark, "bank_payments", [payment(-1, 60_000, 7, created_at=later(hours=1))]
    )
    trips = find_round_trips(
        closing_payment.unionByName(hub_payments, allowMissingColumns=True)
    )
    assert to_sorted_tuples(trips, "account_a", "account_b", "account_c") == [
        (7, -1, 60_000)
    ]


def test_round_trips_match_brute_force_on_dense_graph_with_tied_timestamps(
    spark, monkeypatch
):
    monkeypatch.setattr("tallylake.operators.timelines.EVENTS_PER_LOT", 2)
    rng = random.Random(8)
    legs = [
        (key, *rng.sample(range(4), 2), later(hours=6 * rng.randrange(9)))
        for key in range(110)
    ]
    expected = [
        (a[0], b[0], c[0])
        for a, b, c in permutations(legs, 3)
        if (a[2], b[2], c[2]) == (b[1], c[1], a[1])
        and a[3] < b[3] < c[3] <= a[3] + timedelta(hours=24)
    ]
    trips = find_round_trips(
        frame(
            spark,
            "bank_payments",
            [payment(*leg[:3], created_at=leg[3]) for leg in legs],
        )
    )
    assert to_sorted_tuples(
        trips, "first_payment_id", "second_payment_id", "third_payment_id"
    ) == sorted(expected)


@pytest.mark.parametrize(("early_payments", "trip_count"), [(0, 0), (3, 18_000)])
def test_skewed_legs_are_joined_only_when_they_form_a_round_trip(
    spark, early_payments, trip_count
):
    """Joining every pair of payments on the two skewed legs would produce 36 million rows in one task."""
    legs = [(1, 2)] * early_payments + [(2, 3)] * 6_000 + [(1, 2)] * 6_000 + [(3, 1)]
    payments = [
        payment(key, *leg, created_at=later(seconds=key))
        for key, leg in enumerate(legs)
    ]
    assert (
        find_round_trips(frame(spark, "bank_payments", payments)).count() == trip_count
    )
