import re

import pytest

from tallylake.functions.times import HOUR
from tallylake.plans.boards import fraud, health
from tallylake.plans.boards.ranges import TimeRange
from tallylake.plans.silver.tables import CURRENT, to_source_rows, merge_current
from tallylake.sources.extracts import Extracts
from tests.support.compare import to_sorted_tuples
from tests.support.probes import get_physical_plan
from tests.support.rows import NOON, change, frame, later, transaction


def test_time_range_bounds_are_inclusive(spark):
    times = [
        later(hours=-1, microseconds=-1),
        later(hours=-1),
        NOON,
        later(microseconds=1),
        None,
    ]
    df = frame(
        spark, "bank_transactions", [transaction(1, created_at=time) for time in times]
    )
    assert to_sorted_tuples(TimeRange.last(HOUR, NOON).select(df), "created_at") == [
        (times[1],),
        (NOON,),
    ]


def test_time_range_prunes_silver_partitions(lake):
    silver = lake.table(CURRENT)
    merge_current(frame(lake.spark, "txn_changes", [change(1, "c", 1)]), silver)
    plan = get_physical_plan(
        TimeRange.last(HOUR, NOON).select(to_source_rows(silver.read()))
    )
    assert re.search(r"PartitionFilters: .*txn_date#\d+ >= 2025-03-05", plan)


@pytest.mark.parametrize(
    ("flagged", "band"), [(4, "green"), (5, "orange"), (19, "orange"), (20, "red")]
)
def test_flagged_count_maps_to_severity_band(spark, flagged, band):
    df = frame(spark, "bank_transactions", [transaction(1, status="flagged")] * flagged)
    assert to_sorted_tuples(fraud.totals(df), "flagged_band") == [(band,)]


@pytest.mark.parametrize("board", [fraud, health])
def test_minute_series_is_sorted_by_time(spark, small_dir, board):
    series = board.minute_series(Extracts(spark, small_dir).transactions())
    minutes = [row.minute_start for row in series.collect()]
    assert minutes == sorted(minutes)


def test_breakdowns_have_one_row_per_label(spark):
    rows = [
        transaction(1, device_type="unknown"),
        transaction(2, is_international=None),
    ]
    actual = to_sorted_tuples(
        health.breakdowns(frame(spark, "bank_transactions", rows))
    )
    assert actual == [
        ("device", "unknown", 2),
        ("geography", "Domestic", 2),
        ("type", "payment", 2),
    ]
