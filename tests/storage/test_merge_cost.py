"""Check that the rows read to merge one update and one insert stay roughly constant as the table grows 10x."""

import json
import multiprocessing
import time
from itertools import product

import pytest

from tallylake.plans.gold.tables import GoldLayer
from tallylake.plans.silver.tables import CURRENT, merge_current
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake
from tallylake.streaming.patterns import burst_detector
from tests.support.rows import (
    change,
    append_extract_file,
    frame,
    later,
    transaction,
    write_extracts,
)
from tests.support.sessions import start_session

SMALL, LARGE = 12_000, 120_000


def changes(spark, ids, version):
    def make_fields(key):
        return {
            "account_id": key % 50,
            "created_at": f"{later(seconds=10 * key).isoformat()}Z",
        }

    return frame(
        spark,
        "txn_changes",
        [
            change(key, "u", version, amount=float(version), **make_fields(key))
            for key in ids
        ],
    )


def into_silver(lake, ids, version):
    merge_current(changes(lake.spark, ids, version), lake.table(CURRENT))


def into_gold(lake, ids, version):
    GoldLayer(lake).apply(changes(lake.spark, ids, version))


def into_detector(lake, ids, version):
    bank = Extracts(lake.spark, write_extracts(lake.path("bank")))
    rows = [
        transaction(key, account_id=key % 50, created_at=later(seconds=key - version))
        for key in ids
    ]
    append_extract_file(bank.folder, "bank_transactions", rows)
    burst_detector(bank.stream("bank_transactions")).job(lake).catch_up()


MERGE_TARGETS = (into_silver, into_gold, into_detector)


def measure(folder):
    """Count the rows read by the incremental batch per target and table size, using a new session's event log."""
    event_log_conf = {
        "enabled": "true",
        "dir": folder.as_uri(),
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark = start_session(
        {f"spark.eventLog.{name}": value for name, value in event_log_conf.items()}
    )
    time_ranges = {}
    for merge_fn, size in product(MERGE_TARGETS, (SMALL, LARGE)):
        lake = Lake(spark, str(folder / f"{merge_fn.__name__}-{size}"))
        merge_fn(lake, range(size), version=1)
        start = time.time()
        merge_fn(lake, [7, size], version=2)
        time_ranges[merge_fn, size] = start, time.time()
    spark.stop()

    events = map(json.loads, next(folder.glob("local-*")).read_text().splitlines())
    task_reads = [
        (
            event["Task Info"]["Launch Time"] / 1000,
            event["Task Metrics"]["Input Metrics"]["Records Read"],
        )
        for event in events
        if "Task Metrics" in event
    ]
    return {
        case: sum(count for ts, count in task_reads if start <= ts <= end)
        for case, (start, end) in time_ranges.items()
    }


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        return pool.apply_async(measure, [tmp_path_factory.mktemp("costs")]).get(
            timeout=900
        )


@pytest.mark.parametrize("apply", MERGE_TARGETS)
def test_rows_read_do_not_scale_with_table_size(rows_read, apply):
    assert 0 < rows_read[apply, LARGE] <= 1.5 * rows_read[apply, SMALL] < SMALL
