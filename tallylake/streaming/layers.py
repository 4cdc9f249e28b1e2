"""Streaming jobs for the silver and gold layers, using the same transformations as the batch jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tallylake.plans.bronze.changes import filter_valid_changes
from tallylake.plans.bronze.landing import bronze_log_spec
from tallylake.plans.gold.tables import CONTRIBUTING_COLUMNS, GoldLayer
from tallylake.plans.silver.tables import (
    CHANGE_LOG,
    CURRENT,
    merge_change_log,
    merge_current,
)
from tallylake.schemas import TRANSACTIONS, CapturedTable
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.lake import Lake
from tallylake.streaming.ingest import INGEST_INTERVAL, ingest_job
from tallylake.streaming.jobs import (
    StreamJob,
    backfill_and_skip_backlog,
    foreach_batch_job,
)

SILVER_INTERVAL = timedelta(seconds=15)
GOLD_INTERVAL = timedelta(seconds=30)

_CURRENT_STATE_JOB = "silver_current"
_GOLD_FROM_SILVER_JOB = "gold_from_silver"


def read_bronze_stream(lake: Lake) -> DataFrame:
    """Read the lake's bronze transaction log as a stream. The log may still be empty."""
    return lake.log(bronze_log_spec(TRANSACTIONS)).stream()


def change_log_job(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta = SILVER_INTERVAL,
    limits: Thresholds = THRESHOLDS,
) -> StreamJob:
    """Build a job that appends each new transaction version to the silver change log."""
    silver_table = lake.table(CHANGE_LOG)
    silver_table.create_if_missing()
    return foreach_batch_job(
        "silver_changes",
        lake,
        bronze,
        lambda batch_df: merge_change_log(batch_df, silver_table, limits),
        interval,
    )


def current_state_job(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta = SILVER_INTERVAL,
    limits: Thresholds = THRESHOLDS,
) -> StreamJob:
    """Build a job that merges inserts, updates and deletes into the silver current-state table."""
    silver_table = lake.table(CURRENT)
    silver_table.create_if_missing()
    return foreach_batch_job(
        _CURRENT_STATE_JOB,
        lake,
        bronze,
        lambda batch_df: merge_current(batch_df, silver_table, limits),
        interval,
    )


def gold_job(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta = GOLD_INTERVAL,
    limits: Thresholds = THRESHOLDS,
) -> StreamJob:
    """Build a job that incrementally updates the three gold tables.

    The tables hold one row per group and match a full rebuild from all changes so far.
    """
    gold = GoldLayer(lake)
    gold.create_if_missing()
    changes_df = filter_valid_changes(bronze).select(*CONTRIBUTING_COLUMNS)
    return foreach_batch_job(
        "gold",
        lake,
        changes_df,
        lambda batch_df: gold.apply(batch_df, limits),
        interval,
    )


def gold_from_silver_job(lake: Lake, interval: timedelta = GOLD_INTERVAL) -> StreamJob:
    """Build a job like `gold_job` that reads the silver current-state table's change feed, including deletes."""
    gold = GoldLayer(lake)
    gold.create_if_missing()
    return foreach_batch_job(
        _GOLD_FROM_SILVER_JOB, lake, lake.table(CURRENT).stream(), gold.follow, interval
    )


def backfill(lake: Lake) -> None:
    """Backfill the current-state and gold tables from bronze in batch. `live_jobs` then reads only later writes.

    Stop the lake's silver and gold streams first.
    """
    bronze_log = lake.log(bronze_log_spec(TRANSACTIONS))
    silver_table = lake.table(CURRENT)
    backfill_and_skip_backlog(
        _CURRENT_STATE_JOB,
        lake,
        bronze_log.stream(),
        lambda: merge_current(bronze_log.read(), silver_table),
    )
    backfill_and_skip_backlog(
        _GOLD_FROM_SILVER_JOB,
        lake,
        silver_table.stream(),
        lambda: GoldLayer(lake).rebuild(silver_table),
    )


def live_jobs(
    messages: DataFrame, lake: Lake, tables: Sequence[CapturedTable] = (TRANSACTIONS,)
) -> list[StreamJob]:
    """Return the chained bronze, silver and gold jobs for `jobs.run`. Backfilled data is preserved."""
    return [
        ingest_job(messages, lake, tables),
        current_state_job(read_bronze_stream(lake), lake),
        gold_from_silver_job(lake),
    ]


def ingest_to_silver_jobs(
    messages: DataFrame,
    lake: Lake,
    tables: Sequence[CapturedTable] = (TRANSACTIONS,),
    ingest_interval: timedelta = INGEST_INTERVAL,
    silver_interval: timedelta = SILVER_INTERVAL,
) -> list[StreamJob]:
    """Return the chained bronze ingestion and silver change log jobs for `jobs.run`."""
    return [
        ingest_job(messages, lake, tables, ingest_interval),
        change_log_job(read_bronze_stream(lake), lake, silver_interval),
    ]
