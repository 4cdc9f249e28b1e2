"""Append-only one-minute window aggregates of new transactions; late arrivals are stored and counted separately."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import as_money, sum_amounts
from tallylake.functions.times import (
    MINUTE,
    floor_time,
    parse_instant,
    time_bucket_index,
)
from tallylake.operators.frames import pushdown_barrier, alias_columns
from tallylake.operators.parallel import run_concurrently
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.operators.totals import GroupedSums
from tallylake.plans.bronze.changes import (
    ARRIVAL_ORDER,
    CHANGE_KEY,
    filter_valid_changes,
)
from tallylake.schemas import MONEY, MONEY_TOTAL, TIME, TRANSACTIONS, pick_columns
from tallylake.settings import ALLOWED_LATENESS
from tallylake.storage.derived import RunningTotals, Selection
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec
from tallylake.streaming.jobs import DEFAULT_INTERVAL, StreamJob, foreach_batch_job

_FIRST_ARRIVAL = DeduplicationPolicy(CHANGE_KEY, ARRIVAL_ORDER, "least")
_INSERT_COLUMNS = {
    **pick_columns(
        TRANSACTIONS.change_columns, *CHANGE_KEY, *ARRIVAL_ORDER, "txn_type"
    ),
    "amount": MONEY,
    "window_start": TIME,
    "minute_number": "bigint",
    "is_late": "boolean",
}
_WINDOW_COLUMNS = {
    "window_start": TIME,
    "txn_count": "bigint",
    "total_volume": MONEY_TOTAL,
}

INSERTS = TableSpec("windows/inserts", _INSERT_COLUMNS, CHANGE_KEY, tracks_changes=True)
CLOSED_WINDOWS = TableSpec("windows/closed", _WINDOW_COLUMNS, ("window_start",))
LATE_INSERTS = Selection(
    TableSpec("windows/late_inserts", _INSERT_COLUMNS, CHANGE_KEY), "is_late"
)
RUNNING_WINDOWS = RunningTotals(
    TableSpec(
        "windows/running",
        {
            **_WINDOW_COLUMNS,
            **pick_columns(_INSERT_COLUMNS, "minute_number", "txn_type"),
            "insert_count": "bigint",
            "late_volume": MONEY_TOTAL,
        },
        keys=("minute_number", "txn_type"),
    ),
    GroupedSums(
        ("minute_number", "window_start", "txn_type"),
        {
            "insert_count": "1",
            "txn_count": "IF(is_late, 0, 1)",
            "total_volume": "IF(is_late, 0, amount)",
            "late_volume": "IF(is_late, amount, 0)",
        },
    ),
)
# High-water mark of `ingested_at` across the batches processed so far.
PROGRESS = TableSpec("windows/progress", {"ingested_at": TIME})


def filter_valid_inserts(bronze: DataFrame) -> DataFrame:
    """Return inserts with a positive amount and a parseable timestamp, casting both to their source types."""
    typed_columns = pushdown_barrier(
        amount=as_money(F.col("amount")), created_at=parse_instant(F.col("created_at"))
    )
    return (
        filter_valid_changes(bronze)
        .filter("__op = 'c'")
        .select(*CHANGE_KEY, *ARRIVAL_ORDER, "txn_type", typed_columns)
        .filter("amount > 0 AND created_at IS NOT NULL")
    )


def minute_window_job(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta = DEFAULT_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Build a job that appends each finalized minute's new transaction volume and stores late arrivals separately.

    Lateness is determined by each row's `ingested_at` rather than a watermark, so it is independent of
    batch boundaries and every insert is counted as either on time or late. A window is final once ingestion
    has passed its end by `lateness`. Windows are closed only after the backlog is drained, so backlog files
    can be processed in any order. A closed window is never rewritten.
    """
    inserts_table = lake.table(INSERTS)
    closed_table = lake.table(CLOSED_WINDOWS)
    progress_table = lake.table(PROGRESS)
    running_table = lake.table(RUNNING_WINDOWS.spec)
    late_table = lake.table(LATE_INSERTS.spec)
    refresh_tasks = [
        partial(RUNNING_WINDOWS.refresh, running_table, inserts_table),
        partial(LATE_INSERTS.refresh, late_table, inserts_table),
    ]
    event_time = F.col("created_at")
    window_start = F.col("window_start")
    is_late = F.col("ingested_at") > event_time + F.lit(lateness)
    derived_columns = {
        "window_start": floor_time(event_time, MINUTE),
        "minute_number": time_bucket_index(event_time, MINUTE),
        "is_late": is_late,
    }

    def process_batch(batch_df: DataFrame) -> None:
        inserts_table.merge(
            batch_df,
            _FIRST_ARRIVAL,
            lambda deduped_df: deduped_df.withColumns(derived_columns),
        )
        progress_df = (
            progress_table.read()
            .union(batch_df.select("ingested_at"))
            .selectExpr("max(ingested_at) AS ingested_at")
        )
        run_concurrently(
            lake.spark, [*refresh_tasks, partial(progress_table.replace, progress_df)]
        )

    def close_windows() -> None:
        is_final = (
            window_start + F.lit(MINUTE + lateness) <= progress_table.read().scalar()
        )
        is_new = F.ifnull(
            window_start > closed_table.read().agg(F.max("window_start")).scalar(),
            F.lit(True),
        )
        closed_table.merge(
            _aggregate_per_minute(running_table.read().filter(is_final & is_new)),
            DeduplicationPolicy(CLOSED_WINDOWS.keys),
        )

    return replace(
        foreach_batch_job(
            "minute_windows",
            lake,
            filter_valid_inserts(bronze),
            process_batch,
            interval,
        ),
        conclude=close_windows,
    )


def minute_windows(lake: Lake) -> DataFrame:
    """Return the current totals and late row count for every one-minute window, open or closed."""
    return _aggregate_per_minute(lake.table(RUNNING_WINDOWS.spec).read())


def read_windows_by_type(lake: Lake) -> DataFrame:
    """Return the current totals per window and transaction type, including late row count and volume."""
    return (
        lake.table(RUNNING_WINDOWS.spec)
        .read()
        .selectExpr(
            "window_start AS minute_window",
            "txn_type",
            "txn_count",
            "total_volume",
            "insert_count - txn_count AS late_count",
            "late_volume",
        )
    )


def _aggregate_per_minute(running_df: DataFrame) -> DataFrame:
    late_count = F.sum("insert_count") - F.sum("txn_count")
    return running_df.groupBy(
        "window_start", (F.col("window_start") + F.lit(MINUTE)).alias("window_end")
    ).agg(
        *alias_columns(
            txn_count=F.sum("txn_count"),
            total_volume=sum_amounts("total_volume"),
            late_count=late_count,
        )
    )
