"""Dashboard panel queries over a directory of extracts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.frames import union_by_name
from tallylake.plans.boards import fraud, health
from tallylake.plans.boards.publication import (
    compute_published_totals,
    refresh_dashboards,
)
from tallylake.plans.boards.ranges import TimeRange, for_each_range
from tallylake.plans.silver.tables import CURRENT, to_source_rows, merge_current
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.sources.replay import split_by_arrival_time
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import truncate_lineage


def fraud_board_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Return transaction and flagged counts, alert colour, fraud rate and mean score for the last hour and all time."""
    transactions = Extracts(spark, data_dir).transactions()
    return for_each_range(transactions, fraud.get_time_ranges(as_of), fraud.totals)


def fraud_board_minute_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the transaction count, flagged count and mean risk score per minute."""
    return fraud.minute_series(
        Extracts(spark, data_dir).transactions(), TimeRange(start, end)
    )


def fraud_board_high_risk_list(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Return the top 50 transactions by risk score, with account holder names, for the last hour and all time."""
    reader = Extracts(spark, data_dir)
    build_panel = partial(fraud.high_risk_list, accounts=reader.accounts())
    return for_each_range(
        reader.transactions(), fraud.get_time_ranges(as_of), build_panel
    )


def health_board_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Return the last minute's event count, the data lag, and the active and frozen account counts."""
    reader = Extracts(spark, data_dir)
    return health.totals(reader.transactions(), reader.accounts(), as_of)


def health_board_minute_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return throughput, counts by status and completed volume per minute."""
    return health.minute_series(
        Extracts(spark, data_dir).transactions(), TimeRange(start, end)
    )


def health_board_breakdowns(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Count transactions by type, device and geography for the last 30 minutes and all time."""
    transactions = Extracts(spark, data_dir).transactions()
    return for_each_range(transactions, health.ranges(as_of), health.breakdowns)


def health_board_top_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Return the top 10 accounts by mean risk score for the last 30 minutes and all time."""
    reader = Extracts(spark, data_dir)
    build_panel = partial(health.top_accounts, accounts=reader.accounts())
    return for_each_range(reader.transactions(), health.ranges(as_of), build_panel)


def lake_board_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.extracted_at
) -> DataFrame:
    """Compute the fraud dashboard totals from the deduplicated silver table."""
    silver = Lake.fresh(spark).table(CURRENT)
    merge_current(Extracts(spark, data_dir).changes(), silver)
    return for_each_range(
        to_source_rows(silver.read()), fraud.get_time_ranges(as_of), fraud.totals
    )


def dashboard_refresh_run(
    spark: SparkSession,
    data_dir: str,
    earlier_load: datetime = TIMELINE.earlier_load,
    as_of: datetime = TIMELINE.as_of,
) -> DataFrame:
    """Refresh the dashboards twice and return the totals read from the published tables after each refresh."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    target, totals = lake.path("published"), []
    for refresh_no, batch in enumerate(
        split_by_arrival_time(reader.changes(), "ingested_at", [earlier_load]), start=1
    ):
        merge_current(batch, lake.table(CURRENT))
        refresh_dashboards(
            lake, reader.accounts(), target, TIMELINE.history_start, as_of
        )
        totals.append(
            truncate_lineage(
                compute_published_totals(spark, target).selectExpr(
                    f"{refresh_no} AS refresh_no", "*"
                )
            )
        )
    return union_by_name(totals)
