"""Health dashboard panels. They use raw source rows, including invalid and duplicate ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import mean_score, sum_amounts, coalesce_to_zero
from tallylake.functions.times import (
    MINUTE,
    decimal_seconds_between,
    floor_time,
    timestamp_literal,
)
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.plans.boards.ranges import ALL_TIME, TimeRange
from tallylake.schemas import MONEY

RECENT_PERIOD = 30 * MINUTE
CHARTED_STATUSES = ("completed", "pending", "failed", "flagged")


def ranges(as_of: datetime) -> dict[str, TimeRange]:
    """Return the time ranges available on the dashboard."""
    return {
        "last_30_minutes": TimeRange.last(RECENT_PERIOD, as_of),
        "all_time": TimeRange(end=as_of),
    }


def totals(transactions: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the last minute's event count, the latest event's age, and active/frozen account counts."""
    created_at = F.col("created_at")
    status = F.col("status")
    event_metrics = transactions.agg(
        *alias_columns(
            events_last_60s=F.count_if(created_at > timestamp_literal(as_of - MINUTE)),
            lag_seconds=coalesce_to_zero(
                F.round(
                    decimal_seconds_between(F.max(created_at), timestamp_literal(as_of))
                ),
                "bigint",
            ),
        )
    )
    account_metrics = accounts.agg(
        *alias_columns(
            active_accounts=F.count_if(status == "active"),
            frozen_accounts=F.count_if(status == "frozen"),
        )
    )
    metrics = union_by_name([event_metrics, account_metrics])
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def minute_series(
    transactions: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return throughput, counts by status and completed volume per minute, in time order.

    Volume is null for a minute with no completed transactions, which leaves a gap in the chart.
    """
    status = F.col("status")
    status_counts = {name: F.count_if(status == name) for name in CHARTED_STATUSES}
    volume = sum_amounts(
        F.when(status == "completed", coalesce_to_zero(F.col("amount"), MONEY))
    )
    return (
        time_range.select(transactions)
        .groupBy(floor_time(F.col("created_at"), MINUTE).alias("minute_start"))
        .agg(
            *alias_columns(
                txn_count=F.count("*"), **status_counts, completed_volume=volume
            )
        )
        .orderBy("minute_start")
    )


def breakdowns(transactions: DataFrame) -> DataFrame:
    """Count transactions by type, device and geography in a single scan, returning one row per panel and label."""
    dimensions = {
        "type": F.col("txn_type"),
        "device": F.coalesce("device_type", F.lit("unknown")),
        "geography": F.when(F.col("is_international"), "International").otherwise(
            "Domestic"
        ),
    }
    return (
        transactions.groupBy(*alias_columns(**dimensions))
        .count()
        .unpivot("count", list(dimensions), "panel", "label")
        .groupBy("panel", "label")
        .agg(F.sum("count").alias("txn_count"))
    )


def top_accounts(
    transactions: DataFrame, accounts: DataFrame, length: int = 10
) -> DataFrame:
    """Return the known accounts with the highest mean risk score, along with their activity metrics."""
    activity = transactions.groupBy("account_id").agg(
        *alias_columns(
            total_txns=F.count("*"),
            avg_risk_score=mean_score(F.col("risk_score")),
            flagged_txns=F.count_if(F.col("status") == "flagged"),
            total_volume=sum_amounts("amount"),
        )
    )
    return (
        accounts.select("account_id", "full_name", "account_type", "status")
        .join(activity, "account_id")
        .orderBy(F.desc_nulls_last("avg_risk_score"), "account_id")
        .limit(length)
    )
