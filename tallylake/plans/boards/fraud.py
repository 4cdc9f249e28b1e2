"""Fraud dashboard panels. They use raw source rows, including invalid and duplicate ones."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import mean_score, coalesce_to_zero, percent
from tallylake.functions.times import HOUR, MINUTE, floor_time
from tallylake.operators.frames import alias_columns
from tallylake.operators.joins import top_n_per_key
from tallylake.plans.boards.ranges import ALL_TIME, TimeRange
from tallylake.schemas import PERCENT, SCORE
from tallylake.settings import THRESHOLDS, Thresholds

RECENT_PERIOD = HOUR

# Flagged transaction counts at which the summary metric turns orange and red.
ORANGE_FROM, RED_FROM = 5, 20

_LISTED_COLUMNS = (
    "transaction_id",
    "account_id",
    "full_name",
    "txn_type",
    "amount",
    "merchant",
    "status",
    "risk_score",
    "location_city",
    "is_international",
    "device_type",
    "created_at",
)


def get_time_ranges(as_of: datetime) -> dict[str, TimeRange]:
    """Return the time ranges available on the dashboard."""
    return {
        "last_hour": TimeRange.last(RECENT_PERIOD, as_of),
        "all_time": TimeRange(end=as_of),
    }


def totals(transactions: DataFrame) -> DataFrame:
    """Return the summary metrics as a single row, with zeros if there are no transactions."""
    total_count = F.count("*")
    flagged_count = F.count_if(F.col("status") == "flagged")
    band = (
        F.when(flagged_count >= RED_FROM, "red")
        .when(flagged_count >= ORANGE_FROM, "orange")
        .otherwise("green")
    )
    return transactions.agg(
        *alias_columns(
            total_transactions=total_count,
            flagged_transactions=flagged_count,
            flagged_band=band,
            fraud_rate_pct=coalesce_to_zero(
                percent(flagged_count, total_count), PERCENT
            ),
            avg_risk_score=coalesce_to_zero(mean_score(F.col("risk_score")), SCORE),
        )
    )


def minute_series(
    transactions: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return total and flagged counts and the mean risk score for each minute with transactions, in time order."""
    return (
        time_range.select(transactions)
        .groupBy(floor_time(F.col("created_at"), MINUTE).alias("minute_start"))
        .agg(
            *alias_columns(
                total_transactions=F.count("*"),
                flagged_transactions=F.count_if(F.col("status") == "flagged"),
                avg_risk_score=mean_score(F.col("risk_score")),
            )
        )
        .orderBy("minute_start")
    )


def high_risk_list(
    transactions: DataFrame,
    accounts: DataFrame,
    length: int = 50,
    limits: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the highest-risk transactions of known accounts, breaking ties on all columns for determinism."""

    def highest_risk_order(df: DataFrame) -> list[Column]:
        return [
            F.desc("risk_score"),
            *[F.asc_nulls_last(name) for name in _LISTED_COLUMNS if name in df.columns],
        ]

    high_risk = transactions.filter(F.col("risk_score") >= limits.high_score)
    candidates = top_n_per_key(
        high_risk, "account_id", highest_risk_order(high_risk), length
    )
    enriched = candidates.join(
        accounts.select("account_id", "full_name"), "account_id"
    ).select(*_LISTED_COLUMNS)
    return enriched.orderBy(*highest_risk_order(enriched)).limit(length)
