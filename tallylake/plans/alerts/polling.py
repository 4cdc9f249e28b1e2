"""Alerts on risky transactions, in bulk or with cursor-based pagination."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.risk import alert_condition
from tallylake.functions.times import timestamp_literal
from tallylake.operators.joins import top_n_per_key
from tallylake.schemas import TRANSACTION_COLUMNS, Columns, pick_columns
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.scratch import truncate_lineage

logger = logging.getLogger(__name__)

ALERT_COLUMNS: Columns = pick_columns(
    {**TRANSACTION_COLUMNS, "full_name": "string"},
    "transaction_id",
    "account_id",
    "full_name",
    "txn_type",
    "amount",
    "merchant",
    "status",
    "risk_score",
    "is_international",
    "location_city",
    "location_country",
    "device_type",
    "created_at",
)


@dataclass(frozen=True)
class Cursor:
    """Pagination cursor positioned after all alerts before `time` and the first `delivered` alerts at `time`.

    A page boundary can fall between alerts with the same timestamp, or even between duplicate rows, so a
    timestamp alone would skip some. If `delivered` is None, all alerts at `time` have been delivered.
    """

    time: datetime
    delivered: int | None = None

    def after(self, page: DataFrame) -> Cursor:
        """Return the next cursor, given the page fetched with this one."""
        last_group = (
            page.groupBy("created_at").count().orderBy(F.desc("created_at")).first()
        )
        if last_group is None:
            return self
        already_delivered = (
            self.delivered if last_group["created_at"] == self.time else 0
        )
        return Cursor(last_group["created_at"], already_delivered + last_group["count"])


class Page(NamedTuple):
    """The alerts returned by one poll and the cursor for the next."""

    alerts: DataFrame
    next_cursor: Cursor


def filter_risky_transactions(
    transactions: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the transactions that match the alert rule and have a non-null id and timestamp."""
    valid_transactions = transactions.filter(
        "transaction_id IS NOT NULL AND created_at IS NOT NULL"
    )
    return valid_transactions.filter(alert_condition(limits))


def with_holder_name(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account holder's `full_name`, dropping rows with no matching account."""
    return df.join(accounts.select("account_id", "full_name"), "account_id")


def poll(
    transactions: DataFrame,
    accounts: DataFrame,
    cursor: Cursor,
    page_size: int = 50,
    limits: Thresholds = THRESHOLDS,
) -> Page:
    """Return the next page of alerts after the cursor, oldest first with deterministic tie-breaking.

    The page is materialized so that it stays consistent with the next cursor if the source changes.
    """
    created_at = F.col("created_at")
    start = timestamp_literal(cursor.time)
    pending = transactions.filter(
        created_at > start if cursor.delivered is None else created_at >= start
    )
    risky = filter_risky_transactions(pending, limits)
    offset = cursor.delivered or 0
    candidates = top_n_per_key(
        risky, "account_id", _oldest_first_order(risky), offset + page_size
    )
    enriched = with_holder_name(candidates, accounts).select(*ALERT_COLUMNS)
    alerts = truncate_lineage(
        enriched.orderBy(*_oldest_first_order(enriched)).offset(offset).limit(page_size)
    )
    next_cursor = cursor.after(alerts)
    logger.info("the next poll starts from %s", next_cursor)
    return Page(
        alerts.orderBy(*_oldest_first_order(alerts)).limit(page_size), next_cursor
    )


def _oldest_first_order(df: DataFrame) -> list[Column]:
    return [
        F.col("created_at"),
        *[F.asc_nulls_last(name) for name in ALERT_COLUMNS if name in df.columns],
    ]
