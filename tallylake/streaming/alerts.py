"""Streaming alert jobs. Alerts are written to tables, from which any notifier can deliver them."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.risk import alert_text, alert_condition
from tallylake.operators.cdc import in_source_types
from tallylake.operators.frames import cached
from tallylake.operators.joins import KeySet, salted_join
from tallylake.operators.parallel import run_concurrently
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.plans.alerts.polling import ALERT_COLUMNS, filter_risky_transactions
from tallylake.plans.bronze.changes import (
    ARRIVAL_ORDER,
    is_delete,
    filter_valid_changes,
)
from tallylake.schemas import (
    ACCOUNT_COLUMNS,
    CHANGE_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    pick_columns,
)
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.sources.files import require_columns
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import TableSpec
from tallylake.streaming.jobs import DEFAULT_INTERVAL, StreamJob, foreach_batch_job

# `alert_id` is a content hash. It distinguishes duplicates from new versions and can be a delivery idempotency key.
ALERTS = TableSpec(
    "alerts/transactions",
    {**ALERT_COLUMNS, "alert_text": "string", "alert_id": "string"},
    keys=("transaction_id", "alert_id"),
)

CHANGE_ALERTS = TableSpec(
    "alerts/changes",
    pick_columns(
        {**ALERT_COLUMNS, **CHANGE_COLUMNS},
        "transaction_id",
        "account_id",
        "full_name",
        "__op",
        "amount",
        "risk_score",
        "status",
        *ARRIVAL_ORDER,
    ),
    keys=("transaction_id",),
)

# Reads the account table. Called for every micro-batch so that new accounts are picked up immediately.
AccountSource = Callable[[], DataFrame]


def build_alert_job(
    transactions_df: DataFrame,
    accounts: AccountSource,
    lake: Lake,
    interval: timedelta = DEFAULT_INTERVAL,
    limits: Thresholds = THRESHOLDS,
) -> StreamJob:
    """Build a job that stores one alert per distinct risky transaction of a known account, however late it arrives."""
    required_cols = {
        name: sql_type
        for name, sql_type in ALERT_COLUMNS.items()
        if name in TRANSACTION_COLUMNS
    }
    content_json = F.to_json(
        F.array(*[F.col(name).cast("string") for name in required_cols])
    )
    derived_cols = {
        "alert_text": alert_text(F.col("transaction_id"), F.col("risk_score")),
        "alert_id": F.sha2(content_json, 256),
    }
    validated_df = require_columns(
        transactions_df, required_cols, "the transaction stream"
    )
    risky_df = filter_risky_transactions(validated_df, limits).withColumns(derived_cols)
    return _build_alert_merge_job(
        risky_df, accounts, lake, ALERTS, DeduplicationPolicy(ALERTS.keys), interval
    )


def build_change_alert_job(
    bronze_df: DataFrame,
    accounts: AccountSource,
    lake: Lake,
    interval: timedelta = DEFAULT_INTERVAL,
    limits: Thresholds = THRESHOLDS,
) -> StreamJob:
    """Build a job that alerts once per transaction, on its first risky change, even if that is a later update."""
    upserts_df = in_source_types(
        filter_valid_changes(bronze_df).filter(~is_delete()), TRANSACTIONS
    )
    selected_cols = [
        name for name in CHANGE_ALERTS.columns if name in upserts_df.columns
    ]
    risky_df = upserts_df.filter(alert_condition(limits)).select(*selected_cols)
    keep_earliest = DeduplicationPolicy(CHANGE_ALERTS.keys, ARRIVAL_ORDER, "least")
    return _build_alert_merge_job(
        risky_df, accounts, lake, CHANGE_ALERTS, keep_earliest, interval
    )


def _build_alert_merge_job(
    risky_df: DataFrame,
    accounts: AccountSource,
    lake: Lake,
    spec: TableSpec,
    dedup_policy: DeduplicationPolicy,
    interval: timedelta,
) -> StreamJob:
    """Build a job that enriches risky rows with the account holder's name and merges them into an alert table.

    A transaction can arrive before its account. Such rows are buffered in the table `NAME_waiting` with no
    expiry and retried every cycle, even when no new rows arrive.

    For a small batch, the account table is filtered to the batch's keys without being shuffled. A large batch
    uses a salted join to spread skewed accounts across tasks.
    """
    require_columns(
        accounts(),
        pick_columns(ACCOUNT_COLUMNS, "account_id", "full_name"),
        "the account table",
    )
    alerts_table = lake.table(spec)
    pending_key_cols = (*dedup_policy.keys, *dedup_policy.order)
    pending_table = lake.table(
        TableSpec(f"{spec.name}_waiting", dict(risky_df.dtypes), pending_key_cols)
    )

    def join_account_holders(df: DataFrame, how: str) -> DataFrame:
        account_keys = KeySet(df.select("account_id"))
        holders_df = account_keys.narrow(
            accounts().selectExpr("account_id", "full_name", "TRUE AS is_known")
        )
        if account_keys.is_small():
            return df.join(holders_df, "account_id", how)
        return salted_join(df, holders_df, "account_id", how)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as deduped_df, cached(
            join_account_holders(deduped_df, "left")
        ) as joined_df:
            matched_df = joined_df.filter("is_known").select(*spec.columns)
            unmatched_df = joined_df.filter("is_known IS NULL")
            merges = [
                partial(alerts_table.merge, matched_df, dedup_policy),
                partial(
                    pending_table.merge,
                    unmatched_df,
                    DeduplicationPolicy(pending_key_cols),
                ),
            ]
            run_concurrently(lake.spark, merges)

    def retry_pending() -> None:
        with Scratch(lake.spark) as scratch:
            matched = scratch.save(join_account_holders(pending_table.read(), "inner"))
            if matched.row_count:
                alerts_table.merge(matched.rows.select(*spec.columns), dedup_policy)
                pending_table.replace_keys(matched.rows, matched.rows.limit(0))

    return replace(
        foreach_batch_job(spec.name, lake, risky_df, process_batch, interval),
        conclude=retry_pending,
    )
