"""Silver table definitions and merge logic, shared by batch and streaming jobs.

`CURRENT` holds the latest state of each transaction. `CHANGE_LOG` has one row per version.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.numbers import as_money, as_score, coalesce_to_zero
from tallylake.functions.risk import is_after_hours, is_large, is_weekend, risk_tier
from tallylake.functions.times import now, parse_instant
from tallylake.operators.frames import pushdown_barrier
from tallylake.operators.parallel import run_concurrently
from tallylake.plans.bronze.changes import (
    FIRST_DELIVERY,
    LATEST_CHANGE,
    is_delete,
    latest_changes,
    filter_valid_changes,
)
from tallylake.schemas import (
    MONEY,
    POSITION_COLUMNS,
    SCORE,
    TIME,
    TRANSACTION_COLUMNS,
    Columns,
)
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.lake import Lake, open_table
from tallylake.storage.table import Table, TableSpec

_VERSION_COLUMNS: Columns = {
    "transaction_id": "bigint",
    "__source_ts_ms": "bigint",
    "__op": "string",
    **{
        name: sql_type
        for name, sql_type in TRANSACTION_COLUMNS.items()
        if name != "created_at"
    },
    "txn_timestamp": TIME,
    "txn_date": "date",
    "txn_hour": "int",
    "risk_tier": "string",
    "is_large_transaction": "boolean",
    "is_after_hours": "boolean",
}

# Metadata for ordering incoming changes against stored rows and tracing lineage; not business data.
LINEAGE_COLUMNS: Columns = {**POSITION_COLUMNS, "processed_at": TIME}

CURRENT = TableSpec(
    "silver/transactions",
    {**_VERSION_COLUMNS, "is_weekend": "boolean", **LINEAGE_COLUMNS},
    keys=LATEST_CHANGE.keys,
    partition_by=("txn_date",),
)

CHANGE_LOG = TableSpec(
    "silver/transaction_changes",
    {**_VERSION_COLUMNS, **LINEAGE_COLUMNS},
    keys=FIRST_DELIVERY.keys,
    partition_by=("txn_date",),
)


def enrich(changes: DataFrame, limits: Thresholds = THRESHOLDS) -> DataFrame:
    """Add a UTC timestamp, calendar fields and risk flags to bronze changes.

    Amounts and risk scores are cast to decimals, with nulls replaced by zero.
    """
    timestamp = F.col("txn_timestamp")
    decimal_columns = {
        "amount": coalesce_to_zero(as_money(F.col("amount")), MONEY),
        "risk_score": coalesce_to_zero(as_score(F.col("risk_score")), SCORE),
    }
    features = {
        "risk_tier": risk_tier(F.col("risk_score"), limits),
        "is_large_transaction": is_large(F.col("amount"), limits),
        "is_after_hours": is_after_hours(F.col("txn_hour"), limits),
        "is_weekend": is_weekend(F.col("txn_date")),
        "processed_at": now(),
    }
    return (
        changes.select(
            "*", pushdown_barrier(txn_timestamp=parse_instant(F.col("created_at")))
        )
        .withColumns(
            {
                **decimal_columns,
                "txn_date": timestamp.cast("date"),
                "txn_hour": F.hour(timestamp),
            }
        )
        .withColumns(features)
    )


def is_removed_from_current() -> Column:
    """Return a predicate for enriched changes that remove a transaction from the current state.

    Apply it only after deduplicating to the latest change. Filtering first would resurrect an older version.
    """
    return is_delete() | F.col("txn_timestamp").isNull()


def resolve_current_state(
    bronze: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the latest enriched version of each transaction, unless it is a delete or has a null timestamp."""
    return enrich(latest_changes(bronze), limits).filter(~is_removed_from_current())


def to_source_rows(silver: DataFrame) -> DataFrame:
    """Rename `txn_timestamp` to the source's `created_at` for the models, dashboards and alerts."""
    return silver.withColumnRenamed("txn_timestamp", "created_at")


def merge_current(
    bronze: DataFrame, silver: Table, limits: Thresholds = THRESHOLDS
) -> None:
    """Merge bronze changes into the current-state table, creating it if needed. Stale changes are ignored."""
    enrich_fn = partial(enrich, limits=limits)
    silver.merge(
        filter_valid_changes(bronze),
        LATEST_CHANGE,
        enrich_fn,
        deleted=is_removed_from_current(),
        is_stored=True,
    )


def merge_change_log(
    bronze: DataFrame, silver: Table, limits: Thresholds = THRESHOLDS
) -> None:
    """Append new versions to the change log, excluding deletes and non-positive amounts.

    Changes are deduplicated against the table itself, so replays are detected however late they arrive.
    """
    is_excluded = is_delete() | (F.col("amount") <= 0)
    enrich_fn = partial(enrich, limits=limits)
    silver.merge(
        filter_valid_changes(bronze),
        FIRST_DELIVERY,
        enrich_fn,
        deleted=is_excluded,
        is_stored=True,
    )


def merge_both(bronze: DataFrame, lake: Lake, limits: Thresholds = THRESHOLDS) -> None:
    """Merge bronze changes into the lake's current-state and change log tables concurrently."""
    merges = ((merge_current, CURRENT), (merge_change_log, CHANGE_LOG))
    run_concurrently(
        lake.spark,
        [partial(merge, bronze, lake.table(spec), limits) for merge, spec in merges],
    )


def backfill(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    limits: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Merge the full bronze table into the current-state table and return the result."""
    silver = Table(spark, silver_path, CURRENT)
    merge_current(open_table(spark, bronze_path), silver, limits)
    return silver.read()


def build_merge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare pre- and post-merge snapshots and label each transaction inserted, updated, deleted or unchanged."""
    old = before.selectExpr(
        "transaction_id", "__source_ts_ms AS old_source_ts_ms", "status AS old_status"
    )
    old_source_ts = F.col("old_source_ts_ms")
    new_source_ts = F.col("__source_ts_ms")
    action = (
        F.when(old_source_ts.isNull(), "inserted")
        .when(new_source_ts.isNull(), "deleted")
        .when(old_source_ts == new_source_ts, "unchanged")
        .otherwise("updated")
    )
    return old.join(after, "transaction_id", "full").select(
        "transaction_id",
        action.alias("merge_action"),
        "old_status",
        "__source_ts_ms",
        "account_id",
        "status",
        "amount",
        "risk_score",
        "txn_date",
    )
