"""Recovery helpers for measuring the backlog after an outage and verifying that replays are idempotent."""

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import timestamp_literal
from tallylake.plans.audit.reconciliation import compute_fingerprint
from tallylake.plans.bronze.landing import bronze_log_spec
from tallylake.plans.silver.tables import CURRENT
from tallylake.schemas import TRANSACTIONS
from tallylake.storage.lake import Lake
from tallylake.streaming.layers import current_state_job


class ReplayChangedStateError(RuntimeError):
    """Raised when replaying old changes modifies the current state, which means the state was incomplete."""


def verify_redelivery(bronze: DataFrame, lake: Lake) -> None:
    """Replay the stream into the current-state table from the beginning, and raise if any row changes.

    This simulates a lost checkpoint or a consumer offset reset. The comparison includes the processing
    time, so rewriting a row with identical values also counts as a change.
    """
    silver_table = lake.table(CURRENT)
    fingerprint_before = compute_fingerprint(silver_table.read())
    replace(
        current_state_job(bronze, lake), name=f"redelivery/{uuid.uuid4().hex}"
    ).catch_up()
    fingerprint_after = compute_fingerprint(silver_table.read())
    if fingerprint_after != fingerprint_before:
        raise ReplayChangedStateError(
            f"{silver_table.path} went from {fingerprint_before} to {fingerprint_after}"
        )


def with_backlog_counts(
    current_df: DataFrame, lake: Lake, resumed_at: datetime
) -> DataFrame:
    """Add `backlog_changes`, the number of messages ingested for each transaction since `resumed_at`."""
    is_backlog = F.col("schema_version").isNotNull() & (
        F.col("ingested_at") >= timestamp_literal(resumed_at)
    )
    backlog_df = lake.log(bronze_log_spec(TRANSACTIONS)).read().filter(is_backlog)
    counts_df = backlog_df.groupBy("transaction_id").agg(
        F.count("*").alias("backlog_changes")
    )
    return current_df.join(counts_df, "transaction_id", "left").fillna(
        {"backlog_changes": 0}
    )
