"""Compact old bronze history while preserving the current state derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import timestamp_literal
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.plans.bronze.changes import (
    POSITION_ORDER,
    is_valid_change,
    filter_valid_changes,
)
from tallylake.plans.bronze.landing import with_event_date
from tallylake.schemas import CHANGE_ORDER
from tallylake.storage.lake import Lake
from tallylake.storage.log import LogSpec
from tallylake.storage.table import TableSpec

COMPACTED_LOG = "bronze/transactions_compacted"
INVALID_CHANGES = "quarantine/invalid_changes"

# Deduplicate old changes by transaction, and recent changes by transaction, offset and partition.
_COMPACTION_PRECEDENCE = DeduplicationPolicy(
    ("transaction_id", "_recent_position"), CHANGE_ORDER, "greatest"
)


def compact_changes(bronze: DataFrame, horizon: datetime) -> DataFrame:
    """Keep each transaction's latest change ingested before `horizon`, and every distinct valid message since.

    Old deletes are retained so that a later replay cannot reinsert deleted transactions. The `segment`
    column labels old rows as `snapshot` and recent rows as `tail`.
    """
    is_recent = F.col("ingested_at") >= timestamp_literal(horizon)
    changes = filter_valid_changes(bronze).withColumn(
        "_recent_position", F.when(is_recent, F.struct(*POSITION_ORDER))
    )
    deduplicated = _COMPACTION_PRECEDENCE.winners(changes).drop("_recent_position")
    return deduplicated.withColumn(
        "segment", F.when(is_recent, "tail").otherwise("snapshot")
    )


def compact_log(bronze: DataFrame, lake: Lake, horizon: datetime) -> DataFrame:
    """Write the compacted log to a separate table and quarantine invalid rows. The source log is not modified."""
    invalid = bronze.filter(~is_valid_change()).distinct()
    lake.log(LogSpec(INVALID_CHANGES, dict(invalid.dtypes))).append_new(invalid)
    compacted = with_event_date(compact_changes(bronze, horizon))
    spec = TableSpec(
        COMPACTED_LOG, dict(compacted.dtypes), partition_by=("event_date",)
    )
    return lake.store(spec, compacted)
