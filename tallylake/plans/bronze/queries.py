"""Bronze batch jobs over a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import cdc
from tallylake.plans.bronze.compaction import compact_log
from tallylake.plans.bronze.landing import QUARANTINE_LOG, quarantine_messages
from tallylake.plans.bronze.snapshot import load_snapshot
from tallylake.schemas import CAPTURED_TABLES, TRANSACTION_COLUMNS
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flat, enveloped and schema-wrapped messages from all captured tables to one change record format."""
    return cdc.normalize_changes(Extracts(spark, data_dir).messages(), CAPTURED_TABLES)


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason and raw payload."""
    quarantine = Lake.fresh(spark).log(QUARANTINE_LOG)
    quarantine_messages(
        Extracts(spark, data_dir).messages(), CAPTURED_TABLES, quarantine
    )
    return quarantine.read()


def source_snapshot_load(
    spark: SparkSession, data_dir: str, taken_at: datetime = TIMELINE.as_of
) -> DataFrame:
    """Bootstrap a bronze table from a snapshot of the exported transaction table."""
    export_path = Extracts(spark, data_dir).path("bank_transactions")
    bronze = load_snapshot(export_path, Lake.fresh(spark), taken_at)
    return bronze.select(*TRANSACTION_COLUMNS, "__op", "__source_ts_ms", "event_date")


def bronze_compaction(
    spark: SparkSession, data_dir: str, horizon: datetime = TIMELINE.compaction_horizon
) -> DataFrame:
    """Return the bronze log with history before `horizon` compacted to one change per transaction."""
    changes = Extracts(spark, data_dir).changes()
    return compact_log(changes, Lake.fresh(spark), horizon).select(
        "msg_partition",
        "msg_offset",
        "segment",
        "transaction_id",
        "__op",
        "__source_ts_ms",
        "account_id",
        "amount",
        "status",
        "created_at",
        "ingested_at",
    )
