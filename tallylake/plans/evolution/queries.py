"""Schema reports and backfills over a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.evolution.added_columns import FINGERPRINTED, backfill_fingerprints
from tallylake.plans.evolution.drift import (
    compare_period_schemas,
    compare_table_schemas,
)
from tallylake.schemas import TRANSACTIONS
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake, open_table


def schema_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column types, positions and null counts between the source and bronze transaction tables."""
    reader = Extracts(spark, data_dir)
    source, bronze = (
        open_table(spark, reader.path(name))
        for name in ("bank_transactions", "txn_changes")
    )
    return compare_table_schemas("source", source, "bronze", bronze)


def schema_diff(
    spark: SparkSession, data_dir: str, changed_at: datetime = TIMELINE.schema_change
) -> DataFrame:
    """Report which transaction message fields a schema change added, removed or retyped."""
    return compare_period_schemas(
        Extracts(spark, data_dir).messages(), TRANSACTIONS, changed_at
    )


def device_fingerprint_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill device fingerprints for transactions that predate the column and store the result."""
    backfilled = backfill_fingerprints(Extracts(spark, data_dir).transactions())
    stored = Lake.fresh(spark).store(FINGERPRINTED, backfilled)
    return stored.select(
        "transaction_id", "account_id", "ip_address", "device_fingerprint", "was_filled"
    )
