"""Delivery and reconciliation audits that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.plans.audit.delivery import compute_delivery_metrics, find_offset_gaps
from tallylake.plans.audit.reconciliation import (
    compare_daily_counts,
    find_mismatches,
    count_row_outcomes,
)
from tallylake.schemas import POSITION_COLUMNS, TRANSACTIONS
from tallylake.sources.extracts import Extracts


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for data loss by comparing daily transaction counts in the source, bronze and the current state."""
    reader = Extracts(spark, data_dir)
    return compare_daily_counts(reader.transactions(), reader.changes())


def reconcile_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions that differ between source and lake, distinguishing likely ingestion lag from data loss."""
    reader = Extracts(spark, data_dir)
    return find_mismatches(reader.transactions(), reader.changes())


def bronze_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows by day and outcome to explain why gold counts fewer rows than bronze."""
    return count_row_outcomes(Extracts(spark, data_dir).changes())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets that are missing from both bronze and the broker and were silently skipped by ingestion."""
    reader = Extracts(spark, data_dir)
    ingested_offsets = reader.changes().select(
        F.lit(TRANSACTIONS.topic).alias("topic"), *POSITION_COLUMNS
    )
    return find_offset_gaps(
        reader.messages().select("topic", *POSITION_COLUMNS).union(ingested_offsets)
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate writes, replays, and out-of-order and late changes per day and partition."""
    return compute_delivery_metrics(Extracts(spark, data_dir).changes())
