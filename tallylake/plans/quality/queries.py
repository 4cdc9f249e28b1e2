"""Entry points that build the data quality reports from a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.rules import run_rules
from tallylake.plans.quality import layers, sources
from tallylake.plans.quality.rule_books import (
    CONSTRAINTS,
    FOREIGN_KEYS,
    LOADED_AT_COLUMNS,
    SOURCE_RULES,
)
from tallylake.plans.quality.scores import BASELINE_DAYS, compute_score_drift
from tallylake.plans.silver.tables import (
    CHANGE_LOG,
    CURRENT,
    resolve_current_state,
    merge_both,
)
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the source transaction and account tables."""
    return run_rules(Extracts(spark, data_dir).read_all(*SOURCE_RULES), SOURCE_RULES)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extracts against the source database's CHECK and UNIQUE constraints."""
    return run_rules(Extracts(spark, data_dir).read_all(*CONSTRAINTS), CONSTRAINTS)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Check each source table's freshness against the warning and error thresholds."""
    return sources.freshness(
        Extracts(spark, data_dir).read_all(*LOADED_AT_COLUMNS), LOADED_AT_COLUMNS, as_of
    )


def risk_score_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Measure drift in each day's risk score distribution against the preceding `baseline_days` days."""
    return compute_score_drift(Extracts(spark, data_dir).transactions(), baseline_days)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that reference missing accounts or transactions."""
    tables = Extracts(spark, data_dir).read_all(
        "bank_accounts", "bank_transactions", "bank_payments", "fraud_flags"
    )
    return sources.find_orphan_keys(tables, FOREIGN_KEYS)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing exact duplicates from conflicting versions."""
    return sources.find_duplicate_keys(
        Extracts(spark, data_dir).transactions(), "transaction_id"
    )


def bronze_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze table health: CDC columns, null IDs, negative amounts, deletes and latest event time."""
    return layers.check_bronze(spark, Extracts(spark, data_dir).path("txn_changes"))


def silver_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables and report duplicate IDs, leftover deletes, nulls and latest transaction time."""
    lake = Lake.fresh(spark)
    merge_both(Extracts(spark, data_dir).changes(), lake)
    paths = {"changes": lake.path(CHANGE_LOG.name), "current": lake.path(CURRENT.name)}
    return layers.check_silver(spark, paths)


def bronze_recent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile operations and invalid values in the latest 1000 bronze changes, alongside full-log counts."""
    return layers.summarize_recent_operations(Extracts(spark, data_dir).changes())


def silver_recent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk tiers and the large-transaction ratio in the latest 1000 silver rows with the full table."""
    return layers.summarize_recent_tiers(
        resolve_current_state(Extracts(spark, data_dir).changes())
    )
