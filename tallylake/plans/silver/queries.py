"""Entry points that run the silver batch jobs on a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.silver.history import (
    HISTORY,
    compute_transition_statistics,
    build_version_history,
)
from tallylake.plans.silver.tables import (
    CURRENT,
    LINEAGE_COLUMNS,
    backfill,
    merge_current,
    build_merge_report,
)
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.sources.replay import split_by_arrival_time
from tallylake.storage.lake import Lake


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current, enriched state of every transaction from the full bronze log."""
    bronze_path = Extracts(spark, data_dir).path("txn_changes")
    return backfill(spark, bronze_path, Lake.fresh(spark).path(CURRENT.name)).drop(
        *LINEAGE_COLUMNS
    )


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = TIMELINE.earlier_load,
) -> DataFrame:
    """Run an initial silver load, merge the remaining changes and report the merge action per transaction."""
    initial, incremental = split_by_arrival_time(
        Extracts(spark, data_dir).changes(), "ingested_at", [initial_load_cutoff]
    )
    silver = Lake.fresh(spark).table(CURRENT)
    merge_current(initial, silver)
    before = silver.read()
    merge_current(incremental, silver)
    return build_merge_report(before, silver.read())


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the audit history of every transaction, with each version's validity interval."""
    return Lake.fresh(spark).store(
        HISTORY, build_version_history(Extracts(spark, data_dir).changes())
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of transaction status transitions."""
    return compute_transition_statistics(Extracts(spark, data_dir).changes())
