"""Gold batch jobs over a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.gold.reports import (
    mark_changed_dates,
    publish_profiles,
    compute_restatements,
    roll_up_fraud_summary,
)
from tallylake.plans.gold.tables import (
    ACCOUNT_PROFILES,
    CONTRIBUTIONS,
    DAILY_SUMMARY,
    FRAUD_SUMMARY,
    SERVED_PROFILES,
    BOOKKEEPING_COLUMNS,
    VOLUME_BY_MINUTE,
    resolve_live_transactions,
    merge_contributions,
)
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.sources.replay import split_by_arrival_time
from tallylake.storage.lake import Lake
from tallylake.storage.serving import read_published


def gold_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the transaction count, total amount, mean score and fraud rate per minute and risk tier."""
    summary = FRAUD_SUMMARY.build(
        resolve_live_transactions(Extracts(spark, data_dir).changes())
    )
    return (
        Lake.fresh(spark).store(FRAUD_SUMMARY.spec, summary).drop(*BOOKKEEPING_COLUMNS)
    )


def gold_volume_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the transaction count and volume per minute and transaction type."""
    volume = VOLUME_BY_MINUTE.build(
        resolve_live_transactions(Extracts(spark, data_dir).changes())
    )
    return (
        Lake.fresh(spark)
        .store(VOLUME_BY_MINUTE.spec, volume)
        .drop(*BOOKKEEPING_COLUMNS)
    )


def gold_account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's cumulative transaction count, mean score and last transaction time into gold."""
    profiles = Lake.fresh(spark).table(ACCOUNT_PROFILES.spec)
    profiles.sync(
        ACCOUNT_PROFILES.build(
            resolve_live_transactions(Extracts(spark, data_dir).changes())
        )
    )
    return profiles.read().drop(*BOOKKEEPING_COLUMNS)


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fraud summary to hourly, daily and grand totals, per risk tier and overall."""
    return roll_up_fraud_summary(
        FRAUD_SUMMARY.build(
            resolve_live_transactions(Extracts(spark, data_dir).changes())
        )
    )


def daily_restatements(
    spark: SparkSession, data_dir: str, earlier_load: datetime = TIMELINE.earlier_load
) -> DataFrame:
    """Report how late-arriving changes, corrections and deletes restated the daily totals of an earlier load."""
    changes = Extracts(spark, data_dir).changes()
    earlier_changes, _ = split_by_arrival_time(changes, "ingested_at", [earlier_load])
    return compute_restatements(
        resolve_live_transactions(earlier_changes), resolve_live_transactions(changes)
    )


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    last_refresh: datetime = TIMELINE.last_summary_refresh,
) -> DataFrame:
    """Refresh the daily summary incrementally, overwriting only the date partitions affected by new changes."""
    changes = Extracts(spark, data_dir).changes()
    lake = Lake.fresh(spark)
    contributions = lake.table(CONTRIBUTIONS)
    summary = lake.table(DAILY_SUMMARY.spec)
    snapshots = []
    for batch in split_by_arrival_time(changes, "ingested_at", [last_refresh]):
        merge_contributions(batch, contributions)
        DAILY_SUMMARY.refresh(summary, contributions)
        snapshots.append(summary.read())
    return mark_changed_dates(*snapshots)


def serving_publish(
    spark: SparkSession, data_dir: str, earlier_load: datetime = TIMELINE.earlier_load
) -> DataFrame:
    """Publish account profiles from an earlier load, then from all changes, and return the serving table."""
    changes = Extracts(spark, data_dir).changes()
    earlier_changes, _ = split_by_arrival_time(changes, "ingested_at", [earlier_load])
    target = Lake.fresh(spark).path(SERVED_PROFILES.name)
    for ingested_changes in (earlier_changes, changes):
        publish_profiles(
            ACCOUNT_PROFILES.build(resolve_live_transactions(ingested_changes)), target
        )
    return read_published(spark, SERVED_PROFILES, target)
