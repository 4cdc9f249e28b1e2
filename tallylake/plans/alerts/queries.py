"""Alerting reports that run on a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.alerts.alarms import (
    POLL_INTERVAL,
    evaluate_alarms,
    find_past_incidents,
)
from tallylake.plans.alerts.backtests import rule_backtest, threshold_sweep
from tallylake.plans.alerts.polling import Cursor, poll
from tallylake.plans.models.staging import stage_transactions
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts


def alert_poll_page(
    spark: SparkSession,
    data_dir: str,
    after: datetime = TIMELINE.alert_cursor,
    delivered: int | None = None,
) -> DataFrame:
    """Return the 50 oldest alerts after a cursor and log the next cursor."""
    reader = Extracts(spark, data_dir)
    return poll(
        reader.transactions(), reader.accounts(), Cursor(after, delivered)
    ).alerts


def quality_alarms(
    spark: SparkSession, data_dir: str, as_of: datetime = TIMELINE.as_of
) -> DataFrame:
    """Check transaction freshness and the null rate of recent risk scores."""
    return evaluate_alarms(Extracts(spark, data_dir).transactions(), as_of)


def alarm_history(
    spark: SparkSession,
    data_dir: str,
    first_poll: datetime = TIMELINE.history_start + POLL_INTERVAL,
    last_poll: datetime = TIMELINE.as_of,
) -> DataFrame:
    """List every no-data and null-rate incident that polling would have detected over the full history."""
    return find_past_incidents(
        Extracts(spark, data_dir).transactions(), first_poll, last_poll
    )


def suspect_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each fraud-suspect rule against raised fraud flags."""
    reader = Extracts(spark, data_dir)
    return rule_backtest(stage_transactions(reader.transactions()), reader.flags())


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall for each candidate risk score threshold."""
    reader = Extracts(spark, data_dir)
    return threshold_sweep(reader.transactions(), reader.accounts(), reader.flags())
