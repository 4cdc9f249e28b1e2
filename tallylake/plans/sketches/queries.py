"""Sketch-based reports over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.models.staging import stage_transactions
from tallylake.plans.sketches.estimates import (
    estimate_amount_quantiles,
    estimate_daily_distinct_counts,
    estimate_heavy_hitters,
    estimate_ingest_lag,
)
from tallylake.sources.extracts import Extracts


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct accounts, merchants and IP addresses, plus rolling 7-day distinct accounts."""
    return estimate_daily_distinct_counts(Extracts(spark, data_dir).transactions())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per type and category, to evaluate the large-transaction threshold."""
    return estimate_amount_quantiles(
        stage_transactions(Extracts(spark, data_dir).transactions())
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag from source commit to bronze ingestion."""
    return estimate_ingest_lag(Extracts(spark, data_dir).changes())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent accounts, merchants and IP addresses in the CDC log."""
    return estimate_heavy_hitters(
        Extracts(spark, data_dir).changes(), ["account_id", "merchant", "ip_address"]
    )
