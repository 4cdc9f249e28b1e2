"""Approximate distinct counts, quantiles and heavy hitters, each using one scan and a fixed-size sketch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.risk import is_large
from tallylake.functions.times import HOUR, epoch_millis, floor_time
from tallylake.operators.frames import alias_columns
from tallylake.plans.models.staging import filter_timestamped_transactions
from tallylake.settings import THRESHOLDS, Thresholds

# 2^14 hashes per theta sketch: exact up to that cardinality, with a 0.8% standard error above it.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SKETCH_GROUPS = 1_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_daily_distinct_counts(
    transactions: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate daily distinct accounts, merchants and IP addresses, plus rolling distinct accounts.

    The rolling count merges the daily sketches instead of rescanning the data. A theta sketch
    depends only on the set of values, so duplicates and row order do not affect the estimates.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    daily_df = (
        filter_timestamped_transactions(transactions)
        .groupBy(F.col("created_at").cast("date").alias("day"))
        .agg(
            *alias_columns(
                txn_count=F.count("*"),
                active_accounts=F.theta_sketch_estimate(build_sketch("account_id")),
                merchants=F.theta_sketch_estimate(build_sketch("merchant")),
                addresses=F.theta_sketch_estimate(build_sketch("ip_address")),
                account_sketch=build_sketch("account_id"),
            )
        )
    )
    same_day_metrics = [
        F.max(F.when(F.col("day") == F.col("txn_date"), F.col(name))).alias(name)
        for name in ("txn_count", "active_accounts", "merchants", "addresses")
    ]
    rolling_accounts = F.theta_sketch_estimate(
        F.theta_union_agg("account_sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        daily_df.withColumn(
            "txn_date", F.expr(f"explode(sequence(day, day + {trailing_days - 1}))")
        )
        .groupBy("txn_date")
        .agg(
            *same_day_metrics,
            rolling_accounts.alias(f"active_accounts_{trailing_days}d"),
        )
        .filter("txn_count IS NOT NULL")
    )


def estimate_amount_quantiles(
    staged_df: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Estimate amount quantiles per type and category, with an exact count of large transactions."""
    aggregated_df = staged_df.groupBy("txn_type", "category").agg(
        *alias_columns(
            txn_count=F.count("*"),
            large_count=F.count_if(is_large(F.col("amount"), limits)),
            quantiles=_approx_quantiles(F.col("amount")),
        )
    )
    return _expand_quantiles(aggregated_df, "amount")


def estimate_ingest_lag(bronze_df: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of commit-to-ingestion lag per ingestion hour."""
    lag_ms = epoch_millis(F.col("ingested_at")) - F.col("__source_ts_ms")
    hourly_df = (
        bronze_df.filter("__source_ts_ms IS NOT NULL")
        .select(
            *alias_columns(
                ingest_hour=floor_time(F.col("ingested_at"), HOUR), lag=lag_ms
            )
        )
        .groupBy("ingest_hour")
        .agg(
            *alias_columns(
                change_count=F.count("*"),
                max_lag_ms=F.max("lag"),
                quantiles=_approx_quantiles(F.col("lag")),
            )
        )
    )
    return _expand_quantiles(hourly_df, "lag_ms")


def estimate_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return estimated counts of the values in at least `min_share` of each dimension's non-null rows.

    The frequent-items sketch is sized for an error below 10% of `min_share`, and the cutoff is 75% of it,
    so the error can neither exclude a heavy hitter nor include a value at half the minimum frequency.
    Per-task sketches are first merged into `SKETCH_GROUPS` groups so that no single task merges them all.
    """
    top_k = round(2 / min_share)
    max_tracked = round(40 / min_share)
    sketch_exprs = [
        F.expr(
            f"struct(count({name}) AS total, approx_top_k_accumulate(string({name}), {max_tracked})"
            f" FILTER (WHERE {name} IS NOT NULL) AS sketch) AS {name}"
        )
        for name in dimensions
    ]
    summary_exprs = [
        f"struct('{name}' AS dimension, sum({name}.total) AS total_count,"
        f" approx_top_k_estimate(approx_top_k_combine({name}.sketch, {max_tracked}), {top_k}) AS items)"
        for name in dimensions
    ]
    return (
        df.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(*sketch_exprs)
        .groupBy(F.lit("all"))
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .select(F.inline("summaries"))
        .selectExpr(
            "dimension", "inline(items) AS (item, estimated_count)", "total_count"
        )
        .filter(F.col("estimated_count") >= 0.75 * min_share * F.col("total_count"))
    )


def _approx_quantiles(column: Column) -> Column:
    return F.percentile_approx(column, list(QUANTILES.values()), QUANTILE_ACCURACY)


def _expand_quantiles(df: DataFrame, suffix: str) -> DataFrame:
    columns = {
        f"{label}_{suffix}": F.col("quantiles")[index]
        for index, label in enumerate(QUANTILES)
    }
    return df.withColumns(columns).drop("quantiles")
