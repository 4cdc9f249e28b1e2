"""Hourly transaction volume forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.times import DAY, timestamp_literal
from tallylake.operators.frames import alias_columns
from tallylake.plans.models.staging import filter_timestamped_transactions
from tallylake.storage.scratch import truncate_lineage

_EVERY_HOUR = "explode(sequence(0, 23)) AS hour"


def forecast_hourly_volume(transactions: DataFrame, day: datetime) -> DataFrame:
    """Return predicted and actual counts per transaction type for each hour of `day`, based on earlier days.

    The prediction is the type's share of total volume times the baseline for that hour. The baseline
    is a trimmed mean that drops the highest and lowest sixth of days, so a one-day spike or outage
    does not distort it. The first aggregation reduces the data to one row per type, date and hour.
    """
    created_at = F.col("created_at")
    counts = truncate_lineage(
        filter_timestamped_transactions(transactions)
        .filter(
            F.col("txn_type").isNotNull() & (created_at < timestamp_literal(day + DAY))
        )
        .groupBy(
            "txn_type",
            *alias_columns(date=created_at.cast("date"), hour=F.hour(created_at)),
        )
        .count()
    )
    is_past = F.col("date") < timestamp_literal(day).cast("date")
    history = counts.filter(is_past)
    actual = counts.filter(~is_past).selectExpr(
        "txn_type", "hour", "count AS actual_count"
    )
    type_shares = (
        history.groupBy("txn_type")
        .agg(F.sum("count").alias("count"))
        .select(
            "txn_type",
            (F.col("count") / history.agg(F.sum("count")).scalar()).alias("share"),
        )
    )
    return (
        type_shares.selectExpr("*", _EVERY_HOUR)
        .join(_compute_hourly_baseline(history), "hour")
        .join(actual, ["txn_type", "hour"], "left")
        .select(
            "txn_type",
            *alias_columns(
                hour_start=F.timestamp_add(
                    "HOUR", F.col("hour"), timestamp_literal(day)
                ),
                actual_count=F.zeroifnull("actual_count"),
                predicted_count=F.col("share") * F.col("typical_total"),
            ),
        )
    )


def _compute_hourly_baseline(history: DataFrame) -> DataFrame:
    """Compute the trimmed mean of each hour's total across days with data. Missing hours are zero-filled."""
    zero_counts = history.selectExpr("date", _EVERY_HOUR, "0L AS count")
    totals = (
        history.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("date", "hour")
        .agg(F.sum("count").alias("total"))
    )
    hour_window = Window.partitionBy("hour")
    rank_columns = {
        "place": F.row_number().over(hour_window.orderBy("total")),
        "days": F.count("*").over(hour_window),
    }
    return (
        totals.withColumns(rank_columns)
        .filter("place > days DIV 6 AND place <= days - days DIV 6")
        .groupBy("hour")
        .agg(F.avg("total").alias("typical_total"))
    )
