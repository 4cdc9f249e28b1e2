"""Gold reports: time rollups, restatements and a combined view of the gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import coalesce_to_zero
from tallylake.functions.times import DAY, HOUR, floor_time
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.totals import GroupedSums
from tallylake.plans.gold.tables import (
    ACCOUNT_PROFILES,
    FRAUD_SUMMARY,
    SERVED_PROFILES,
    VOLUME_BY_MINUTE,
    with_fraud_rates,
)
from tallylake.schemas import MONEY_TOTAL
from tallylake.sources.relational import Location
from tallylake.storage.lake import Lake
from tallylake.storage.serving import publish


def roll_up_fraud_summary(fraud_summary: DataFrame) -> DataFrame:
    """Roll up the per-minute fraud summary to hourly, daily and grand totals, for each risk tier and for `all`."""
    minute = F.col("minute_window")
    measures = FRAUD_SUMMARY.totals.sums
    periods = fraud_summary.select(
        *alias_columns(day=floor_time(minute, DAY), hour=floor_time(minute, HOUR)),
        F.explode(F.array("risk_tier", F.lit("all"))).alias("tier"),
        *measures,
    )
    rollup = periods.groupingSets(
        [["tier", "hour"], ["tier", "day"], ["tier"]], "tier", "hour", "day"
    ).agg(*[F.sum(name).alias(name) for name in measures])
    return with_fraud_rates(rollup).selectExpr(
        "CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'total' END AS grain",
        "coalesce(hour, day) AS period_start",
        "tier AS risk_tier",
        "transaction_count",
        f"CAST(total_amount AS {MONEY_TOTAL}) AS total_amount",
        "avg_risk_score",
        "flagged_count",
        "fraud_rate_pct",
    )


def compute_restatements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare daily totals between the previous and current snapshots of live transactions."""
    daily_totals = [
        GroupedSums(
            ("txn_date",),
            {
                f"count_{suffix}": "1",
                f"amount_{suffix}": "amount",
                f"flagged_{suffix}": "flagged",
            },
        ).of(snapshot)
        for suffix, snapshot in (("then", previous), ("now", current))
    ]
    aggregations = [
        coalesce_to_zero(F.max(f"{measure}_{suffix}"), sql_type).alias(
            f"{measure}_{suffix}"
        )
        for measure, sql_type in (
            ("count", "bigint"),
            ("amount", MONEY_TOTAL),
            ("flagged", "bigint"),
        )
        for suffix in ("then", "now")
    ]
    amount_change = (F.col("amount_now") - F.col("amount_then")).cast(MONEY_TOTAL)
    return (
        union_by_name(daily_totals)
        .groupBy("txn_date")
        .agg(*aggregations)
        .withColumn("amount_change", amount_change)
    )


def mark_changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add `date_changed` to the refreshed daily summary, flagging dates with inserted, updated or deleted rows."""
    changed_rows = after.subtract(before).union(before.subtract(after))
    changed_dates = changed_rows.select(
        "txn_date", F.lit(True).alias("date_changed")
    ).distinct()
    return after.join(changed_dates, "txn_date", "left").fillna({"date_changed": False})


def union_gold_tables(lake: Lake) -> DataFrame:
    """Union the three stored gold tables into a common schema, filling missing columns with null."""
    renames = (
        (FRAUD_SUMMARY, {"risk_tier": "label", "transaction_count": "txn_count"}),
        (VOLUME_BY_MINUTE, {"txn_type": "label", "total_volume": "total_amount"}),
        (ACCOUNT_PROFILES, {"total_txns": "txn_count"}),
    )
    return union_by_name(
        lake.table(derivation.spec)
        .read()
        .withColumnsRenamed(column_mapping)
        .withColumn("gold_table", F.lit(derivation.spec.name.removeprefix("gold/")))
        for derivation, column_mapping in renames
    ).select(
        "gold_table",
        "minute_window",
        "label",
        "account_id",
        "txn_count",
        "total_amount",
        "avg_risk_score",
        "flagged_count",
        "fraud_rate_pct",
        "last_txn",
    )


def publish_profiles(profiles: DataFrame, target: Location) -> None:
    """Sync gold account profiles to the serving store, excluding the profile with a null `account_id`."""
    publish(profiles.filter("account_id IS NOT NULL"), SERVED_PROFILES, target)
