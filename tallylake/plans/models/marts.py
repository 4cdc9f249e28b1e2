"""The three marts, built from the staged transactions and accounts.

Transactions are pre-aggregated by account before the join to the accounts table, so high-volume
accounts contribute only a few rows and do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import percent, safe_divide, rounded_mean, widen_score
from tallylake.functions.risk import (
    account_tier,
    is_after_hours,
    is_fraud_suspect,
    is_large,
    risk_tier,
)
from tallylake.operators.frames import alias_columns
from tallylake.schemas import MONEY, MONEY_TOTAL, SCORE
from tallylake.settings import THRESHOLDS, Thresholds


def fraud_metrics(staged: DataFrame, limits: Thresholds = THRESHOLDS) -> DataFrame:
    """Add the risk tier and the large, after-hours and suspected-fraud flags to staged transactions."""
    risk_columns = {
        "risk_tier": risk_tier(F.col("risk_score"), limits),
        "is_large_transaction": is_large(F.col("amount"), limits),
        "is_after_hours": is_after_hours(F.col("txn_hour"), limits),
        "is_fraud_suspect": is_fraud_suspect(limits),
    }
    return staged.drop("day_of_week").withColumns(risk_columns)


def transaction_summary(
    staged: DataFrame, accounts: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Aggregate daily volume, status and risk metrics by transaction type, category and account type.

    Transactions with no matching account are grouped under a null account type.
    """
    group_keys = ("txn_date", "txn_type", "category")
    additive_aggs = _additive_aggregates(limits)
    aggregated = (
        staged.groupBy("account_id", *group_keys)
        .agg(*alias_columns(**additive_aggs, max_amount=F.max("amount")))
        .join(accounts.select("account_id", "account_type"), "account_id", "left")
        .groupBy(*group_keys, "account_type")
        .agg(
            *alias_columns(
                **{name: F.sum(name) for name in additive_aggs},
                max_transaction_amount=F.max("max_amount"),
            )
        )
    )
    return _with_rates(aggregated).select(
        *group_keys,
        "account_type",
        "total_transactions",
        "total_volume",
        "avg_transaction_amount",
        "max_transaction_amount",
        "completed_count",
        "failed_count",
        "flagged_count",
        "international_count",
        "failure_rate_pct",
        "fraud_rate_pct",
        "avg_risk_score",
        "critical_risk_count",
        "high_risk_count",
    )


def account_risk_profile(
    staged: DataFrame, accounts: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return activity, risk metrics, risk tier and holder details for each known account with transactions."""
    min_max_aggs = {
        "max_risk_score": F.max("risk_score"),
        "first_transaction_at": F.min("txn_timestamp"),
        "last_transaction_at": F.max("txn_timestamp"),
    }
    account_stats = staged.groupBy("account_id").agg(
        *alias_columns(**_additive_aggregates(limits), **min_max_aggs)
    )
    return _with_rates(account_stats.join(accounts, "account_id")).select(
        "account_id",
        "total_transactions",
        "avg_risk_score",
        "max_risk_score",
        "total_volume",
        "avg_txn_amount",
        "flagged_count",
        "failed_count",
        "international_count",
        "critical_risk_count",
        "high_risk_count",
        "after_hours_count",
        "last_transaction_at",
        "first_transaction_at",
        account_tier(F.col("avg_risk_score"), limits).alias("account_risk_tier"),
        F.col("fraud_rate_pct").alias("fraud_velocity_pct"),
        "international_pct",
        "full_name",
        "email",
        "account_type",
        *alias_columns(
            account_status=F.col("status"), current_balance=F.col("balance")
        ),
    )


def _additive_aggregates(limits: Thresholds) -> dict[str, Column]:
    """Return aggregates that can be summed across groups. The optimizer prunes any a mart does not select."""
    score = F.col("risk_score")
    status = F.col("status")
    is_critical = score >= limits.critical_score
    return {
        "total_transactions": F.count("*"),
        "total_volume": F.sum("amount"),
        **{
            f"{name}_count": F.count_if(status == name)
            for name in ("completed", "failed", "flagged")
        },
        "international_count": F.count_if("is_international"),
        "after_hours_count": F.count_if(is_after_hours(F.col("txn_hour"), limits)),
        "scored_count": F.count(score),
        "score_sum": F.sum(widen_score(score)),
        "critical_risk_count": F.count_if(is_critical),
        "high_risk_count": F.count_if((score >= limits.high_score) & ~is_critical),
    }


def _with_rates(aggregated: DataFrame) -> DataFrame:
    txn_count = F.col("total_transactions")
    volume = F.col("total_volume").cast(MONEY_TOTAL)
    rates = {
        "total_volume": volume,
        "avg_transaction_amount": safe_divide(volume, txn_count),
        "avg_txn_amount": rounded_mean(volume, txn_count, MONEY),
        "avg_risk_score": rounded_mean(
            F.col("score_sum"), F.col("scored_count"), SCORE
        ),
        "failure_rate_pct": percent(F.col("failed_count"), txn_count),
        "fraud_rate_pct": percent(F.col("flagged_count"), txn_count),
        "international_pct": percent(F.col("international_count"), txn_count),
    }
    return aggregated.withColumns(rates)
