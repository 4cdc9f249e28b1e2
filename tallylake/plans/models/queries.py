"""Entry points that build the staging and mart models from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.rules import run_rules
from tallylake.plans.models.build import (
    build_marts,
    build_models,
    compute_control_totals,
    register_view,
    run_batch_pipeline,
)
from tallylake.plans.models.staging import (
    REJECTS,
    find_rejected_transactions,
    stage_accounts,
    stage_transactions,
)
from tallylake.plans.quality.rule_books import MART_RULES
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of valid transactions, with defaults, lowercase labels and calendar fields."""
    return register_view(
        "stg_transactions", stage_transactions(Extracts(spark, data_dir).transactions())
    )


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of accounts, with amounts to two decimal places and a default credit limit."""
    return register_view(
        "stg_accounts", stage_accounts(Extracts(spark, data_dir).accounts())
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rows that fail staging validation and report each one's rejection reason."""
    rejected = find_rejected_transactions(Extracts(spark, data_dir).transactions())
    quarantined = Lake.fresh(spark).store(REJECTS, rejected)
    return quarantined.select(
        "reason",
        "transaction_id",
        "account_id",
        "txn_type",
        "amount",
        "status",
        "created_at",
    )


def mart_fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of staged transactions with risk tiers, risk flags and a rule-based fraud indicator."""
    return _build_mart(Extracts(spark, data_dir), "mart_fraud_metrics")


def mart_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of daily volume, status and risk metrics by transaction type, category and account type."""
    return _build_mart(Extracts(spark, data_dir), "mart_transaction_summary")


def mart_account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of activity, risk metrics, risk tier and holder details per account."""
    return _build_mart(Extracts(spark, data_dir), "mart_account_risk_profile")


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud and daily summary marts and return their data quality test results."""
    marts = build_marts(
        *_staged(Extracts(spark, data_dir)), Lake.fresh(spark), names=MART_RULES
    )
    return run_rules(marts, MART_RULES)


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both staging views and all three marts, run their tests and return control totals."""
    reader = Extracts(spark, data_dir)
    return compute_control_totals(
        build_models(reader.transactions(), reader.accounts(), Lake.fresh(spark))
    )


def lake_to_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from bronze through silver and gold to the marts, and return the account mart."""
    reader = Extracts(spark, data_dir)
    models = run_batch_pipeline(reader.changes(), reader.accounts(), Lake.fresh(spark))
    return models["mart_account_risk_profile"].select(
        "account_id",
        "total_transactions",
        "total_volume",
        "avg_risk_score",
        "flagged_count",
        "fraud_velocity_pct",
        "last_transaction_at",
        "account_risk_tier",
        "account_type",
        "account_status",
    )


def _build_mart(reader: Extracts, name: str) -> DataFrame:
    return build_marts(*_staged(reader), Lake.fresh(reader.spark), names=[name])[name]


def _staged(reader: Extracts) -> tuple[DataFrame, DataFrame]:
    return stage_transactions(reader.transactions()), stage_accounts(reader.accounts())
