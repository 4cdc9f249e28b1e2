"""Build the analytical models from source tables or as the final step of the batch pipeline."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import coalesce_to_zero
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.parallel import run_concurrently
from tallylake.operators.rules import run_rules
from tallylake.plans.gold.tables import GoldLayer
from tallylake.plans.models import marts
from tallylake.plans.models.staging import stage_accounts, stage_transactions
from tallylake.plans.quality.rule_books import MART_RULES, SOURCE_RULES
from tallylake.plans.silver.tables import CURRENT, to_source_rows, merge_current
from tallylake.schemas import MONEY_TOTAL
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec

STAGING, MART = "staging", "mart"
TAGS = (STAGING, MART)

TEST_REPORT = TableSpec("reports/model_tests")

# Each model's materialization and the column summed to reconcile it with its source.
_CONTROL_TOTAL_SPECS = {
    "stg_transactions": ("view", "amount"),
    "stg_accounts": ("view", "balance"),
    "mart_fraud_metrics": ("table", "amount"),
    "mart_transaction_summary": ("table", "total_volume"),
    "mart_account_risk_profile": ("table", "total_volume"),
}


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register a staging model as a session-scoped temporary view."""
    df.createOrReplaceTempView(name)
    return df


def build_marts(
    staged_txns: DataFrame,
    staged_accounts: DataFrame,
    lake: Lake,
    limits: Thresholds = THRESHOLDS,
    names: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Publish the named marts (all by default) as plain Parquet and read them back."""
    builders = {
        "mart_fraud_metrics": partial(marts.fraud_metrics, staged_txns),
        "mart_transaction_summary": partial(
            marts.transaction_summary, staged_txns, staged_accounts
        ),
        "mart_account_risk_profile": partial(
            marts.account_risk_profile, staged_txns, staged_accounts
        ),
    }
    names = list(names or builders)
    write_tasks = [
        partial(lake.publish, f"marts/{name}", builders[name](limits)) for name in names
    ]
    return dict(zip(names, run_concurrently(lake.spark, write_tasks), strict=True))


def build_models(
    transactions: DataFrame,
    accounts: DataFrame,
    lake: Lake,
    tags: Collection[str] = TAGS,
    limits: Thresholds = THRESHOLDS,
) -> dict[str, DataFrame]:
    """Build the models with the given tags, staging before marts, and return them by name.

    Data quality tests then run on the sources and any marts built, and the report is stored. Test
    failures are informational and do not fail the run.
    """
    if not tags or not set(tags) <= set(TAGS):
        raise ValueError(f"tags must be among {', '.join(TAGS)}")
    staged_txns = stage_transactions(transactions, limits)
    staged_accounts = stage_accounts(accounts)
    models, rules_by_table = {}, dict(SOURCE_RULES)
    if STAGING in tags:
        views = {"stg_transactions": staged_txns, "stg_accounts": staged_accounts}
        models |= {name: register_view(name, df) for name, df in views.items()}
    if MART in tags:
        models |= build_marts(staged_txns, staged_accounts, lake, limits)
        rules_by_table |= MART_RULES
    tables = {"bank_transactions": transactions, "bank_accounts": accounts, **models}
    lake.table(TEST_REPORT).replace(run_rules(tables, rules_by_table))
    return models


def compute_control_totals(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each model's row count and monetary control total for reconciliation across models."""

    def compute_model_totals(name: str) -> DataFrame:
        materialization, amount_column = _CONTROL_TOTAL_SPECS[name]
        return models[name].select(
            *alias_columns(
                model=F.lit(name),
                materialized=F.lit(materialization),
                row_count=F.count("*"),
                control_total=coalesce_to_zero(F.sum(amount_column), MONEY_TOTAL),
            )
        )

    return union_by_name(compute_model_totals(name) for name in models)


def run_batch_pipeline(
    bronze: DataFrame, accounts: DataFrame, lake: Lake, limits: Thresholds = THRESHOLDS
) -> dict[str, DataFrame]:
    """Merge bronze into silver, then build gold and the models from the stored silver table.

    Every step is idempotent, so an interrupted run can be resumed by rerunning it.
    """
    silver = lake.table(CURRENT)
    merge_current(bronze, silver, limits)
    GoldLayer(lake).rebuild(silver)
    return build_models(to_source_rows(silver.read()), accounts, lake, limits=limits)
