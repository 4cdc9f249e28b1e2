"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallylake.catalog import discover_queries
from tallylake.operators import cdc
from tallylake.plans.bronze.landing import bronze_rows
from tallylake.plans.gold.tables import FRAUD_SUMMARY, resolve_live_transactions
from tallylake.plans.models import marts
from tallylake.plans.models.staging import stage_transactions
from tallylake.plans.silver.tables import CURRENT, merge_current
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.extracts import Extracts
from tallylake.storage.table import Table
from tests.support.probes import get_physical_plan

# These reports are read-only, so the result's physical plan covers the entire computation.
REPORTS = (
    "alarm_history",
    "alert_threshold_sweep",
    "approx_daily_reach",
    "daily_restatements",
    "foreign_key_orphans",
    "fraud_board_high_risk_list",
    "gold_rollup",
    "health_board_top_accounts",
    "health_board_totals",
    "reconcile_source_keys",
    "silver_recent_profile",
    "source_tests",
    "suspect_rule_backtest",
)


@pytest.fixture
def large(configured, small_dir):
    """Return an extract reader with automatic broadcast joins disabled to simulate large tables."""
    return Extracts(configured({"spark.sql.autoBroadcastJoinThreshold": -1}), small_dir)


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_broadcast_cartesian_or_python_operators(large, name):
    plan = get_physical_plan(discover_queries()[name](large.spark, large.folder))
    assert not [
        operator
        for operator in operators(plan)
        if re.search("Broadcast|Cartesian|Python", operator)
    ]


def test_message_json_is_parsed_once(large):
    plan = get_physical_plan(
        bronze_rows(cdc.classify(large.messages(), [TRANSACTIONS]), TRANSACTIONS)
    )
    assert plan.count("parseJson") == 1


def test_old_versions_and_unused_columns_are_pruned_before_shuffle(large):
    plan = get_physical_plan(
        FRAUD_SUMMARY.build(resolve_live_transactions(large.changes()))
    )
    operator_names = operators(plan)
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")
    assert operator_names.count("Exchange") == 2
    assert "merchant" not in plan


def test_merge_shuffles_each_side_once_and_prunes_target_columns(
    large, tmp_path, monkeypatch
):
    silver = Table(large.spark, str(tmp_path), CURRENT)
    plans = []
    merge_current(large.changes(), silver)
    monkeypatch.setattr(
        silver.epochs, "add", lambda df, *_: plans.append(get_physical_plan(df))
    )
    merge_current(large.changes(), silver)

    assert plans[0].count("hashpartitioning(transaction_id") == 2
    assert len(re.findall("ReadSchema: .*merchant", plans[0])) == 1


def test_staging_filter_is_pushed_down_to_scan(large):
    plan = get_physical_plan(stage_transactions(large.transactions()))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(amount,0.00\), LessThan\(amount,1000000.00\)",
        plan,
    )


def test_account_mart_shuffles_each_side_once(large):
    staged_df = stage_transactions(large.transactions())
    operator_names = operators(
        get_physical_plan(marts.account_risk_profile(staged_df, large.accounts()))
    )
    assert operator_names.index("HashAggregate") < operator_names.index("Exchange")
    assert operator_names.count("Exchange") == 2


@pytest.mark.parametrize(
    "name", ["fraud_board_high_risk_list", "bronze_recent_profile"]
)
def test_top_n_query_avoids_global_sort(large, name):
    plan = get_physical_plan(discover_queries()[name](large.spark, large.folder))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
