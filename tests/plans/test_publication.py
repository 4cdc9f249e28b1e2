import pyarrow.parquet as pq
import pytest

from tallylake.plans.boards import fraud, health
from tallylake.plans.boards.panels import PANEL_QUERIES
from tallylake.plans.boards.publication import (
    compute_published_totals,
    refresh_dashboards,
)
from tallylake.plans.boards.ranges import TimeRange
from tallylake.plans.silver.tables import (
    CURRENT,
    to_source_rows,
    resolve_current_state,
    merge_current,
)
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.probes import get_physical_plan
from tests.support.rows import NOON, account, change, frame


def test_sql_panels_match_dataframe_panels_and_survive_failed_refresh(
    spark, lake, small_dir
):
    reader = Extracts(spark, small_dir)
    silver = lake.table(CURRENT)
    output_path = lake.path("published")
    start = TIMELINE.earlier_load
    end = TIMELINE.extracted_at
    accounts = reader.accounts()
    merge_current(reader.changes(), silver)
    refresh_dashboards(lake, accounts, output_path, start, end)
    totals = to_sorted_tuples(compute_published_totals(spark, output_path))
    failing_queries = {"broken": "SELECT int(raise_error('made to fail')) AS never"}
    with pytest.raises(Exception, match="made to fail"):
        refresh_dashboards(
            lake, accounts.limit(1), output_path, start, end, failing_queries
        )
    assert to_sorted_tuples(compute_published_totals(spark, output_path)) == totals

    transactions = to_source_rows(silver.read())
    transactions_in_range = TimeRange(start, end).select(transactions)
    expected = {
        "fraud_totals": fraud.totals(transactions_in_range),
        "fraud_minute_series": fraud.minute_series(transactions_in_range),
        "fraud_high_risk_list": fraud.high_risk_list(transactions_in_range, accounts),
        "health_totals": health.totals(transactions, accounts, end),
        "health_minute_series": health.minute_series(transactions_in_range),
        "health_breakdowns": health.breakdowns(transactions_in_range),
        "health_top_accounts": health.top_accounts(transactions_in_range, accounts),
    }
    for name in PANEL_QUERIES:
        assert_same_rows(
            pq.read_table(f"{output_path}/panels/{name}"), expected[name].toArrow()
        )


@pytest.mark.parametrize("panel", PANEL_QUERIES)
def test_panel_queries_avoid_auto_broadcast_joins(spark, panel):
    transactions = to_source_rows(
        resolve_current_state(frame(spark, "txn_changes", [change(1, "c", 1)])).drop(
            "created_at"
        )
    )
    tables = {
        "transactions": transactions,
        "accounts": frame(spark, "bank_accounts", [account(1)]),
    }
    parameters = {
        "start": NOON,
        "end": NOON,
        "high_score": 0,
        "orange_from": 1,
        "red_from": 2,
    }
    assert "Broadcast" not in get_physical_plan(
        spark.sql(PANEL_QUERIES[panel], parameters, **tables)
    )
