"""Materialize the fraud and health dashboards as small tables to avoid querying transactions on each view."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallylake.operators.parallel import run_concurrently
from tallylake.plans.boards import fraud, health
from tallylake.plans.boards.ranges import TimeRange
from tallylake.storage.lake import Lake


def refresh_boards(
    transactions: DataFrame, accounts: DataFrame, lake: Lake, as_of: datetime
) -> None:
    """Publish one Parquet table per panel, covering its dashboard's recent period."""
    fraud_transactions = TimeRange.last(fraud.RECENT_PERIOD, as_of).select(transactions)
    health_transactions = TimeRange.last(health.RECENT_PERIOD, as_of).select(
        transactions
    )
    panels = {
        "fraud_totals": fraud.totals(fraud_transactions),
        "fraud_minute_series": fraud.minute_series(fraud_transactions),
        "fraud_high_risk_list": fraud.high_risk_list(fraud_transactions, accounts),
        "health_totals": health.totals(transactions, accounts, as_of),
        "health_minute_series": health.minute_series(health_transactions),
        "health_breakdowns": health.breakdowns(health_transactions),
        "health_top_accounts": health.top_accounts(health_transactions, accounts),
    }
    write_tasks = [
        partial(lake.publish, f"boards/{name}", df) for name, df in panels.items()
    ]
    run_concurrently(lake.spark, write_tasks)
