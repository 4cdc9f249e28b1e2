from decimal import Decimal

import pytest

from tallylake.plans.gold.tables import GOLD_TABLES
from tallylake.plans.models.build import (
    TEST_REPORT,
    build_models,
    compute_control_totals,
    run_batch_pipeline,
)
from tallylake.plans.models.staging import (
    find_rejected_transactions,
    stage_transactions,
)
from tests.support.compare import to_sorted_tuples
from tests.support.rows import account, change, frame, transaction


@pytest.fixture
def accounts(spark):
    return frame(spark, "bank_accounts", [account(1), account(2)])


def test_every_row_is_either_staged_or_rejected(spark):
    amounts = [None, "0.00", "0.01", "999999.99", "1000000.00"]
    rows = [transaction(key, amount=amount) for key, amount in enumerate(amounts)]
    null_key_rows = [
        transaction(5, account_id=None),
        transaction(None, account_id=None),
    ]
    source = frame(spark, "bank_transactions", rows + null_key_rows)

    assert to_sorted_tuples(stage_transactions(source), "transaction_id") == [
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(
        find_rejected_transactions(source), "transaction_id", "reason"
    ) == [
        (0, "null_amount"),
        (1, "amount_not_positive"),
        (4, "amount_too_large"),
        (5, "null_account_id"),
        (None, "null_transaction_id"),
    ]


def test_staging_tag_builds_only_views_and_continues_on_failed_data_tests(
    lake, accounts
):
    source = frame(
        lake.spark,
        "bank_transactions",
        [transaction(1, status="FLAGGED", merchant=None)],
    )
    assert list(build_models(source, accounts, lake, ["staging"])) == [
        "stg_transactions",
        "stg_accounts",
    ]

    staged = lake.spark.sql(
        "SELECT status, merchant, day_of_week FROM stg_transactions"
    )
    assert to_sorted_tuples(staged) == [("flagged", "Unknown", 3)]
    failed_tests = lake.table(TEST_REPORT).read().filter("NOT passed")
    assert to_sorted_tuples(failed_tests, "column_name", "rule") == [
        ("status", "accepted_values")
    ]


def test_build_models_rejects_unknown_tag(lake, accounts):
    with pytest.raises(ValueError, match="staging, mart"):
        build_models(
            frame(lake.spark, "bank_transactions", []), accounts, lake, ["marts"]
        )


def test_batch_pipeline_is_idempotent(lake, accounts):
    changes = [
        change(1, "c", 1),
        change(2, "c", 1, account_id=9),
        change(3, "c", 1),
        change(3, "d", 2),
    ]
    for _ in range(2):
        models = run_batch_pipeline(
            frame(lake.spark, "txn_changes", changes), accounts, lake
        )
        assert to_sorted_tuples(
            compute_control_totals(models), "model", "row_count", "control_total"
        ) == [
            ("mart_account_risk_profile", 1, Decimal(10)),
            ("mart_fraud_metrics", 2, Decimal(20)),
            ("mart_transaction_summary", 2, Decimal(20)),
            ("stg_accounts", 2, Decimal(200)),
            ("stg_transactions", 2, Decimal(20)),
        ]
    assert [
        lake.table(definition.spec).read().count() for definition in GOLD_TABLES
    ] == [1, 1, 2]
    assert (
        lake.table(TEST_REPORT)
        .read()
        .filter("table_name LIKE 'mart%' AND passed")
        .count()
        == 9
    )
