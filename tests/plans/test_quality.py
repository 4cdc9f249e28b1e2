import pytest

from tallylake.plans.quality import layers, scores, sources
from tallylake.plans.silver.tables import CURRENT
from tallylake.storage.epochs import TableNotFoundError
from tests.support.compare import to_sorted_tuples
from tests.support.rows import NOON, change, frame, later, transaction


def test_freshness_status_escalates_when_thresholds_are_exceeded(spark):
    ages = {
        "ahead": -1,
        "at_warn": 120,
        "past_warn": 120.001,
        "at_error": 300,
        "past_error": 300.001,
    }
    times = {name: later(seconds=-age) for name, age in ages.items()} | {
        "timeless": None
    }
    tables = {
        name: frame(spark, {"at": "timestamp_ntz"}, [(time,)])
        for name, time in times.items()
    }
    report = sources.freshness(tables, dict.fromkeys(tables, "at"), NOON)
    statuses = dict(to_sorted_tuples(report, "table_name", "freshness"))
    assert [statuses[name] for name in tables] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]


def test_score_drift_detects_shifted_or_null_scores(spark):
    baseline = ["0.100"] * 40 + ["0.800"] * 10
    scores_by_day = [baseline, baseline, ["0.100"] * 10 + ["0.800"] * 40, [None] * 50]
    rows = [
        transaction(1, created_at=later(days=day), risk_score=score)
        for day, day_scores in enumerate(scores_by_day)
        for score in day_scores
    ]
    drift = to_sorted_tuples(
        scores.compute_score_drift(frame(spark, "bank_transactions", rows)),
        "txn_date",
        "drift",
    )
    assert [status for _, status in drift] == [None, "pass", "error", "error"]


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    rows = [
        *[transaction(key) for key in (1, 1, 2, 3, None, None)],
        transaction(2, amount="1", status=None),
    ]
    duplicates = sources.find_duplicate_keys(
        frame(spark, "bank_transactions", rows), "transaction_id"
    )
    assert to_sorted_tuples(duplicates) == [(1, 2, 1, ""), (2, 2, 2, "amount,status")]


def test_bronze_health_reports_missing_cdc_columns_without_raising(spark):
    bronze = frame(spark, "txn_changes", [change(1, "c", 1)]).drop("__op")
    assert to_sorted_tuples(layers.check_bronze_health(bronze)) == [
        (1, False, 0, 0, 0, 0, NOON)
    ]


def test_silver_health_counts_violations(spark):
    deleted = {"transaction_id": 1, "__op": "d"}
    rows = [deleted, {"transaction_id": 1, "risk_score": "0", "txn_timestamp": NOON}]
    assert to_sorted_tuples(
        layers.check_silver_health(frame(spark, CURRENT.columns, rows))
    ) == [(2, 1, 1, 1, 1, NOON)]


def test_check_prints_schema_and_five_rows(spark, small_dir, capsys):
    layers.check_bronze(spark, f"{small_dir}/txn_changes.parquet")
    output = capsys.readouterr().out
    assert "__source_ts_ms: long" in output
    assert "only showing top 5 rows" in output


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match=f"cannot read a table at {tmp_path}"):
        layers.check_silver(spark, {"current": str(tmp_path)})
