"""Tests for the ML jobs, evaluated on holdout data or against brute-force results."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tallylake.plans.learning import classifier, queries, segments
from tallylake.plans.learning.anomalies import compute_anomaly_scores
from tallylake.plans.learning.forecast import forecast_hourly_volume
from tallylake.plans.models.staging import stage_transactions
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tests.support.compare import to_sorted_tuples
from tests.support.probes import records, read_valid_records
from tests.support.rows import account, frame, later, transaction


def area_under_roc(labelled_scores):
    labels, scores = map(np.array, zip(*labelled_scores, strict=True))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def read_flagged_ids(data_dir):
    return {flag["transaction_id"] for flag in records(data_dir, "fraud_flags")}


def read_holdout_labels(data_dir):
    first_seen = (
        pd.DataFrame(read_valid_records(data_dir))
        .groupby("transaction_id")["created_at"]
        .min()
    )
    flagged_ids = read_flagged_ids(data_dir)
    return sorted(
        (key, key in flagged_ids)
        for key, time in first_seen.items()
        if time >= TIMELINE.training_end
    )


def load_saved_model(lake, name):
    (path,) = Path(lake.path(f"models/{name}")).iterdir()
    return PipelineModel.load(str(path))


def test_classifier_meets_holdout_auc_threshold_and_reports_auc(lake, medium_dir):
    reader = Extracts(lake.spark, medium_dir)
    scores = classifier.train_and_score(
        reader.transactions(), reader.flags(), lake, TIMELINE.training_end
    )
    auc = area_under_roc(to_sorted_tuples(scores, "is_confirmed", "fraud_probability"))

    assert to_sorted_tuples(
        scores, "transaction_id", "is_confirmed"
    ) == read_holdout_labels(medium_dir)
    assert auc >= 0.70
    report = lake.table(classifier.QUALITY_REPORT).read().first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.005)

    leakage_fields = {"status": "flagged", "risk_score": "0.999"}
    rows = [
        transaction(1, txn_type="unseen"),
        transaction(2, txn_type="unseen", **leakage_fields),
    ]
    model = load_saved_model(lake, classifier.MODEL_NAME)
    predictions = classifier.score(model, frame(lake.spark, "bank_transactions", rows))
    assert len(set(to_sorted_tuples(predictions, "fraud_probability"))) == 1


def test_classifier_scores_edge_case_rows(spark, awkward_dir):
    scores = to_sorted_tuples(queries.fraud_flag_classifier(spark, awkward_dir))
    assert [(key, label) for key, label, _ in scores] == read_holdout_labels(
        awkward_dir
    )
    assert all(0 <= probability <= 1 for _, _, probability in scores)


def test_segments_are_compact_and_reproduced_by_saved_model(lake, data_dir):
    segmented = segments.segment_accounts(
        Extracts(lake.spark, data_dir).transactions(), lake
    )
    actual = segmented.toArrow().to_pandas().set_index("account_id").sort_index()

    input_columns = ["amount", "risk_score", "is_international"]
    transactions = pd.DataFrame(read_valid_records(data_dir)).set_index("account_id")[
        input_columns
    ]
    by_account = transactions.astype(float).fillna(0).groupby("account_id")
    means = by_account.mean()
    features = np.column_stack(
        [np.log(by_account.size()), np.log(means["amount"]), means[input_columns[1:]]]
    )
    assert actual[list(segments.FEATURES)].to_numpy() == pytest.approx(features)

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, assignments = np.unique(actual["segment"], return_inverse=True)
    centroids = np.array(
        [
            scaled_features[assignments == cluster].mean(axis=0)
            for cluster in range(len(labels))
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) <= set(range(5))
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        <= 0.6 * (scaled_features**2).sum()
    )

    reassigned = segments.assign_segments(
        load_saved_model(lake, segments.MODEL_NAME), segmented.drop("segment")
    )
    assert to_sorted_tuples(reassigned) == to_sorted_tuples(segmented)


def test_identical_accounts_share_one_segment(lake):
    df = frame(
        lake.spark,
        "bank_transactions",
        [transaction(key, account_id=key) for key in (1, 2)],
    )
    assert to_sorted_tuples(segments.segment_accounts(df, lake), "segment") == [
        (0,),
        (0,),
    ]


def test_forecast_outperforms_mean_baseline_on_holdout_day(spark, medium_dir):
    rows = [
        row
        for row in read_valid_records(medium_dir)
        if row["created_at"] and row["txn_type"] is not None
    ]
    train_rows = [row for row in rows if row["created_at"] < TIMELINE.forecast_day]
    train_hours = 24 * len({row["created_at"].date() for row in train_rows})
    baseline = {
        name: count / train_hours
        for name, count in Counter(row["txn_type"] for row in train_rows).items()
    }
    hourly_counts = Counter(
        (row["txn_type"], pd.Timestamp(row["created_at"]).floor("h")) for row in rows
    )
    forecast = to_sorted_tuples(queries.hourly_volume_forecast(spark, medium_dir))

    assert len(forecast) == 24 * len(baseline)
    assert all(
        actual == hourly_counts[name, hour] for name, hour, actual, _ in forecast
    )
    absolute_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast
    )
    assert absolute_error <= 0.8 * sum(
        abs(actual - baseline[name]) for name, _, actual, _ in forecast
    )


def test_forecast_ignores_single_spike_and_forecast_day_data(spark):
    daily_counts = [2, 2, 50, 2, 2, 2, 30]
    day_offsets = [day for day, count in enumerate(daily_counts) for _ in range(count)]
    rows = [transaction(1, created_at=later(days=day)) for day in day_offsets]
    forecast = forecast_hourly_volume(
        frame(spark, "bank_transactions", rows), later(days=5.5)
    )
    assert to_sorted_tuples(forecast, "actual_count", "predicted_count") == [
        *[(0, 0.0)] * 23,
        (30, 2.0),
    ]


def test_anomaly_scores_detect_flagged_transactions_missed_by_rules(spark, medium_dir):
    non_suspect = queries.transaction_anomaly_scores(spark, medium_dir).where(
        "NOT is_fraud_suspect"
    )
    flagged_ids = read_flagged_ids(medium_dir)
    scores = to_sorted_tuples(non_suspect, "transaction_id", "anomaly_score")
    assert area_under_roc((key in flagged_ids, score) for key, score in scores) >= 0.6


def test_anomaly_scores_are_finite_for_all_edge_case_rows(spark, awkward_dir):
    scores = to_sorted_tuples(
        queries.transaction_anomaly_scores(spark, awkward_dir),
        "transaction_id",
        "anomaly_score",
    )
    assert [key for key, _ in scores] == sorted(
        row["transaction_id"] for row in read_valid_records(awkward_dir)
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_anomaly_scores_use_per_account_baselines(spark):
    baseline_rows = [
        transaction(0),
        transaction(0, account_id=2, amount="900.00", is_international=True),
    ] * 100
    outliers = [transaction(1, amount="900.00"), transaction(2, is_international=True)]
    staged = stage_transactions(
        frame(spark, "bank_transactions", baseline_rows + outliers)
    )
    scores = compute_anomaly_scores(
        staged, frame(spark, "bank_accounts", [account(1), account(2)])
    )
    top_scores = scores.orderBy("anomaly_score", ascending=False).limit(2)
    assert to_sorted_tuples(top_scores, "transaction_id", "main_reason") == [
        (1, "amount_for_account"),
        (2, "abroad"),
    ]
