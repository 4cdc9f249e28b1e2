"""Machine learning jobs that run on a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.learning.anomalies import compute_anomaly_scores
from tallylake.plans.learning.calibration import calibrate_scores
from tallylake.plans.learning.classifier import train_and_score
from tallylake.plans.learning.forecast import forecast_hourly_volume
from tallylake.plans.learning.segments import segment_accounts
from tallylake.plans.models.staging import stage_transactions
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.storage.lake import Lake


def fraud_flag_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TIMELINE.training_end
) -> DataFrame:
    """Train on transactions before `training_end` and predict fraud flag probabilities for the rest."""
    reader = Extracts(spark, data_dir)
    return train_and_score(
        reader.transactions(), reader.flags(), Lake.fresh(spark), training_end
    )


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated fraud flag probability for each upstream risk score."""
    reader = Extracts(spark, data_dir)
    return calibrate_scores(reader.transactions(), reader.flags())


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by activity, amount, risk and international usage."""
    return segment_accounts(Extracts(spark, data_dir).transactions(), Lake.fresh(spark))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, day: datetime = TIMELINE.forecast_day
) -> DataFrame:
    """Return a day's predicted and actual transaction counts per type and hour, as a monitoring baseline."""
    return forecast_hourly_volume(Extracts(spark, data_dir).transactions(), day)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's unsupervised anomaly score against its account and peers, with the main reason."""
    reader = Extracts(spark, data_dir)
    return compute_anomaly_scores(
        stage_transactions(reader.transactions()), reader.accounts()
    )
