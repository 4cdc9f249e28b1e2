"""Behavioral segmentation of accounts with k-means clustering."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_divide, widen_score
from tallylake.operators.frames import alias_columns
from tallylake.plans.models.staging import filter_valid_transactions
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import TableSpec

MODEL_NAME = "account_segments"
SEGMENTS = TableSpec("scores/account_segments")
FEATURES = ("log_count", "log_avg_amount", "avg_risk_score", "international_share")


def compute_account_features(transactions: DataFrame) -> DataFrame:
    """Compute each account's log transaction count, log mean amount, mean risk score and international share."""
    txn_count = F.count("*")
    return (
        filter_valid_transactions(transactions)
        .groupBy("account_id")
        .agg(
            *alias_columns(
                log_count=F.ln(txn_count),
                log_avg_amount=F.ln(safe_divide(F.sum("amount"), txn_count)),
                avg_risk_score=safe_divide(
                    F.zeroifnull(F.sum(widen_score(F.col("risk_score")))), txn_count
                ),
                international_share=F.count_if("is_international") / txn_count,
            )
        )
    )


def fit_segments(features: DataFrame, num_segments: int = 5) -> PipelineModel:
    """Fit k-means on standardized features. The returned pipeline includes the scaler and the centroids."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1),
    ]
    return Pipeline(stages=stages).fit(features)


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Assign accounts, including those unseen in training, to the `segment` with the nearest centroid."""
    return model.transform(features).select(*features.columns, "segment")


def segment_accounts(
    transactions: DataFrame, lake: Lake, num_segments: int = 5
) -> DataFrame:
    """Fit the model on all accounts with transactions, save it and store the segment assignments.

    If all accounts have identical features, training is skipped and they are assigned to segment 0.
    """
    point = F.struct(*FEATURES)
    with Scratch(lake.spark) as scratch:
        features = scratch.save(
            compute_account_features(transactions), differ=F.min(point) < F.max(point)
        )
        if not features.measures["differ"]:
            return lake.store(SEGMENTS, features.rows.withColumn("segment", F.lit(0)))
        model = fit_segments(features.rows, num_segments)
        model.save(lake.new_model_path(MODEL_NAME))
        return lake.store(SEGMENTS, assign_segments(model, features.rows))
