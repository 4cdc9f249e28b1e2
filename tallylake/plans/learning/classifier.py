"""Classifier that predicts fraud flags from features available at transaction time.

Status and the upstream risk score are excluded to avoid target leakage: both already reflect the flagging.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.times import timestamp_literal
from tallylake.operators.frames import alias_columns
from tallylake.plans.alerts.backtests import with_confirmation
from tallylake.plans.models.staging import (
    FIRST_VERSION,
    filter_timestamped_transactions,
)
from tallylake.settings import THRESHOLDS
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import TableSpec

logger = logging.getLogger(__name__)

MODEL_NAME = "fraud_flag_classifier"
SCORES = TableSpec("scores/fraud_probability")
QUALITY_REPORT = TableSpec("reports/classifier_quality")

_INPUT_COLUMNS = ("txn_type", "merchant_category", "device_type", "is_international")

# Defined in SQL so preprocessing is saved with the model. All features are low-cardinality and non-null.
FEATURES = {
    "log_amount": "round(ln(amount) * 2) / 2",
    "is_daytime": f"hour(created_at) BETWEEN {THRESHOLDS.opening_hour} AND {THRESHOLDS.closing_hour - 1}",
    "is_abroad": "is_international IS TRUE",
    "kind": "coalesce(lower(trim(txn_type)), '')",
    "trade": "coalesce(lower(trim(merchant_category)), '')",
    "device": "coalesce(lower(trim(device_type)), '')",
}

# Number of probability bins used to compute ROC AUC.
PROBABILITY_BANDS = 10_000


def label_transactions(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Return deduplicated transactions with the model's input columns and the `is_confirmed` label."""
    dedup_policy = replace(FIRST_VERSION, order=(*FIRST_VERSION.order, *_INPUT_COLUMNS))
    timestamped_txns = filter_timestamped_transactions(transactions).select(
        "transaction_id", *dedup_policy.order
    )
    return with_confirmation(dedup_policy.winners(timestamped_txns), flags)


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression and return it as a pipeline that includes preprocessing.

    Transactions with identical features and label are first aggregated into one weighted row. This gives
    the same fit but scans the data once instead of once per iteration. One row with null features is added
    per label as a prior, so training succeeds even for a period with no flags or no rows.
    """
    spark = labelled.sparkSession
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in FEATURES.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    label = F.col("is_confirmed").cast("double").alias("label")
    weighted_rows = preprocessor.transform(labelled).groupBy(*FEATURES, label).count()
    prior = spark.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
            ),
            LogisticRegression(weightCol="count", regParam=0.01, maxIter=50, tol=1e-4),
        ]
    )
    with Scratch(spark) as scratch:
        model = pipeline.fit(
            scratch.save(
                weighted_rows.unionByName(prior, allowMissingColumns=True)
            ).rows
        )
    return PipelineModel([preprocessor, *model.stages])


def score(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """Add `fraud_probability` to each transaction. Unseen feature values do not contribute to the score."""
    probability = vector_to_array(F.col("probability"))[1].alias("fraud_probability")
    return model.transform(transactions).select(*transactions.columns, probability)


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: transaction count, confirmed count and ROC AUC."""
    positives = F.col("confirmed")
    negatives = F.col("others")
    bins = scored.groupBy(
        F.floor(F.col("fraud_probability") * PROBABILITY_BANDS).alias("band")
    ).agg(
        *alias_columns(
            confirmed=F.count_if("is_confirmed"),
            others=F.count_if(~F.col("is_confirmed")),
        )
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("band")) - negatives / 2
    return bins.withColumn("wins", positives * negatives_below).agg(
        *alias_columns(
            transactions=F.zeroifnull(F.sum(positives + negatives)),
            confirmed=F.zeroifnull(F.sum(positives)),
            area_under_roc=F.try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ),
        )
    )


def train_and_score(
    transactions: DataFrame, flags: DataFrame, lake: Lake, cutoff: datetime
) -> DataFrame:
    """Train on transactions before `cutoff`, save the model, and score the rest with the reloaded model.

    Evaluation metrics for the held-out transactions are stored and logged.
    """
    is_training = F.col("created_at") < timestamp_literal(cutoff)
    model_path = lake.new_model_path(MODEL_NAME)
    with Scratch(lake.spark) as scratch:
        labelled = scratch.save(label_transactions(transactions, flags)).rows
        train(labelled.filter(is_training)).save(model_path)
        held_out = score(PipelineModel.load(model_path), labelled.filter(~is_training))
        scores = lake.store(
            SCORES,
            held_out.select("transaction_id", "is_confirmed", "fraud_probability"),
        )
    report = lake.store(
        QUALITY_REPORT, quality(scores).withColumn("model_path", F.lit(model_path))
    )
    logger.info("held-out quality: %s", report.first().asDict())
    return scores
