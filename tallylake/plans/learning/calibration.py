"""Calibration of upstream risk scores to fraud flag probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import alias_columns
from tallylake.plans.alerts.backtests import with_confirmation
from tallylake.plans.models.staging import filter_valid_transactions
from tallylake.storage.scratch import Scratch


def calibrate_scores(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Count transactions per risk score in [0, 1] and fit `flag_probability` with isotonic regression.

    Scores have three decimal places, so the data aggregates to at most 1001 weighted points before fitting.
    """
    scored = filter_valid_transactions(transactions).filter(
        "risk_score BETWEEN 0 AND 1"
    )
    counts = (
        with_confirmation(scored.select("transaction_id", "risk_score"), flags)
        .groupBy("risk_score")
        .agg(
            *alias_columns(
                txn_count=F.count("*"), confirmed_count=F.count_if("is_confirmed")
            )
        )
    )
    saved_counts = Scratch(transactions.sparkSession).save(counts)
    if not saved_counts.row_count:
        return saved_counts.rows.withColumn(
            "flag_probability", F.lit(None).cast("double")
        )
    points = saved_counts.rows.selectExpr(
        "*", "double(risk_score) AS score", "confirmed_count / txn_count AS rate"
    )
    model = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="txn_count",
        predictionCol="flag_probability",
    ).fit(points)
    return model.transform(points).drop("score", "rate")
