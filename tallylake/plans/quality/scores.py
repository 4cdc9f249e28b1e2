"""Drift detection for upstream risk scores. All tier and alert thresholds assume a stable distribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.frames import alias_columns
from tallylake.plans.models.staging import filter_timestamped_transactions

SCORE_BANDS = 10
BASELINE_DAYS = 7
# Conventional thresholds for the population stability index (PSI).
WARN_FROM, ERROR_FROM = 0.1, 0.25


def compute_score_drift(
    transactions: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the daily population stability index (PSI) of risk scores against a trailing baseline.

    Null and out-of-range scores share a separate band, so a scoring outage also shows as drift. PSI is
    null for days with no baseline rows. The first aggregation reduces the data to one row per day and band.
    """
    score = F.col("risk_score")
    is_current_day = F.col("day") == F.col("txn_date")
    band = F.when(
        score.between(0, 1),
        F.least(F.floor(score * SCORE_BANDS), F.lit(SCORE_BANDS - 1)),
    )
    band_counts = (
        filter_timestamped_transactions(transactions)
        .groupBy(*alias_columns(day=F.col("created_at").cast("date"), band=band))
        .count()
        .withColumn(
            "txn_date", F.explode(F.sequence("day", F.date_add("day", baseline_days)))
        )
        .groupBy("txn_date", "band")
        .agg(
            *alias_columns(
                txn_count=_count_where(is_current_day),
                baseline_count=_count_where(~is_current_day),
            )
        )
    )
    actual = _smoothed_daily_share("txn_count")
    expected = _smoothed_daily_share("baseline_count")
    psi = F.when(F.sum("baseline_count") > 0, F.sum("divergence"))
    drift_status = (
        F.when(psi >= ERROR_FROM, "error")
        .when(psi >= WARN_FROM, "warn")
        .when(psi >= 0, "pass")
    )
    return (
        band_counts.withColumn(
            "divergence", (actual - expected) * F.ln(actual / expected)
        )
        .groupBy("txn_date")
        .agg(
            *alias_columns(
                txn_count=F.sum("txn_count"),
                baseline_count=F.sum("baseline_count"),
                stability_index=psi,
                drift=drift_status,
            )
        )
        .filter("txn_count > 0")
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _smoothed_daily_share(count_column: str) -> Column:
    """Return a band's share of the daily total. Additive smoothing of 0.5 keeps PSI finite for empty bands."""
    smoothed_count = F.col(count_column) + 0.5
    return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("txn_date"))
