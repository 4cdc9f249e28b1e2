"""Daily metrics per payment method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import sum_amounts, coalesce_to_zero, percent
from tallylake.functions.times import MICROS_PER_SECOND, epoch_micros
from tallylake.operators.frames import alias_columns
from tallylake.operators.joins import join_null_safe
from tallylake.operators.medians import exact_median
from tallylake.schemas import MONEY_TOTAL


def daily_summary(payments: DataFrame) -> DataFrame:
    """Compute volume, fees, failure rate and exact median settlement time by date and payment method."""
    group_keys = ["payment_date", "payment_method"]
    valid_payments = payments.filter("amount > 0").withColumns(
        {
            "payment_date": F.col("created_at").cast("date"),
            "status": F.lower("status"),
            "settle_micros": epoch_micros(F.col("completed_at"))
            - epoch_micros(F.col("created_at")),
        }
    )
    is_completed = F.col("status") == "completed"
    failed_count = F.count_if(F.col("status") == "failed")
    metrics = valid_payments.groupBy(*group_keys).agg(
        *alias_columns(
            payment_count=F.count("*"),
            total_amount=sum_amounts("amount"),
            completed_count=F.count_if(is_completed),
            failed_count=failed_count,
            failure_rate_pct=percent(failed_count, F.count("*")),
            completed_fees=coalesce_to_zero(
                F.sum(F.when(is_completed, F.col("fee"))), MONEY_TOTAL
            ),
        )
    )
    settled = valid_payments.filter(
        is_completed & (F.col("completed_at") >= F.col("created_at"))
    )
    medians = exact_median(settled, group_keys, "settle_micros").select(
        *group_keys,
        (F.col("median") / MICROS_PER_SECOND).alias("median_settle_seconds")
    )
    return join_null_safe(metrics, medians, group_keys, "left")
