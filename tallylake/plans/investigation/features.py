"""Point-in-time features describing an account's recent activity as of each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    to_whole_seconds,
)
from tallylake.operators.frames import alias_columns
from tallylake.operators.sequences import add_window_aggregates, max_before, sum_before
from tallylake.plans.models.staging import (
    FIRST_VERSION,
    filter_timestamped_transactions,
)
from tallylake.schemas import MONEY_TOTAL

# A spike is an amount above SPIKE_FACTOR times the account's 7-day mean, given SPIKE_MIN_HISTORY or more transactions.
SPIKE_FACTOR, SPIKE_MIN_HISTORY = 5, 5


def compute_trailing_features(transactions: DataFrame) -> DataFrame:
    """Compute trailing 1-hour and 7-day aggregates, time since the previous transaction and a spike flag.

    A sliding window frame is re-aggregated for every row, which is quadratic for high-volume accounts.
    Instead, each transaction emits an entry event, plus offsetting expiry events an hour and a week
    later, so each aggregate is a simple running sum.
    """
    timestamped_txns = filter_timestamped_transactions(transactions).select(
        "transaction_id", *FIRST_VERSION.order
    )
    is_entry = F.col("transaction_id").isNotNull()
    running_totals = add_window_aggregates(
        _build_window_events(FIRST_VERSION.winners(timestamped_txns)),
        ["account_id"],
        ["micros"],
        sample_from=_build_window_events(timestamped_txns),
        count_1h=sum_before(F.col("hour_step")),
        count_7d=sum_before(F.col("week_step")),
        amount_7d=sum_before(F.col("amount")),
        previous_micros=max_before(F.when(is_entry, F.col("micros"))),
    )
    count_7d = F.col("count_7d")
    amount_7d = F.col("amount_7d").cast(MONEY_TOTAL)
    return running_totals.filter(is_entry).select(
        "transaction_id",
        "account_id",
        "created_at",
        "amount",
        "count_1h",
        "count_7d",
        *alias_columns(
            amount_7d=amount_7d,
            seconds_since_previous=(F.col("micros") - F.col("previous_micros"))
            / MICROS_PER_SECOND,
            is_spike=(count_7d >= SPIKE_MIN_HISTORY)
            & (F.col("amount") * count_7d > amount_7d * SPIKE_FACTOR),
        ),
    )


def _build_window_events(transactions: DataFrame) -> DataFrame:
    hour, week = (
        to_whole_seconds(duration) * MICROS_PER_SECOND for duration in (HOUR, 7 * DAY)
    )
    return transactions.withColumn(
        "start", epoch_micros(F.col("created_at"))
    ).selectExpr(
        "account_id",
        f"""stack(3,
            start,           1,  1,  amount, transaction_id, created_at,
            start + {hour}, -1,  0,    NULL, NULL,           NULL,
            start + {week},  0, -1, -amount, NULL,           NULL
        ) AS (micros, hour_step, week_step, amount, transaction_id, created_at)""",
    )
