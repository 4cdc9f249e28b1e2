"""Data quality alarms that detect stalled transaction ingestion and missing risk scores."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_divide
from tallylake.functions.times import (
    MINUTE,
    decimal_seconds_between,
    timestamp_literal,
    to_whole_seconds,
)
from tallylake.operators.frames import alias_columns


@dataclass(frozen=True)
class AlarmThresholds:
    """Thresholds for the time without transactions and the risk score null rate in a lookback window."""

    silence: timedelta = MINUTE
    null_rate_period: timedelta = 5 * MINUTE
    null_rate_pct: int = 10

    def alarms(self) -> dict[str, Column]:
        """Return the alarm conditions by name, to be evaluated on the counts of one poll."""
        return {
            "no_data": F.col("recent_count") == 0,
            "null_rate": F.col("null_count") * 100
            > F.col("window_count") * self.null_rate_pct,
        }


ALARM_THRESHOLDS = AlarmThresholds()
POLL_INTERVAL = timedelta(seconds=30)


def evaluate_alarms(
    transactions: DataFrame, as_of: datetime, limits: AlarmThresholds = ALARM_THRESHOLDS
) -> DataFrame:
    """Return a single row with both alarm flags and their underlying metrics."""
    created_at = F.col("created_at")
    is_recent = created_at > timestamp_literal(as_of - limits.silence)
    in_window = created_at > timestamp_literal(as_of - limits.null_rate_period)
    counts = transactions.filter(is_recent | in_window).agg(
        *alias_columns(
            recent_count=F.count_if(is_recent),
            window_count=F.count_if(in_window),
            null_count=F.count_if(in_window & F.col("risk_score").isNull()),
        )
    )
    null_rate = F.zeroifnull(
        safe_divide(F.col("null_count") * 100, F.col("window_count"))
    )
    alarm_flags = [
        condition.alias(f"{name}_alarm") for name, condition in limits.alarms().items()
    ]
    return counts.select(
        "recent_count", "window_count", null_rate.alias("null_rate_pct"), *alarm_flags
    )


def find_past_incidents(
    transactions: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    interval: timedelta = POLL_INTERVAL,
    limits: AlarmThresholds = ALARM_THRESHOLDS,
) -> DataFrame:
    """Return one row per run of consecutive polls that would have triggered each alarm.

    Transactions are first aggregated by the polls whose lookback windows include them. After that, the
    cost depends only on the number of polls, not on the size of the table.
    """
    poll_count = max((last_poll - first_poll) // interval + 1, 0)
    counts = _counts_per_poll(transactions, first_poll, last_poll, interval, limits)
    polls = (
        transactions.sparkSession.range(poll_count)
        .toDF("poll")
        .join(counts, "poll", "left")
        .fillna(0)
    )
    alarms = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in limits.alarms().items()]
        )
    )
    incident_id = F.col("poll") - F.row_number().over(
        Window.partitionBy("alarm").orderBy("poll")
    )

    def to_poll_timestamp(poll_index: Column) -> Column:
        return F.timestamp_add(
            "SECOND",
            poll_index * to_whole_seconds(interval),
            timestamp_literal(first_poll),
        )

    return (
        polls.select("poll", F.explode(alarms).alias("alarm"))
        .withColumn("incident", incident_id)
        .groupBy("alarm", "incident")
        .agg(
            *alias_columns(
                first_poll=to_poll_timestamp(F.min("poll")),
                last_poll=to_poll_timestamp(F.max("poll")),
                poll_count=F.count("*"),
            )
        )
        .drop("incident")
    )


def _counts_per_poll(
    transactions: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    interval: timedelta,
    limits: AlarmThresholds,
) -> DataFrame:
    created_at = F.col("created_at")
    poll_index = F.col("poll")
    max_lookback = max(limits.silence, limits.null_rate_period)
    in_range_df = transactions.filter(
        (created_at > timestamp_literal(first_poll - max_lookback))
        & (created_at <= timestamp_literal(last_poll))
    )

    def get_next_poll_index(offset_seconds: int) -> Column:
        return F.ceil((F.col("second") + offset_seconds) / to_whole_seconds(interval))

    cohorts = (
        in_range_df.withColumn(
            "second",
            F.ceil(
                decimal_seconds_between(timestamp_literal(first_poll), created_at)
            ).cast("bigint"),
        )
        .groupBy(
            *alias_columns(
                appears=get_next_poll_index(0),
                stops_being_recent=get_next_poll_index(
                    to_whole_seconds(limits.silence)
                ),
                leaves_period=get_next_poll_index(
                    to_whole_seconds(limits.null_rate_period)
                ),
            )
        )
        .agg(
            *alias_columns(
                rows=F.count("*"), unscored=F.count_if(F.col("risk_score").isNull())
            )
        )
    )
    in_window = poll_index < F.col("leaves_period")
    poll_indices = F.sequence(
        "appears", F.greatest("stops_being_recent", "leaves_period")
    )
    return (
        cohorts.withColumn("poll", F.explode(poll_indices))
        .groupBy("poll")
        .agg(
            *alias_columns(
                recent_count=F.sum(
                    F.when(poll_index < F.col("stops_being_recent"), F.col("rows"))
                ),
                window_count=F.sum(F.when(in_window, F.col("rows"))),
                null_count=F.sum(F.when(in_window, F.col("unscored"))),
            )
        )
    )
