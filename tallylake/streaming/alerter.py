"""Streaming alerter that computes fraud alerts and both data quality alarms per cycle from broker messages.

Micro-batches only update state tables. Cycles run on a fixed schedule, whether or not messages arrive,
and each covers the messages that reached the broker up to its timestamp. All due cycles are evaluated
together, so catching up on a day takes no more Spark jobs than one cycle. A message read after its
cycle has been finalized counts towards the next one.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_divide
from tallylake.functions.risk import alert_text, alert_condition
from tallylake.functions.times import (
    decimal_seconds_between,
    timestamp_literal,
    to_whole_seconds,
)
from tallylake.operators import cdc
from tallylake.operators.frames import cached, alias_columns
from tallylake.operators.joins import KeySet, salted_join, join_aggregated
from tallylake.operators.parallel import run_concurrently
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.plans.alerts.alarms import (
    ALARM_THRESHOLDS,
    POLL_INTERVAL,
    AlarmThresholds,
)
from tallylake.plans.bronze.changes import POSITION_ORDER, is_delete
from tallylake.schemas import (
    ACCOUNTS,
    CHANGE_COLUMNS,
    CHANGE_ORDER,
    TIME,
    TRANSACTIONS,
    CapturedTable,
    pick_columns,
)
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import TableSpec
from tallylake.streaming.alerts import AccountSource
from tallylake.streaming.jobs import StreamJob, foreach_batch_job

_COLUMN_TYPES = {
    **TRANSACTIONS.columns,
    **CHANGE_COLUMNS,
    "msg_time": TIME,
    "cycle_at": TIME,
    "full_name": "string",
}
_MESSAGE_KEY = ("transaction_id", *POSITION_ORDER)
_DISPLAY_COLUMNS = ("account_id", "amount", "risk_score", "status")

RAISED_ALERTS = TableSpec(
    "alerter/alerts",
    {
        **pick_columns(
            _COLUMN_TYPES, *_MESSAGE_KEY, "cycle_at", "full_name", *_DISPLAY_COLUMNS
        ),
        "alert_text": "string",
    },
    keys=("transaction_id",),
)
RAISED_ALARMS = TableSpec(
    "alerter/alarms",
    {"cycle_at": TIME, "alarm": "string", "measured": "double"},
    keys=("cycle_at", "alarm"),
)
CYCLES = TableSpec(
    "alerter/cycles",
    {
        "cycle_at": TIME,
        "new_alerts": "bigint",
        "waiting_count": "bigint",
        "no_data_alarm": "boolean",
        "null_rate_alarm": "boolean",
    },
    keys=("cycle_at",),
)
# Risky messages for transactions that have not raised an alert yet. They never expire.
PENDING_ALERTS = TableSpec(
    "alerter/waiting",
    pick_columns(_COLUMN_TYPES, *_MESSAGE_KEY, "msg_time", *_DISPLAY_COLUMNS),
    _MESSAGE_KEY,
)
_HOLDERS = TableSpec(
    "alerter/holders",
    pick_columns(_COLUMN_TYPES, "account_id", "msg_time", "full_name"),
    ("account_id",),
)
_VERSIONS = TableSpec(
    "alerter/versions",
    {
        **pick_columns(
            _COLUMN_TYPES,
            "transaction_id",
            *CHANGE_ORDER,
            "msg_time",
            "created_at",
            "risk_score",
        ),
        "created_on": "date",
    },
    keys=_MESSAGE_KEY,
    partition_by=("created_on",),
)

_COUNT_COLUMNS = (
    "new_alerts",
    "waiting_count",
    "recent_count",
    "window_count",
    "null_count",
)


@dataclass(frozen=True)
class _DueCycles:
    """Consecutive cycles that are due for evaluation, indexed from 0."""

    first: datetime
    interval: timedelta
    count: int

    def first_from(self, timestamp: Column) -> Column:
        """Return the first cycle index at or after `timestamp`, or `count` if none exists or `timestamp` is null."""
        index = F.ceil(
            F.ceil(decimal_seconds_between(timestamp_literal(self.first), timestamp))
            / to_whole_seconds(self.interval)
        )
        return F.greatest(F.least(index, F.lit(self.count)), F.lit(0)).cast("bigint")

    def time_of(self, index: Column) -> Column:
        return F.timestamp_add(
            "SECOND",
            index * to_whole_seconds(self.interval),
            timestamp_literal(self.first),
        )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class Alerter:
    """Raises one alert per risky transaction as soon as its account is known, and evaluates the alarms.

    An account is known as of its first message, or as of `extracted_at` if it is in `accounts`.
    """

    def __init__(
        self,
        lake: Lake,
        accounts: AccountSource,
        extracted_at: datetime,
        limits: Thresholds = THRESHOLDS,
        alarm_limits: AlarmThresholds = ALARM_THRESHOLDS,
    ) -> None:
        self._lake = lake
        self._accounts = accounts
        self._extracted_at = extracted_at
        self._limits = limits
        self._alarm_limits = alarm_limits
        self._alerts, self._alarms, self._cycles = map(
            lake.table, (RAISED_ALERTS, RAISED_ALARMS, CYCLES)
        )
        self._waiting, self._holders, self._versions = map(
            lake.table, (PENDING_ALERTS, _HOLDERS, _VERSIONS)
        )

    def job(
        self,
        messages_df: DataFrame,
        first_cycle: datetime,
        last_cycle: datetime = datetime.max,
        interval: timedelta = POLL_INTERVAL,
        clock: Callable[[], datetime] = _utc_now,
    ) -> StreamJob:
        """Build the streaming job. After a restart it resumes from the last stored cycle."""

        def finalize_due_cycles() -> None:
            last_completed = self._cycles.read().agg(F.max("cycle_at")).first()[0]
            next_cycle = last_completed + interval if last_completed else first_cycle
            due_count = (min(clock(), last_cycle) - next_cycle) // interval + 1
            if due_count > 0:
                self._conclude(_DueCycles(next_cycle, interval, due_count))

        filtered_df = cdc.filter_by_table_topics(messages_df, [TRANSACTIONS, ACCOUNTS])
        return replace(
            foreach_batch_job("alerter", self._lake, filtered_df, self._note, interval),
            conclude=finalize_due_cycles,
        )

    def _note(self, batch_df: DataFrame) -> None:
        with cached(
            cdc.get_valid_changes(batch_df, [TRANSACTIONS, ACCOUNTS])
        ) as valid_df:

            def decode_changes(table: CapturedTable) -> DataFrame:
                return cdc.in_source_types(cdc.decode(valid_df, table), table)

            transactions_df = decode_changes(TRANSACTIONS)
            accounts_df = decode_changes(ACCOUNTS).filter(~is_delete())
            created_at = F.when(~is_delete(), F.col("created_at"))
            state_updates = [
                (self._holders, accounts_df, ("msg_time", "full_name")),
                (
                    self._waiting,
                    transactions_df.filter(
                        ~is_delete() & alert_condition(self._limits)
                    ),
                    (),
                ),
                (
                    self._versions,
                    transactions_df.withColumns(
                        {"created_at": created_at, "created_on": created_at}
                    ),
                    (),
                ),
            ]
            merges = [
                partial(
                    table.merge,
                    df.select(*table.spec.columns),
                    DeduplicationPolicy(table.spec.keys, order_cols, "least"),
                )
                for table, df, order_cols in state_updates
            ]
            run_concurrently(self._lake.spark, merges)

    def _conclude(self, due_cycles: _DueCycles) -> None:
        """Finalize due cycles. Writes are idempotent; pending rows are removed only after their cycles are stored."""
        pending_df = self._waiting.read()
        keep_earliest = DeduplicationPolicy(
            RAISED_ALERTS.keys, ("cycle_at", *POSITION_ORDER, "full_name"), "least"
        )
        self._alerts.merge(
            self._with_known_holder(pending_df, due_cycles), keep_earliest
        )

        with Scratch(self._lake.spark) as scratch:
            alerted_df = self._alerts.matching(
                KeySet(pending_df.select("transaction_id"))
            )
            risky_df = scratch.save(
                join_aggregated(
                    pending_df,
                    alerted_df.select("transaction_id", "cycle_at"),
                    "transaction_id",
                )
            ).rows
            cycles_df = scratch.save(
                self._per_cycle(
                    _compute_alert_spans(risky_df, due_cycles).union(
                        self._alarm_spans(due_cycles)
                    ),
                    due_cycles,
                )
            ).rows
            self._alarms.merge(
                _select_raised_alarms(cycles_df),
                DeduplicationPolicy(RAISED_ALARMS.keys),
            )
            self._cycles.merge(cycles_df, DeduplicationPolicy(CYCLES.keys))
            self._waiting.replace_keys(
                risky_df.filter("cycle_at IS NOT NULL"), risky_df.limit(0)
            )

    def _with_known_holder(
        self, pending_df: DataFrame, due_cycles: _DueCycles
    ) -> DataFrame:
        account_keys = KeySet(pending_df.select("account_id"))
        extract_df = self._accounts().select(
            "account_id",
            timestamp_literal(self._extracted_at).alias("msg_time"),
            "full_name",
        )
        holders_df = account_keys.narrow(extract_df).union(
            self._holders.matching(account_keys)
        )
        alert_cycle = due_cycles.first_from(F.greatest("msg_time", "known_at"))
        text = alert_text(
            F.col("transaction_id"),
            F.coalesce(F.col("risk_score").cast("string"), F.lit("none")),
        )
        return (
            salted_join(
                pending_df,
                holders_df.withColumnRenamed("msg_time", "known_at"),
                "account_id",
            )
            .filter(alert_cycle < due_cycles.count)
            .withColumns(
                {"cycle_at": due_cycles.time_of(alert_cycle), "alert_text": text}
            )
        )

    def _alarm_spans(self, due_cycles: _DueCycles) -> DataFrame:
        """Return the cycle spans in which each transaction's latest received version counts towards the alarms."""
        no_data_period = self._alarm_limits.silence
        null_rate_period = self._alarm_limits.null_rate_period
        cutoff = timestamp_literal(
            due_cycles.first - max(no_data_period, null_rate_period)
        )
        is_recent = (F.col("created_on") >= cutoff.cast("date")) & (
            F.col("created_at") > cutoff
        )
        recent_keys = KeySet(
            self._versions.read().filter(is_recent).select("transaction_id")
        )

        arrival_window = Window.partitionBy("transaction_id").orderBy("seen")
        latest_df = (
            self._versions.matching(recent_keys)
            .groupBy(
                "transaction_id", due_cycles.first_from(F.col("msg_time")).alias("seen")
            )
            .agg(
                F.max(F.struct(*CHANGE_ORDER, "created_at", "risk_score")).alias(
                    "version"
                )
            )
            .withColumn(
                "replaced",
                F.lead("seen", default=due_cycles.count).over(arrival_window),
            )
            .withColumn("version", F.max("version").over(arrival_window))
            .filter("version.created_at IS NOT NULL")
        )

        def compute_span(period: timedelta) -> tuple[Column, Column]:
            return F.col("seen"), F.least(
                "replaced",
                due_cycles.first_from(F.col("version.created_at") + F.lit(period)),
            )

        start_cycle, end_cycle = compute_span(null_rate_period)
        null_score_span = (
            start_cycle,
            F.when(F.isnull("version.risk_score"), end_cycle),
        )
        return _build_cycle_spans(
            latest_df,
            recent_count=compute_span(no_data_period),
            window_count=(start_cycle, end_cycle),
            null_count=null_score_span,
        )

    def _per_cycle(self, spans_df: DataFrame, due_cycles: _DueCycles) -> DataFrame:
        """Count the spans covering each cycle using running sums, and add the alarm flags."""
        deltas_df = (
            spans_df.selectExpr("count", "stack(2, start, 1, end, -1) AS (cycle, step)")
            .groupBy("cycle")
            .pivot("count", list(_COUNT_COLUMNS))
            .sum("step")
        )
        running_counts = {
            name: F.zeroifnull(F.sum(name).over(Window.orderBy("cycle")))
            for name in _COUNT_COLUMNS
        }
        return (
            self._lake.spark.range(due_cycles.count)
            .toDF("cycle")
            .join(deltas_df, "cycle", "left")
            .select(
                *alias_columns(
                    cycle_at=due_cycles.time_of(F.col("cycle")), **running_counts
                )
            )
            .withColumns(
                {
                    f"{name}_alarm": is_raised
                    for name, is_raised in self._alarm_limits.alarms().items()
                }
            )
        )


def _compute_alert_spans(risky_df: DataFrame, due_cycles: _DueCycles) -> DataFrame:
    """Return the cycles in which each risky transaction is pending, and the one in which its alert is raised."""
    first_seen_df = risky_df.groupBy("transaction_id", "cycle_at").agg(
        F.min("msg_time").alias("msg_time")
    )
    arrival_cycle = due_cycles.first_from(F.col("msg_time"))
    alert_cycle = due_cycles.first_from(F.col("cycle_at"))
    is_new = F.col("cycle_at") >= timestamp_literal(due_cycles.first)
    return _build_cycle_spans(
        first_seen_df,
        waiting_count=(arrival_cycle, alert_cycle),
        new_alerts=(alert_cycle, F.when(is_new, alert_cycle + 1)),
    )


def _build_cycle_spans(df: DataFrame, **spans: tuple[Column, Column]) -> DataFrame:
    """Explode each row into its non-empty cycle spans `[start, end)`, with the metric name in `count`."""
    span_structs = [
        F.struct(*alias_columns(count=F.lit(name), start=start, end=end))
        for name, (start, end) in spans.items()
    ]
    return df.select(F.inline(F.array(*span_structs))).filter("start < end")


def _select_raised_alarms(cycles_df: DataFrame) -> DataFrame:
    return (
        cycles_df.withColumn(
            "null_rate_pct",
            safe_divide(F.col("null_count") * 100, F.col("window_count")),
        )
        .selectExpr(
            "cycle_at",
            "stack(2, 'no_data', no_data_alarm, double(recent_count), 'null_rate', null_rate_alarm, null_rate_pct)"
            " AS (alarm, is_raised, measured)",
        )
        .filter("is_raised")
    )
