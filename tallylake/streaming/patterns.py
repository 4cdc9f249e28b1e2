"""Streaming detectors for `plans.investigation.patterns` that give exact results regardless of arrival order.

A late row, or an earlier version of a known transaction, can create, update or retract a finding.
Each pattern spans a bounded time range, so a micro-batch recomputes only the periods around its rows,
and only for the affected accounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import time_bucket_index
from tallylake.operators.frames import Transform, alias_columns, union_by_name
from tallylake.operators.joins import KeySet
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.plans.investigation import patterns
from tallylake.plans.models.staging import (
    FIRST_VERSION,
    TEXT_DEFAULTS,
    filter_timestamped_transactions,
)
from tallylake.schemas import (
    MONEY,
    MONEY_TOTAL,
    TIME,
    TRANSACTION_COLUMNS,
    Columns,
    pick_columns,
)
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.derived import Derivation, Revision
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import Table, TableSpec
from tallylake.streaming.jobs import DEFAULT_INTERVAL, StreamJob, foreach_batch_job

PERIOD = "period"


@dataclass(frozen=True)
class PeriodFindings(Derivation):
    """Findings that depend only on rows that are close in time and share a key, such as an account ID.

    Each finding is assigned to a period (time bucket) by its `time` column. A source row in period p
    can affect the findings in period p + r for each offset r in `reach`.
    """

    find: Transform
    time: str
    period: timedelta
    reach: tuple[int, ...]

    def build(self, df: DataFrame) -> DataFrame:
        return self.find(df).withColumn(
            PERIOD, time_bucket_index(F.col(self.time), self.period)
        )

    def revise(
        self, changes: DataFrame, source: Table, target: Table, scratch: Scratch
    ) -> Revision:
        affected_periods_df = self._shifted(changes, self.reach).distinct()
        periods_df, affected_keys = KeySet.save(
            scratch, affected_periods_df, self.spec.keys
        )
        input_df = source.matching(
            KeySet(self._shifted(periods_df, [-offset for offset in self.reach]))
        )
        return Revision(
            periods_df, affected_keys.keep(self.build(scratch.save(input_df).rows))
        )

    def _shifted(self, df: DataFrame, offsets: Sequence[int]) -> DataFrame:
        shifted_period = F.explode(
            F.array(*[F.col(PERIOD) + offset for offset in offsets])
        )
        return df.select(*self.spec.keys).withColumn(PERIOD, shifted_period)


@dataclass(frozen=True)
class Sessions(Derivation):
    """Sessions built by merging fragments. Only those near an account's changed fragments are recomputed."""

    gap: timedelta

    def build(self, df: DataFrame) -> DataFrame:
        return patterns.sessions(df, self.gap)

    def revise(
        self, changes: DataFrame, source: Table, target: Table, scratch: Scratch
    ) -> Revision:
        first_period, last_period = (
            time_bucket_index(F.col(name), self.gap) for name in ("first_at", "last_at")
        )
        bounds_df = changes.groupBy("account_id").agg(
            *alias_columns(since=F.min(PERIOD) - 1, until=F.max(PERIOD) + 1)
        )
        existing_df = target.matching(KeySet(changes.select("account_id"))).join(
            bounds_df, "account_id"
        )
        overlapping_df = scratch.save(
            existing_df.filter(
                (last_period >= F.col("since")) & (first_period <= F.col("until"))
            )
        ).rows
        session_periods_df = overlapping_df.select(
            "account_id", F.explode(F.sequence(first_period, last_period))
        )
        periods_df = changes.select("account_id", PERIOD).union(session_periods_df)
        return Revision(overlapping_df, self.build(source.matching(KeySet(periods_df))))


@dataclass(frozen=True)
class Detector:
    """A pattern detector: an input stream (`evidence`), its deduplication policy and its derived tables."""

    evidence: DataFrame
    precedence: DeduplicationPolicy
    findings: PeriodFindings
    further: tuple[Derivation, ...] = ()

    def job(self, lake: Lake, interval: timedelta = DEFAULT_INTERVAL) -> StreamJob:
        """Build a job that merges each micro-batch into the evidence table and refreshes the derived tables."""
        name = self.findings.spec.name
        derivations = (self.findings, *self.further)
        columns = {**dict(self.evidence.dtypes), PERIOD: "bigint"}
        spec = TableSpec(
            f"{name}_evidence", columns, self.precedence.keys, tracks_changes=True
        )
        evidence_table = lake.table(spec)
        tables = [
            evidence_table,
            *[lake.table(derivation.spec) for derivation in derivations],
        ]
        period = time_bucket_index(F.col("created_at"), self.findings.period)

        def process_batch(batch_df: DataFrame) -> None:
            evidence_table.merge(
                batch_df, self.precedence, lambda df: df.withColumn(PERIOD, period)
            )
            for derivation, (source, target) in zip(
                derivations, pairwise(tables), strict=True
            ):
                derivation.refresh(target, source)

        return foreach_batch_job(name, lake, self.evidence, process_batch, interval)

    def results(self, lake: Lake) -> DataFrame:
        """Read the current findings from the final derived table."""
        final_derivation = (self.findings, *self.further)[-1]
        return lake.table(final_derivation.spec).read().drop(PERIOD)


def burst_detector(
    transactions: DataFrame, min_count: int = patterns.BURST_COUNT
) -> Detector:
    """Build a detector for transaction bursts per account, using ten-minute windows with a five-minute slide."""
    columns = {
        "account_id": "bigint",
        "window_start": TIME,
        "window_end": TIME,
        "txn_count": "bigint",
        "total_amount": MONEY_TOTAL,
        "max_amount": MONEY,
    }
    findings = PeriodFindings(
        _findings_table("bursts", columns, ["account_id"]),
        partial(patterns.bursts, min_count=min_count),
        time="window_start",
        period=patterns.BURST_SLIDE,
        reach=(-1, 0),
    )
    return Detector(_select_dedup_columns(transactions), FIRST_VERSION, findings)


def session_detector(
    transactions: DataFrame, gap: timedelta = patterns.SESSION_GAP
) -> Detector:
    """Build a detector that sessionizes activity per account.

    Session length is unbounded, so sessions are built by merging per-period fragments.
    """
    columns = {
        "account_id": "bigint",
        "first_at": TIME,
        "last_at": TIME,
        "txn_count": "bigint",
        "total_amount": MONEY_TOTAL,
    }
    fragments = PeriodFindings(
        _findings_table("session_fragments", columns, ["account_id"]),
        partial(patterns.session_fragments, gap=gap),
        time="first_at",
        period=gap,
        reach=(0,),
    )
    sessions = Sessions(
        TableSpec("patterns/sessions", columns, ("account_id", "first_at")), gap
    )
    return Detector(
        _select_dedup_columns(transactions), FIRST_VERSION, fragments, (sessions,)
    )


def country_hop_detector(
    transactions: DataFrame, within: timedelta = patterns.HOP_WINDOW
) -> Detector:
    """Build a detector for impossible travel between the countries of an account's consecutive transactions."""
    country = F.coalesce(
        "location_country", F.lit(TEXT_DEFAULTS["location_country"])
    ).alias("country")
    locations_df = transactions.select(
        "transaction_id", "account_id", "created_at", country
    ).dropna()
    columns = {
        **dict(locations_df.dtypes),
        "previous_transaction_id": "bigint",
        "previous_country": "string",
        "gap_seconds": "double",
    }
    findings = PeriodFindings(
        _findings_table("country_hops", columns, ["account_id"]),
        partial(patterns.country_hops, within=within),
        time="created_at",
        period=within,
        reach=(0, 1),
    )
    dedup_policy = DeduplicationPolicy(
        ("transaction_id",), ("created_at", "account_id", "country"), "least"
    )
    return Detector(locations_df, dedup_policy, findings)


def double_charge_detector(
    transactions: DataFrame, within: timedelta = patterns.REPEAT_WINDOW
) -> Detector:
    """Build a detector for duplicate payments with the same account, merchant and amount."""
    charge_columns = pick_columns(
        TRANSACTION_COLUMNS,
        "transaction_id",
        *patterns.DUPLICATE_CHARGE_KEY,
        "created_at",
    )
    charges_df = (
        transactions.filter("txn_type = 'payment' AND amount > 0")
        .select(*charge_columns)
        .dropna()
    )
    columns = {**charge_columns, "original_transaction_id": "bigint"}
    findings = PeriodFindings(
        _findings_table("double_charges", columns, patterns.DUPLICATE_CHARGE_KEY),
        partial(patterns.double_charges, within=within),
        time="created_at",
        period=within,
        reach=(0, 1),
    )
    return Detector(charges_df, DeduplicationPolicy(tuple(charge_columns)), findings)


def flag_match_detector(
    transactions: DataFrame,
    flags: DataFrame,
    within: timedelta = patterns.FLAG_WINDOW,
    limits: Thresholds = THRESHOLDS,
) -> Detector:
    """Build a detector that matches high-risk transactions to fraud flags raised within the time window.

    Late data is supported on both streams.
    """
    key_columns = ["transaction_id", "created_at"]
    high_risk_df = transactions.filter(F.col("risk_score") >= limits.high_score)
    events_df = union_by_name(
        [
            high_risk_df.selectExpr(*key_columns, "FALSE AS is_flag", "0L AS flag_id"),
            flags.selectExpr(*key_columns, "TRUE AS is_flag", "flag_id", "flagged_by"),
        ]
    )
    columns = {
        "transaction_id": "bigint",
        "txn_at": TIME,
        "flag_id": "bigint",
        "flagged_by": "string",
        "delay_seconds": "double",
    }

    def match_flags(df: DataFrame) -> DataFrame:
        return patterns.flag_matches(
            df.filter("NOT is_flag"), df.filter("is_flag"), within
        )

    findings = PeriodFindings(
        _findings_table("flag_matches", columns, ["transaction_id"]),
        match_flags,
        time="txn_at",
        period=within,
        reach=(-1, 0),
    )
    return Detector(
        events_df.dropna(subset=key_columns),
        DeduplicationPolicy((*key_columns, "is_flag", "flag_id")),
        findings,
    )


def _select_dedup_columns(transactions: DataFrame) -> DataFrame:
    return filter_timestamped_transactions(transactions).select(
        *FIRST_VERSION.keys, *FIRST_VERSION.order
    )


def _findings_table(
    name: str, columns: Columns, group_keys: Sequence[str]
) -> TableSpec:
    keys = (*group_keys, PERIOD)
    return TableSpec(
        f"patterns/{name}", {**columns, PERIOD: "bigint"}, keys, tracks_changes=True
    )
