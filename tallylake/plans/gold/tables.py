"""Gold table definitions, shared by full rebuilds and incremental refreshes.

The tables aggregate live transactions: current-state rows with a positive amount. Exact sums are
stored alongside the means and rates so that old values can be retracted on update or delete.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import percent, safe_divide, widen_score
from tallylake.functions.times import MINUTE, floor_time, now, time_bucket_index
from tallylake.operators.joins import KeySet
from tallylake.operators.parallel import run_concurrently
from tallylake.operators.totals import GroupedSums
from tallylake.plans.bronze.changes import LATEST_CHANGE, filter_valid_changes
from tallylake.plans.silver.tables import (
    CURRENT,
    resolve_current_state,
    enrich,
    is_removed_from_current,
)
from tallylake.schemas import (
    CHANGE_ORDER,
    MONEY_TOTAL,
    PERCENT,
    SCORE_TOTAL,
    TIME,
    pick_columns,
)
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.storage.derived import Derivation, Revision, RunningTotals
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import IS_REMOVED_COLUMN, SIGN_COLUMN, Table, TableSpec

# Look up minutes by integer index, because Parquet predicate pushdown does not support TIMESTAMP_NTZ.
_MINUTE_COLUMNS = {"minute_window": TIME, "minute_number": "bigint"}

# Each live transaction's current contribution to the gold aggregates. A delete contains only its key,
# so the incremental refresh needs this table to look up the values to retract.
CONTRIBUTIONS = TableSpec(
    "gold/contributions",
    {
        **pick_columns(
            CURRENT.columns,
            "transaction_id",
            *CHANGE_ORDER,
            "account_id",
            "txn_type",
            "risk_tier"
        ),
        **pick_columns(CURRENT.columns, "amount", "txn_timestamp", "txn_date"),
        **_MINUTE_COLUMNS,
        "score": "decimal(8,3)",
        "flagged": "int",
    },
    keys=LATEST_CHANGE.keys,
    tracks_changes=True,
)

# The bronze columns that contributions are computed from.
CONTRIBUTING_COLUMNS = (
    "transaction_id",
    "__op",
    *CHANGE_ORDER,
    "account_id",
    "txn_type",
    "amount",
    "status",
    "risk_score",
    "created_at",
)


def compute_contributions(current: DataFrame) -> DataFrame:
    """Add the gold measure columns to the current state and filter to live transactions."""
    return _with_measures(current).filter("amount > 0")


def resolve_live_transactions(
    bronze: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Resolve a full bronze log to its current state and compute the contributions."""
    return compute_contributions(resolve_current_state(bronze, limits))


def merge_contributions(
    bronze: DataFrame, table: Table, limits: Thresholds = THRESHOLDS
) -> None:
    """Merge bronze changes into the contributions table."""
    table.merge(
        filter_valid_changes(bronze),
        LATEST_CHANGE,
        lambda latest: _with_measures(enrich(latest, limits)),
        deleted=is_removed_from_current() | (F.col("amount") <= 0),
        is_stored=True,
    )


def _with_measures(enriched: DataFrame) -> DataFrame:
    derived_columns = {
        "minute_window": floor_time(F.col("txn_timestamp"), MINUTE),
        "minute_number": time_bucket_index(F.col("txn_timestamp"), MINUTE),
        "score": widen_score(F.col("risk_score")),
        "flagged": F.col("status").eqNullSafe("flagged").cast("int"),
    }
    return enriched.withColumns(derived_columns)


def with_fraud_rates(sums: DataFrame) -> DataFrame:
    """Add the mean risk score and fraud rate, computed from the fraud summary's sums."""
    transaction_count = F.col("transaction_count")
    rates = {
        "avg_risk_score": safe_divide(F.col("risk_score_sum"), transaction_count),
        "fraud_rate_pct": percent(F.col("flagged_count"), transaction_count),
    }
    return sums.withColumns(rates)


def _with_processed_at(rows: DataFrame) -> DataFrame:
    return rows.withColumn("processed_at", now())


FRAUD_SUMMARY = RunningTotals(
    TableSpec(
        "gold/fraud_summary",
        {
            **_MINUTE_COLUMNS,
            "risk_tier": "string",
            "transaction_count": "bigint",
            "total_amount": MONEY_TOTAL,
            "avg_risk_score": "double",
            "flagged_count": "bigint",
            "fraud_rate_pct": PERCENT,
            "risk_score_sum": SCORE_TOTAL,
            "processed_at": TIME,
        },
        keys=("minute_number", "risk_tier"),
    ),
    GroupedSums(
        (*_MINUTE_COLUMNS, "risk_tier"),
        {
            "transaction_count": "1",
            "total_amount": "amount",
            "flagged_count": "flagged",
            "risk_score_sum": "score",
        },
    ),
    finish=lambda sums: _with_processed_at(with_fraud_rates(sums)),
)

VOLUME_BY_MINUTE = RunningTotals(
    TableSpec(
        "gold/volume_by_minute",
        {
            **_MINUTE_COLUMNS,
            "txn_type": "string",
            "txn_count": "bigint",
            "total_volume": MONEY_TOTAL,
            "processed_at": TIME,
        },
        keys=("minute_number", "txn_type"),
    ),
    GroupedSums(
        (*_MINUTE_COLUMNS, "txn_type"), {"txn_count": "1", "total_volume": "amount"}
    ),
    finish=_with_processed_at,
)

# Keyed by date only: a refresh overwrites a whole date partition, and only if one of its rows changed.
DAILY_SUMMARY = RunningTotals(
    TableSpec(
        "gold/daily_summary",
        {
            "txn_date": "date",
            "txn_type": "string",
            "txn_count": "bigint",
            "total_volume": MONEY_TOTAL,
        },
        keys=("txn_date",),
        partition_by=("txn_date",),
    ),
    GroupedSums(("txn_date", "txn_type"), {"txn_count": "1", "total_volume": "amount"}),
)


@dataclass(frozen=True)
class AccountProfiles(Derivation):
    """Cumulative transaction count, mean risk score and last transaction time per account.

    Sums support retraction, but a maximum does not. An account is therefore recomputed from the source
    only when its latest transaction is retracted and none with an equal or later timestamp is added.
    """

    totals: GroupedSums

    def build(self, rows: DataFrame) -> DataFrame:
        return self._with_mean(self.totals.of(rows, last_txn=F.max("txn_timestamp")))

    def revise(
        self, changes: DataFrame, source: Table, target: Table, scratch: Scratch
    ) -> Revision:
        txn_time = F.col("txn_timestamp")
        is_added = F.col(SIGN_COLUMN) > 0
        max_times = {
            "last_txn": F.max(F.when(is_added, txn_time)),
            "last_lost": F.max(F.when(~is_added, txn_time)),
        }
        net_retracted_time = F.expr("IF(last_lost <= last_txn, NULL, last_lost)")
        deltas = self.totals.net_of(changes, SIGN_COLUMN, **max_times).withColumn(
            "last_lost", net_retracted_time
        )
        deltas, account_keys = KeySet.save(scratch, deltas, self.spec.keys)

        updated = self.totals.plus(
            target.matching(account_keys),
            deltas,
            last_txn=F.max("last_txn"),
            lost_latest=F.max("last_lost").eqNullSafe(F.max("last_txn")),
        )
        updated = scratch.save(updated).rows
        recomputed = self.build(
            source.matching(KeySet(updated.filter("lost_latest").select("account_id")))
        )
        incrementally_updated = self._with_mean(
            updated.filter("NOT lost_latest").drop("lost_latest")
        )
        return Revision(
            account_keys.values, incrementally_updated.unionByName(recomputed)
        )

    @staticmethod
    def _with_mean(sums: DataFrame) -> DataFrame:
        return sums.withColumn(
            "avg_risk_score", safe_divide(F.col("risk_score_sum"), F.col("total_txns"))
        )


# The account profile columns exposed to dashboards.
SERVED_PROFILES = TableSpec(
    "serving/account_risk_profile",
    {
        "account_id": "bigint",
        "total_txns": "bigint",
        "avg_risk_score": "double",
        "last_txn": TIME,
    },
    keys=("account_id",),
)

ACCOUNT_PROFILES = AccountProfiles(
    TableSpec(
        "gold/account_risk_profile",
        {**SERVED_PROFILES.columns, "risk_score_sum": SCORE_TOTAL},
        keys=("account_id",),
    ),
    GroupedSums(("account_id",), {"total_txns": "1", "risk_score_sum": "score"}),
)

GOLD_TABLES = (FRAUD_SUMMARY, VOLUME_BY_MINUTE, ACCOUNT_PROFILES)

# Stored for incremental maintenance and auditing; these are not business metrics.
BOOKKEEPING_COLUMNS = ("minute_number", "risk_score_sum", "processed_at")


class GoldLayer:
    """Maintains the three gold tables of a lake."""

    def __init__(self, lake: Lake) -> None:
        self._spark = lake.spark
        self._contributions = lake.table(CONTRIBUTIONS)
        self._tables = [
            (derivation, lake.table(derivation.spec)) for derivation in GOLD_TABLES
        ]

    def create_if_missing(self) -> None:
        """Create any missing tables with their schemas, so that dashboards can start before data arrives."""
        run_concurrently(
            self._spark, [table.create_if_missing for _, table in self._tables]
        )

    def apply(self, bronze: DataFrame, limits: Thresholds = THRESHOLDS) -> None:
        """Update the groups affected by bronze changes. Tolerates out-of-order and duplicate changes."""
        merge_contributions(bronze, self._contributions, limits)
        self._refresh()

    def follow(self, silver_records: DataFrame) -> None:
        """Like `apply`, but for silver current-state records, including deletes."""
        self._merge_records(silver_records)
        self._refresh()

    def rebuild(self, silver: Table) -> None:
        """Fully rebuild the tables from the stored current state, so that streams can resume from there."""
        self._merge_records(silver.records())
        contributions = self._contributions.read()
        version = self._contributions.version()
        run_concurrently(
            self._spark,
            [
                partial(table.replace, derivation.build(contributions), version)
                for derivation, table in self._tables
            ],
        )

    def _merge_records(self, records: DataFrame) -> None:
        should_delete = F.col(IS_REMOVED_COLUMN) | (F.col("amount") <= 0)
        self._contributions.merge(
            records,
            LATEST_CHANGE,
            _with_measures,
            deleted=should_delete,
            is_stored=True,
        )

    def _refresh(self) -> None:
        run_concurrently(
            self._spark,
            [
                partial(derivation.refresh, table, self._contributions)
                for derivation, table in self._tables
            ],
        )
