"""Derived tables that are maintained incrementally from a source table.

A derived table commits the last processed source version in the same write as its rows.
A refresh applies only the changes since that version, so it is idempotent and safe to interrupt,
even between tables in the same job.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import Transform, unchanged
from tallylake.operators.joins import KeySet
from tallylake.operators.totals import GroupedSums
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import SIGN_COLUMN, Table, TableSpec


class UnrelatedSourceError(RuntimeError):
    """Raised when a refresh would discard target rows that were not derived from the given source."""


class Revision(NamedTuple):
    """An incremental update to a derived table: the affected keys and their replacement rows."""

    keys: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class Derivation(ABC):
    """Base class for computing a target table from a source table."""

    spec: TableSpec

    @abstractmethod
    def build(self, source_df: DataFrame) -> DataFrame:
        """Compute the full table from all source rows."""

    @abstractmethod
    def revise(
        self, changes: DataFrame, source: Table, target: Table, scratch: Scratch
    ) -> Revision:
        """Compute an incremental update from signed source changes."""

    def refresh(self, target: Table, source: Table) -> None:
        """Refresh the target incrementally if the source changes are available; otherwise rebuild it."""
        applied_version = target.source_version()
        latest_version = source.version()
        if applied_version == latest_version:
            return
        if applied_version > latest_version or (
            not applied_version
            and any(epoch.row_count for epoch in target.epochs.current())
        ):
            raise UnrelatedSourceError(
                f"{target.path} was not built from {source.path}; rebuild both in batch first"
            )
        changes = source.changes_since(applied_version) if applied_version else None
        if changes is None:
            target.replace(self.build(source.read()), latest_version)
            return
        with Scratch(target.spark) as scratch:
            affected_keys, replacement_df = self.revise(
                changes, source, target, scratch
            )
            target.replace_keys(affected_keys, replacement_df, latest_version)


@dataclass(frozen=True)
class Selection(Derivation):
    """Filters the source by a SQL predicate, keeping the same key columns."""

    condition: str

    def build(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(self.condition)

    def revise(
        self, changes: DataFrame, source: Table, target: Table, scratch: Scratch
    ) -> Revision:
        net_changes = (
            self.build(changes)
            .groupBy(*self.spec.columns)
            .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        )
        return Revision(
            net_changes.filter(F.col(SIGN_COLUMN) < 0),
            net_changes.filter(F.col(SIGN_COLUMN) > 0),
        )


@dataclass(frozen=True)
class RunningTotals(Derivation):
    """Maintains grouped sums by adding inserts and subtracting retractions, without rescanning the source.

    `finish` adds columns derived from the sums. The table's keys may be coarser than the grouping
    keys, in which case all groups under an affected key are rewritten together.
    """

    totals: GroupedSums
    finish: Transform = unchanged

    def build(self, source_df: DataFrame) -> DataFrame:
        return self.finish(self.totals.of(source_df))

    def revise(
        self, changes: DataFrame, source: Table, target: Table, scratch: Scratch
    ) -> Revision:
        deltas = self.totals.net_of(changes, SIGN_COLUMN).filter(self.totals.moved())
        saved_deltas, keys = KeySet.save(scratch, deltas, self.spec.keys)
        return Revision(
            keys.values.distinct(),
            self.finish(self.totals.plus(target.matching(keys), saved_deltas)),
        )
