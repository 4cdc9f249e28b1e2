"""Merge-on-read tables that add replace and merge operations to plain Parquet.

A merge writes only the changed rows, as a patch. A read takes patched keys from the patches and all
other keys from the latest full copy. Write cost therefore scales with the micro-batch size, regardless
of the size of the table or its partitions. Files are sorted by key, so a merge also reads only the
Parquet pages around the keys in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.operators.frames import Transform, empty_frame, alias_columns, unchanged
from tallylake.operators.joins import KeySet, has_skewed_key, prevent_broadcast
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.schemas import Columns, to_ddl, pick_columns
from tallylake.sources.files import stream_parquet
from tallylake.storage.epochs import (
    EPOCH_COLUMN,
    Epoch,
    EpochStore,
    EpochKind,
    TableLayout,
)
from tallylake.storage.folders import make_folder

# Every stored row has a sign for incremental aggregation: a live row adds, the row it replaced
# subtracts (a retraction), and a tombstone only records that its key was deleted.
SIGN_COLUMN = "_sign"
LIVE, TOMBSTONE, REPLACED = 1, 0, -1

# Unless a compaction job runs first, the writer compacts once there are MAX_PATCHES patches and their read
# cost reaches COMPACTION_RATIO of the full copy's. Opening a patch counts as reading OPENING_COST_ROWS rows.
MAX_PATCHES = 16
COMPACTION_RATIO = 0.1
OPENING_COST_ROWS = 100_000

# Flags a deleted key in a table's records.
IS_REMOVED_COLUMN = "is_removed"


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the lake and its schema. Keyed and partitioned tables must declare their columns.

    Set `tracks_changes` on a table that others are derived from, so its merges also record the rows they replace.
    """

    name: str
    columns: Columns | None = None
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    tracks_changes: bool = False


class Table:
    """A stored table that supports concurrent readers. There is no write lock, so run only one writer."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.epochs = EpochStore(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Table:
        """Open a table for reading, deriving its spec from the stored layout."""
        columns, keys, partition_by = EpochStore(spark, path).layout()
        return cls(
            spark, path, TableSpec(path, columns, tuple(keys), tuple(partition_by))
        )

    @property
    def _columns(self) -> Columns:
        return self.spec.columns or self.epochs.layout().columns

    def version(self) -> int:
        """Return the table version, which increases with every write, or 0 if the table does not exist."""
        return max((epoch.number for epoch in self.epochs.all()), default=0)

    def source_version(self) -> int:
        """Return the source version that a derived table reflects, or 0 for any other table."""
        epochs = self.epochs.all()
        return epochs[-1].source_version if epochs else 0

    def read(self) -> DataFrame:
        """Read the current rows. Later writes are not visible in the returned DataFrame."""
        return _filter_live_rows(self._stored())

    def records(self) -> DataFrame:
        """Return a merged table's live rows and its tombstones (key and rank only, flagged `is_removed`)."""
        return _with_removed_flag(self._stored())

    def stream(self) -> DataFrame:
        """Stream the records of every write. The stream may start before the first write.

        Delivery is at least once: every snapshot re-emits each record, so readers still receive it
        after old patches are removed. Readers should merge the records by rank.
        """
        make_folder(self.spark, self.path)
        columns = {**self._columns, SIGN_COLUMN: "int", EPOCH_COLUMN: "string"}
        partition_cols = [EPOCH_COLUMN, *self.spec.partition_by]
        read_schema = pick_columns(
            columns,
            *[name for name in columns if name not in partition_cols],
            *partition_cols,
        )
        stream_df = stream_parquet(
            self.spark, self.path, read_schema, ignoreMissingFiles="true"
        )
        return _with_removed_flag(
            stream_df.filter(F.col(SIGN_COLUMN) != REPLACED).select(
                *self._columns, SIGN_COLUMN
            )
        )

    def matching(self, lookup_keys: KeySet) -> DataFrame:
        """Return the rows matching `lookup_keys`. The table is not shuffled if the key set is small."""
        uses_table_keys = set(lookup_keys.values.columns) <= set(self.spec.keys)
        return _filter_live_rows(
            self._of_keys(lookup_keys.keep)
            if uses_table_keys
            else self._stored(lookup_keys.keep)
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return rows added (sign 1) and retracted (sign -1) after a version, or None if not derivable from patches."""
        later_epochs = [epoch for epoch in self.epochs.all() if epoch.number > version]
        patch_epochs = [
            epoch for epoch in later_epochs if epoch.kind is EpochKind.PATCH
        ]
        if not self.spec.tracks_changes or (
            later_epochs and len(patch_epochs) != later_epochs[-1].number - version
        ):
            return None
        patches_df = self._scan(patch_epochs)
        return patches_df.filter(F.col(SIGN_COLUMN) != TOMBSTONE).drop(EPOCH_COLUMN)

    def create_if_missing(self) -> None:
        """Create an empty table if none exists, so readers can start before the first rows arrive."""
        if not self.version():
            self.replace(empty_frame(self.spark, self._columns))

    def replace(self, rows: DataFrame, source_version: int = 0) -> None:
        """Overwrite the table with the given rows."""
        self._write(self._signed(rows, LIVE), EpochKind.FULL, source_version)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, source_version: int = 0
    ) -> None:
        """Delete the given keys and insert `rows` in their place.

        A key may be null and may have several rows. `changes_since` reports a deleted key as one row with
        sign -1 that contains only the key.
        """
        retractions_df = keys.select(*self.spec.keys).withColumn(
            SIGN_COLUMN, F.lit(REPLACED)
        )
        self._patch(
            self._signed(rows, LIVE).unionByName(
                retractions_df, allowMissingColumns=True
            ),
            source_version,
        )

    def sync(self, rows: DataFrame) -> None:
        """Sync the table with `rows`, writing only inserts, updates and deletes. Keys must be unique."""
        if not self.version():
            self.replace(rows)
            return
        combined_df = self._signed(rows, LIVE).unionByName(
            self._signed(self.read(), REPLACED)
        )
        diff_df = combined_df.groupBy(*self._columns).agg(
            F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN)
        )
        self._patch(diff_df.filter(F.col(SIGN_COLUMN) != 0))

    def merge(
        self,
        changes: DataFrame,
        dedup_policy: DeduplicationPolicy,
        finish: Transform = unchanged,
        deleted: Column | None = None,
        is_stored: bool = False,
    ) -> None:
        """Upsert or delete each key whose top-ranked change outranks its stored row.

        `finish` maps the deduplicated changes to the table's schema. A change that then matches `deleted`
        leaves a tombstone with only its key and rank, so a stale replay cannot restore the key.
        Merges are idempotent and order-independent. Keys must not be null.

        Set `is_stored` if the changes are cheap to re-read. The initial load of an empty table then takes a
        single range-partitioning shuffle, unless a skewed key's changes have to be deduplicated first.
        """
        is_initial_load = not any(epoch.row_count for epoch in self.epochs.current())
        range_partitioned = (
            is_initial_load
            and is_stored
            and not has_skewed_key(changes, self.spec.keys)
        )
        deduped_df = finish(
            dedup_policy.winners(
                changes.repartitionByRange(*self.spec.keys)
                if range_partitioned
                else changes
            )
        )
        incoming_df = (
            self._signed(deduped_df, LIVE)
            if deleted is None
            else self._marked(deduped_df, dedup_policy, deleted)
        )
        if is_initial_load:
            self._add(
                incoming_df,
                Epoch(self.version() + 1, EpochKind.FULL, 0),
                range_partitioned,
            )
            return
        changed_keys = KeySet(changes.select(*self.spec.keys))
        if not changed_keys.is_empty():
            self._patch(
                self._updates(
                    incoming_df, self._of_keys(changed_keys.narrow), dedup_policy
                )
            )

    def compact(self) -> None:
        """Write a snapshot, which is the cheapest form to read. Safe to run concurrently with the writer."""
        current = self.epochs.current()
        if len(current) > 1:
            self._add(
                self._as_of(current), current[-1]._replace(kind=EpochKind.SNAPSHOT)
            )

    def _signed(self, rows: DataFrame, sign: int | Column) -> DataFrame:
        schema = self.spec.columns or {}
        casts = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        ]
        signed_df = rows.withColumn(SIGN_COLUMN, F.lit(sign))
        return signed_df.selectExpr(*casts, SIGN_COLUMN) if casts else signed_df

    def _marked(
        self, rows: DataFrame, dedup_policy: DeduplicationPolicy, deleted: Column
    ) -> DataFrame:
        """Convert rows matching `deleted` to tombstones and mark the rest as live."""
        signed_df = self._signed(rows, F.when(deleted, TOMBSTONE).otherwise(LIVE))
        tombstone_cols = {*dedup_policy.keys, *dedup_policy.order}
        select_exprs = [
            (
                f"`{name}`"
                if name in tombstone_cols
                else f"IF({SIGN_COLUMN} = {LIVE}, `{name}`, NULL) AS `{name}`"
            )
            for name in self._columns
        ]
        return signed_df.selectExpr(*select_exprs, SIGN_COLUMN)

    def _updates(
        self,
        incoming_df: DataFrame,
        stored_df: DataFrame,
        dedup_policy: DeduplicationPolicy,
    ) -> DataFrame:
        """Return the incoming rows that outrank the stored ones, plus retractions if changes are tracked.

        The join reuses the key partitioning from deduplicating the changes. Unless changes
        are tracked, it reads only keys and ranks from the table.
        """
        retraction = F.when(
            F.col(SIGN_COLUMN) == LIVE,
            F.struct(*self._columns, F.lit(REPLACED).alias(SIGN_COLUMN)),
        )
        existing_df = prevent_broadcast(
            stored_df.select(
                *self.spec.keys,
                *alias_columns(_rank=dedup_policy.rank(), _replaced=retraction),
            )
        )
        updates_df = incoming_df.join(existing_df, list(self.spec.keys), "left").filter(
            dedup_policy.outranks(F.col("_rank"))
        )
        if not self.spec.tracks_changes:
            return updates_df.select(*incoming_df.columns)
        update_and_retraction = F.array(F.struct(*incoming_df.columns), "_replaced")
        return updates_df.select(F.inline(update_and_retraction)).filter(
            F.col(SIGN_COLUMN).isNotNull()
        )

    def _scan(self, epochs: Sequence[Epoch]) -> DataFrame:
        columns = {**self._columns, SIGN_COLUMN: "int", EPOCH_COLUMN: "string"}
        if not epochs:
            return empty_frame(self.spark, columns)
        reader = self.spark.read.option("basePath", self.path).schema(to_ddl(columns))
        df = reader.parquet(*map(self.epochs.folder, epochs))
        return df.selectExpr(*columns) if self.spec.partition_by else df

    def _stored(self, prefilter: Transform = unchanged) -> DataFrame:
        """Return live rows and tombstones, applying `prefilter` before any shuffle."""
        return self._as_of(self.epochs.current(), prefilter)

    def _as_of(
        self, current: Sequence[Epoch], prefilter: Transform = unchanged
    ) -> DataFrame:
        df = prefilter(self._scan(current[:1]))
        if len(current) > 1:
            patches_df = self._scan(current[1:])
            patch_row_count = sum(epoch.row_count for epoch in current[1:])
            patched_keys = KeySet(patches_df.select(*self.spec.keys), patch_row_count)
            df = patched_keys.drop(df).unionByName(prefilter(self._newest(patches_df)))
        return df.filter(F.col(SIGN_COLUMN) != REPLACED).drop(EPOCH_COLUMN)

    def _of_keys(self, key_filter: Transform) -> DataFrame:
        """Like `_stored`, but for a filter on key columns, which avoids reading the other patched keys."""
        current = self.epochs.current()
        df = key_filter(self._scan(current))
        latest_df = self._newest(df) if len(current) > 1 else df
        return latest_df.filter(F.col(SIGN_COLUMN) != REPLACED).drop(EPOCH_COLUMN)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return each key's rows from the latest epoch that contains the key."""
        epoch_rank = F.rank().over(
            Window.partitionBy(*self.spec.keys).orderBy(F.desc(EPOCH_COLUMN))
        )
        return rows.withColumn("_age", epoch_rank).filter("_age = 1").drop("_age")

    def _patch(self, rows: DataFrame, source_version: int = 0) -> None:
        self._write(
            rows, EpochKind.PATCH if self.version() else EpochKind.FULL, source_version
        )
        base_epoch, *patches = self.epochs.current()
        read_cost = sum(OPENING_COST_ROWS + patch.row_count for patch in patches)
        if (
            len(patches) >= MAX_PATCHES
            and read_cost >= COMPACTION_RATIO * base_epoch.row_count
        ):
            self.compact()

    def _write(self, rows: DataFrame, kind: EpochKind, source_version: int = 0) -> None:
        self._add(rows, Epoch(self.version() + 1, kind, source_version))

    def _add(
        self, rows: DataFrame, epoch: Epoch, range_partitioned: bool = False
    ) -> None:
        partition_by = self.spec.partition_by
        sort_cols = [*partition_by, *self.spec.keys]
        if self.spec.keys and epoch.kind is not EpochKind.PATCH:
            # Give each file its own key range so later merges can skip files.
            rows = (
                rows.sortWithinPartitions(*sort_cols)
                if range_partitioned
                else rows.orderBy(*sort_cols)
            )
        elif sort_cols:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            rows = (
                rows.hint("rebalance", *partition_by) if partition_by else rows
            ).sortWithinPartitions(*sort_cols)
        self.epochs.add(
            rows,
            epoch,
            TableLayout(
                dict(rows.drop(SIGN_COLUMN).dtypes), self.spec.keys, partition_by
            ),
        )


def _filter_live_rows(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(F.col(SIGN_COLUMN) == LIVE).drop(SIGN_COLUMN)


def _with_removed_flag(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumn(IS_REMOVED_COLUMN, F.col(SIGN_COLUMN) != LIVE).drop(
        SIGN_COLUMN
    )
