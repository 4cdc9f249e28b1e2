"""Append-only Parquet logs that store each broker message exactly once."""

import json
import secrets
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.frames import Transform, empty_frame, alias_columns, unchanged
from tallylake.operators.joins import prevent_broadcast
from tallylake.schemas import Columns, to_ddl
from tallylake.sources.files import stream_parquet
from tallylake.storage import folders

OFFSETS_FOLDER = "_offsets"

# Partitions with at most this many incoming rows are rebalanced into a single file.
GATHERED_ROWS = 100_000

_OffsetRanges = dict[tuple, tuple[int, int]]


@dataclass(frozen=True)
class LogSpec:
    """A log's location in the lake, schema and partitioning. Partition columns come last in `columns`."""

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Extent:
    """Statistics that a log needs about an incoming batch.

    `lanes` lists each broker partition with its `low` and `high` offset. `large_partitions` lists the hash of
    each log partition with too many incoming rows to rebalance into a single file.
    """

    lanes: list[Row] = field(default_factory=list)
    large_partitions: list[int] = field(default_factory=list)


def compute_extents(
    df: DataFrame,
    group_key: Column,
    broker_partition_cols: Sequence[str],
    partition_by: Sequence[str],
) -> defaultdict[str, Extent]:
    """Compute an `Extent` per `group_key` value in a single pass. Values with no rows get an empty extent."""
    partition_hash = F.xxhash64(*partition_by) if partition_by else F.lit(0)
    offsets_df = df.select(
        *broker_partition_cols,
        "msg_offset",
        *alias_columns(share=group_key, partition=partition_hash),
    )
    stats_df = offsets_df.groupingSets(
        [["share", *broker_partition_cols], ["share", "partition"]],
        "share",
        *broker_partition_cols,
        "partition",
    ).agg(
        *alias_columns(
            low=F.min("msg_offset"), high=F.max("msg_offset"), row_count=F.count("*")
        ),
        (F.grouping("partition") == 1).alias("is_lane"),
    )
    extents = defaultdict(Extent)
    for row in stats_df.filter(
        F.col("is_lane") | (F.col("row_count") > GATHERED_ROWS)
    ).collect():
        if not row.is_lane:
            extents[row.share].large_partitions.append(row.partition)
        elif row.low is not None:
            extents[row.share].lanes.append(row)
    return extents


class MessageLog:
    """A plain Parquet folder whose rows are identified by broker partition and offset.

    Deduplicating by offset instead of batch ID makes appends idempotent, even after a partial
    write, under a new checkpoint, or when the broker's backlog overlaps the stored data.
    """

    def __init__(self, spark: SparkSession, path: str, spec: LogSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._lane = [
            name for name in ("topic", "msg_partition") if name in spec.columns
        ]
        self._own_offsets_file: str | None = None

    def read(self) -> DataFrame:
        """Read all rows using the declared schema. Columns missing from older files are null."""
        if not folders.exists(self.spark, self.path):
            return empty_frame(self.spark, self.spec.columns)
        return self.spark.read.schema(to_ddl(self.spec.columns)).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the log as a stream, which may start before the first row is written."""
        folders.make_folder(self.spark, self.path)
        return stream_parquet(self.spark, self.path, self.spec.columns)

    def append(
        self, df: DataFrame, finish: Transform = unchanged, extent: Extent | None = None
    ) -> None:
        """Append rows without deduplicating. Passing their `extent` avoids a counting pass.

        Small partitions are rebalanced into one file each. Large ones are written without a shuffle: most of
        a backlog has the same date, so shuffling by partition would send it all to one task.
        """
        partition_by = self.spec.partition_by
        is_large = self._in_large_partition(df, extent)
        output_df = finish(df if is_large is None else df.filter(~is_large)).hint(
            "rebalance", *partition_by
        )
        if is_large is not None:
            output_df = finish(df.filter(is_large)).unionByName(output_df)
        writer = output_df.write.mode("append").partitionBy(*partition_by)
        # Hadoop stages files by attempt ID, so reusing an ID would also commit a crashed write's files.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path)

    def append_new(
        self, df: DataFrame, finish: Transform = unchanged, extent: Extent | None = None
    ) -> None:
        """Append only the rows whose broker partition and offset are not already in the log.

        Before every append, the maximum offset of each broker partition is saved to an offsets file. A batch
        with only higher offsets, which is the normal case, does not scan the log at all, even after a
        restart. Any other batch reads the stored offsets only in the overlapping ranges, and shuffles only
        its rows in those ranges.

        `df` needs only its message position and partition columns. `finish` maps new rows to the log's schema.
        If `extent` is omitted, it is computed in a single pass.
        """
        extent = extent or self._extent(df)
        incoming_ranges = self._offset_ranges(extent)
        if not incoming_ranges:
            if not folders.list_names(self.spark, self.path):
                self.append(df, finish, extent)
            return
        version, max_offsets = self._highest_offsets()
        overlap_conditions = [
            self._in_lane(broker_partition)
            & F.col("msg_offset").between(low, min(high, max_offsets[broker_partition]))
            for broker_partition, (low, high) in incoming_ranges.items()
            if broker_partition in max_offsets and low <= max_offsets[broker_partition]
        ]
        if overlap_conditions:
            join_keys = [*self._lane, "msg_offset"]
            in_overlap = _any_of(overlap_conditions)
            stored_offsets_df = prevent_broadcast(
                self.read().filter(in_overlap).select(*join_keys).distinct()
            )
            new_df = df.filter(in_overlap).join(
                stored_offsets_df, join_keys, "left_anti"
            )
            df = df.filter(~in_overlap.eqNullSafe(True)).unionByName(new_df)
        updated_offsets = {
            key: max(high, max_offsets.get(key, high))
            for key, (_, high) in incoming_ranges.items()
        }
        self._note_offsets(version + 1, max_offsets | updated_offsets)
        self.append(df, finish, extent)

    def _in_large_partition(
        self, df: DataFrame, extent: Extent | None
    ) -> Column | None:
        """Return a predicate for partitions with over `GATHERED_ROWS` incoming rows, or None if there are none."""
        if not self.spec.partition_by:
            return None
        partition_hash = F.xxhash64(*self.spec.partition_by)
        if extent:
            large_partitions = extent.large_partitions
        else:
            large_partitions = [
                row[0]
                for row in df.groupBy(partition_hash)
                .count()
                .filter(F.col("count") > GATHERED_ROWS)
                .collect()
            ]
        return partition_hash.isin(large_partitions) if large_partitions else None

    def _in_lane(self, broker_partition: tuple) -> Column:
        return reduce(
            and_,
            [
                F.col(name) == value
                for name, value in zip(self._lane, broker_partition, strict=True)
            ],
        )

    def _highest_offsets(self) -> tuple[int, dict[tuple, int]]:
        """Return the latest offsets file's version and offsets. Scan the log if the file is missing or incomplete."""
        folder = f"{self.path}/{OFFSETS_FOLDER}"
        version = max(
            map(int, filter(str.isdigit, folders.list_names(self.spark, folder))),
            default=0,
        )
        if version:
            with suppress(json.JSONDecodeError):
                entries = json.loads(
                    folders.read_text(self.spark, f"{folder}/{version}")
                )
                return version, {tuple(key): high for *key, high in entries}
        stored_extent = (
            self._extent(self.read())
            if folders.list_names(self.spark, self.path)
            else Extent()
        )
        return version, {
            key: high for key, (_, high) in self._offset_ranges(stored_extent).items()
        }

    def _note_offsets(self, version: int, max_offsets: dict[tuple, int]) -> None:
        path = f"{self.path}/{OFFSETS_FOLDER}/{version}"
        folders.write_text(
            self.spark,
            path,
            json.dumps([[*key, high] for key, high in max_offsets.items()]),
        )
        if self._own_offsets_file:
            folders.remove_temp_path(self.spark, self._own_offsets_file)
        self._own_offsets_file = path

    def _extent(self, df: DataFrame) -> Extent:
        return compute_extents(df, F.lit(""), self._lane, self.spec.partition_by)[""]

    def _offset_ranges(self, extent: Extent) -> _OffsetRanges:
        return {
            tuple(row[name] for name in self._lane): (row.low, row.high)
            for row in extent.lanes
        }


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree, which stays shallow for thousands of broker partitions."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
