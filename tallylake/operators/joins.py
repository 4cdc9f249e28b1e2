"""Join helpers for very large inputs and heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.storage.scratch import Scratch

# Session config: the maximum estimated size, in bytes, of a key set that can be broadcast.
BROADCAST_BYTES_SETTING = "spark.tallylake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

# Session config: the target number of rows of a skewed key to join in one task.
SALT_BUCKET_ROWS_SETTING = "spark.tallylake.lotRows"
DEFAULT_SALT_BUCKET_ROWS = 1_000_000
_NUM_HASH_BUCKETS = 2**14

# Size of one value in a join's hash table, excluding string contents.
_BYTES_PER_VALUE = 48
_INTEGER_TYPES = ("int", "bigint")
_RANGED_TYPES = (*_INTEGER_TYPES, "date", "timestamp_ntz")
# Maximum number of range predicates per column pushed down to a scan for data skipping.
MAX_RANGES = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for this side, regardless of Spark's size estimate.

    Spark estimates a narrow projection of a wide table as a fraction of its compressed file size. Millions
    of keys can then be estimated at a few megabytes, and their hash table built in one JVM's memory.
    """
    return rows.hint("merge")


def join_aggregated(
    rows: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to one that was just aggregated by the join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
    join would reuse the aggregate's partitioning without one, leaving a skewed key in a single task;
    rebalancing the small side restores the shuffle.
    """
    return rows.join(aggregated_df.hint("rebalance"), on, how)


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, enough for an overall top `n` whichever keys a later join drops.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so no task sends more per key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .drop("_place")
    )


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a key may have too many rows for one task. Keys in one hash bucket are counted together."""
    counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))).count()
    return not counts.filter(
        F.col("count") > _get_salt_bucket_rows(rows.sparkSession)
    ).isEmpty()


def _get_salt_bucket_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SALT_BUCKET_ROWS_SETTING, str(DEFAULT_SALT_BUCKET_ROWS)))


class SkewedKeys:
    """Detects key values with too many rows for one task and salts them in joins.

    Rows are counted once, reading only the key column. The number of keys that exceed an even share of
    the rows is bounded by the shuffle partition count, so at most that many are collected and broadcast.
    """

    def __init__(
        self, rows: DataFrame, key: str, rows_per_bucket: int | None = None
    ) -> None:
        spark = rows.sparkSession
        rows_per_bucket = rows_per_bucket or _get_salt_bucket_rows(spark)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_counts = (
            rows.groupBy(key)
            .agg(F.ceil(F.count("*") / rows_per_bucket).alias("_lots"))
            .filter("_lots > 1")
        )
        most_skewed = bucket_counts.orderBy(F.desc("_lots")).limit(num_partitions)
        self.key = key
        self._lots = most_skewed.withColumn(
            "_lots", F.least("_lots", F.lit(num_partitions))
        ).toArrow()

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join on the key, with the same result as a regular join.

        Rows with a skewed key are salted with a hash of all their columns, which is deterministic across
        task retries. The key's few rows in `lookup_df` are replicated to every salt bucket.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"only inner and left joins can be spread, not {how}")
        if not len(self._lots):
            return rows.join(lookup_df, self.key, how)
        skewed_keys = F.broadcast(rows.sparkSession.createDataFrame(self._lots))
        num_buckets = F.ifnull("_lots", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                join_null_safe(df, skewed_keys, [self.key], "left")
                .withColumn("_lot", salt)
                .drop("_lots")
            )

        salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_buckets))
        replicated_df = add_salt(
            lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_df, [self.key, "_lot"], how).drop("_lot")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to one with few rows per key, salting skewed keys. `rows` is read twice."""
    return SkewedKeys(rows, on).join(rows, lookup_df, how)


class KeySet:
    """A set of keys for filtering a much larger table with a semi join or an anti join.

    The set's statistics are computed once. A small set is broadcast to avoid shuffling the table; otherwise
    the join shuffles as usual. Its value ranges are pushed down to the table scan to skip row groups and
    pages, so one old key among many new ones does not force a scan of everything in between.
    `values` is read more than once and should be cheap to compute. Passing its `row_count`, if
    known, can avoid computing the statistics.
    """

    def __init__(self, values: DataFrame, row_count: int | None = None) -> None:
        self.values = values
        self._row_count = row_count
        self._types = dict(values.dtypes)

    @classmethod
    def save(
        cls, scratch: Scratch, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, KeySet]:
        """Materialize expensive rows and return them with their key set, collecting its stats in the same pass."""
        column_types = dict(rows.dtypes)
        saved = scratch.save(
            rows,
            keys=_size_and_range_stats({name: column_types[name] for name in keys}),
        )
        key_set = cls(saved.rows.select(*keys))
        key_set._measures = saved.measures["keys"]
        return saved.rows, key_set

    def is_empty(self) -> bool:
        """Return whether the set has no keys."""
        return not self._bytes

    def is_small(self) -> bool:
        """Return whether the set is small enough to broadcast."""
        max_bytes = self.values.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self._bytes <= int(max_bytes)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are in the set."""
        return join_null_safe(
            self._in_range(rows), self._join_side(), list(self._types), "left_semi"
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows by key without a shuffle. Unmatched rows may remain if the set cannot be broadcast."""
        return self.keep(rows) if self.is_small() else self._in_range(rows)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the set."""
        return join_null_safe(rows, self._join_side(), list(self._types), "left_anti")

    @cached_property
    def _measures(self) -> Row:
        return self.values.select(_size_and_range_stats(self._types)).first()[0]

    @property
    def _bytes(self) -> int:
        if self._row_count is None or "string" in self._types.values():
            return self._measures["bytes"] or 0
        return self._row_count * len(self._types) * _BYTES_PER_VALUE

    def _join_side(self) -> DataFrame:
        return (
            F.broadcast(self.values)
            if self.is_small()
            else prevent_broadcast(self.values.distinct())
        )

    def _in_range(self, rows: DataFrame) -> DataFrame:
        if self.is_empty():
            return rows.filter("FALSE")
        for name, sql_type in self._types.items():
            if sql_type in _RANGED_TYPES:
                low, high, has_null = self._measures[f"range_{name}"]
                in_range = F.col(name).between(
                    F.lit(low).cast(sql_type), F.lit(high).cast(sql_type)
                )
                in_range &= self._clusters.get(name, F.lit(True))
                rows = rows.filter(in_range | F.isnull(name) if has_null else in_range)
        return rows

    @cached_property
    def _clusters(self) -> dict[str, Column]:
        """Fine-grained range filters per integer column, if the set is small enough to broadcast."""
        integer_columns = [
            name for name, sql_type in self._types.items() if sql_type in _INTEGER_TYPES
        ]
        if not integer_columns or not self.is_small():
            return {}
        values = self.values.select(*integer_columns).toArrow()
        distinct = {
            name: np.unique(values[name].drop_null().to_numpy())
            for name in integer_columns
        }
        return {
            name: _build_range_filter(name, distinct[name])
            for name in integer_columns
            if len(distinct[name])
        }


def _build_range_filter(column: str, values: np.ndarray) -> Column:
    """Build a filter of up to `MAX_RANGES` ranges covering the sorted integers, split at the widest gaps."""
    gap_indices = np.sort(np.argsort(-np.diff(values.astype(float)))[: MAX_RANGES - 1])
    ranges = zip(
        values[np.append(0, gap_indices + 1)],
        values[np.append(gap_indices, -1)],
        strict=True,
    )
    return F.expr(
        " OR ".join(
            f"(`{column}` >= {low} AND `{column}` <= {high})" for low, high in ranges
        )
    )


def _size_and_range_stats(column_types: dict[str, str]) -> Column:
    """Build an aggregate of the columns' estimated size and ranges. Bounds are strings to support any year."""
    size_exprs = [str(_BYTES_PER_VALUE * len(column_types))]
    size_exprs += [
        f"coalesce(octet_length(`{name}`), 0)"
        for name in column_types
        if column_types[name] == "string"
    ]
    fields = [f"sum({' + '.join(size_exprs)}) AS bytes"]
    fields += [
        f"struct(string(min(`{name}`)), string(max(`{name}`)), any(`{name}` IS NULL)) AS `range_{name}`"
        for name in column_types
        if column_types[name] in _RANGED_TYPES
    ]
    return F.expr(f"struct({', '.join(fields)})")
