"""Skew-resistant window functions over the ordered rows of each key.

A regular window sorts all rows of a key in one task. This module range-partitions skewed keys into
slices that are windowed independently, and one summary row per slice carries state across boundaries.
Sampling determines only the slice boundaries (cut points): every row is processed, and the result is
identical to that of a regular window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.operators.frames import cached
from tallylake.operators.joins import join_null_safe

# Session config: the average number of rows per slice.
SLICE_ROWS_SETTING = "spark.tallylake.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Limits the broadcast size. Inputs that would need more boundaries get larger slices instead.
MAX_CUTS = 200_000
# A key with fewer sampled boundaries than this is not worth slicing.
MIN_CUTS_PER_KEY = 5
# Fan-out of the boundary search tree, chosen so that three levels hold all boundaries.
CUTS_PER_NODE = 64


class WindowAggregate(NamedTuple):
    """A window function that can be computed per slice and merged across slices."""

    value: Column
    over: Callable[
        [str, WindowSpec], Column
    ]  # applies the function to a column over an ordered window
    summary: Callable[
        [str], Column
    ]  # computes the partial aggregate that other slices need
    combine: Callable[
        [Column, Column], Column
    ]  # merges the within-slice and cross-slice results


def last_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return WindowAggregate(
        value,
        lambda name, window: F.expr(f"lag({name}) IGNORE NULLS").over(window),
        lambda name: F.expr(
            f"max_by({name}, _position) FILTER (WHERE {name} IS NOT NULL)"
        ),
        F.coalesce,
    )


def first_after(value: Column) -> WindowAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return WindowAggregate(
        value,
        lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name: F.expr(
            f"min_by({name}, _position) FILTER (WHERE {name} IS NOT NULL)"
        ),
        F.coalesce,
    )


def max_before(value: Column) -> WindowAggregate:
    """Build a running maximum over strictly earlier rows. Requires a single integer order column."""
    return WindowAggregate(
        value,
        lambda name, window: F.max(name).over(_preceding_range_frame(window)),
        F.max,
        F.greatest,
    )


def sum_before(value: Column) -> WindowAggregate:
    """Build a running sum over strictly earlier rows (0 if none). Requires a single integer order column."""
    return WindowAggregate(
        value,
        lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_range_frame(window))
        ),
        F.sum,
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def preceding_row_count() -> WindowAggregate:
    """Build a count of preceding rows (a zero-based row number). Ties are broken arbitrarily."""
    return WindowAggregate(
        F.lit(1),
        lambda name, window: F.zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.sum,
        lambda local_count, offset: local_count + F.zeroifnull(offset),
    )


def _preceding_range_frame(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, -1)


def add_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, over a window partitioned by `keys` and sorted ascending by `order`.

    `sample_from` is a cheaper DataFrame with the key and order columns and a similar distribution of
    values, such as the input before deduplication.
    """
    columns = rows.columns
    rows = rows.withColumns({f"_{name}": agg.value for name, agg in aggregates.items()})
    boundaries = _sample_slice_boundaries(
        rows if sample_from is None else sample_from, keys, order
    )
    if boundaries is None:
        return rows.select(
            *columns,
            *_build_window_columns(
                aggregates, Window.partitionBy(*keys).orderBy(*order)
            ),
        )

    sliced_df = _assign_slice_ids(
        rows.withColumn("_position", F.struct(*order)), keys, boundaries
    )
    summaries = (
        sliced_df.filter("_is_sliced")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                agg.summary(f"_{name}").alias(f"_{name}")
                for name, agg in aggregates.items()
            ]
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_df = summaries.select(
        *keys,
        "_slice",
        *_build_window_columns(aggregates, cross_slice_window, prefix="_outside_"),
    )
    within_slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    within_slice_df = sliced_df.select(
        *columns, "_slice", *_build_window_columns(aggregates, within_slice_window)
    )
    return join_null_safe(
        within_slice_df, F.broadcast(cross_slice_df), [*keys, "_slice"], "left"
    ).select(
        *columns,
        *[
            agg.combine(F.col(name), F.col(f"_outside_{name}")).alias(name)
            for name, agg in aggregates.items()
        ],
    )


class _SliceBoundaries(NamedTuple):
    per_key: DataFrame  # one row per skewed key, with its sorted boundaries in `_cuts`
    most_per_key: int


def _build_window_columns(
    aggregates: dict[str, WindowAggregate], window: WindowSpec, prefix: str = ""
) -> list[Column]:
    return [
        agg.over(f"_{name}", window).alias(prefix + name)
        for name, agg in aggregates.items()
    ]


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Sample up to about `MAX_CUTS` boundaries and collect them so they stay the same across task retries."""
    spark = rows.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    with cached(
        rows.select(*keys, F.struct(*order).alias("_position")).sample(
            1 / rows_per_slice, seed=1
        )
    ) as sample_df:
        boundaries_df = (
            sample_df.sample(MAX_CUTS / max(sample_df.count(), MAX_CUTS), seed=2)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
            .filter(F.size("_cuts") >= MIN_CUTS_PER_KEY)
        )
        arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return _SliceBoundaries(
        spark.createDataFrame(arrow_table, boundaries_df.schema),
        max(len(boundaries) for boundaries in arrow_table["_cuts"]),
    )


def _assign_slice_ids(
    rows: DataFrame, keys: Sequence[str], boundaries: _SliceBoundaries
) -> DataFrame:
    """Set `_slice` to the number of the key's boundaries at or before each row, using one join per tree level."""
    indexed_boundaries = boundaries.per_key.select(
        *keys, F.posexplode("_cuts").alias("_number", "_cut")
    )
    strides = [1]
    while strides[0] * CUTS_PER_NODE < boundaries.most_per_key:
        strides.insert(0, strides[0] * CUTS_PER_NODE)

    rows = rows.withColumn("_slice", F.lit(0))
    for stride in strides:
        nodes = (
            indexed_boundaries.filter(f"(_number + 1) % {stride} = 0")
            .groupBy(
                *keys, F.expr(f"_number - _number % {stride * CUTS_PER_NODE} AS _slice")
            )
            .agg(F.collect_list("_cut").alias("_cuts"))
        )
        child_index = F.zeroifnull(
            F.array_size(
                F.filter("_cuts", lambda boundary: boundary <= F.col("_position"))
            )
        )
        rows = join_null_safe(
            rows.drop("_cuts"), F.broadcast(nodes), [*keys, "_slice"], "left"
        )
        rows = rows.withColumn("_slice", F.col("_slice") + stride * child_index)
    return rows.withColumn(
        "_is_sliced", F.expr("_slice > 0 OR _cuts IS NOT NULL")
    ).drop("_cuts")
