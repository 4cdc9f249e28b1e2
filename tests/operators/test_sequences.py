import random
import statistics

import pytest
from pyspark.sql import functions as F

from tallylake.operators import sequences
from tallylake.operators.medians import exact_median
from tallylake.operators.sequences import (
    SLICE_ROWS_SETTING,
    first_after,
    last_before,
    add_window_aggregates,
    max_before,
    sum_before,
)
from tests.support.compare import to_sorted_tuples
from tests.support.probes import get_physical_plan
from tests.support.rows import frame

COLUMNS = {"key": "string", "place": "bigint", "value": "bigint"}


def make_skewed_rows():
    """Generate rows with a hot key, a null key, a rare key and long runs of null values."""
    rng = random.Random(3)
    keys = rng.choices(["busy", None, "rare"], [30, 10, 1], k=400)
    values = [rng.randrange(-9, 9) if rng.random() < 0.15 else None for _ in keys]
    return list(zip(keys, rng.sample(range(-500, 500), 400), values, strict=True))


def collect_neighbor_values(spark, rows):
    value = F.col("value")
    window_funcs = {
        "last": last_before,
        "next": first_after,
        "max": max_before,
        "sum": sum_before,
    }
    aggregates = {name: func(value) for name, func in window_funcs.items()}
    return set(
        to_sorted_tuples(
            add_window_aggregates(
                frame(spark, COLUMNS, rows), ["key"], ["place"], **aggregates
            )
        )
    )


def brute_force_neighbor_values(rows):
    non_null_rows = sorted(
        (row for row in rows if row[2] is not None), key=lambda row: row[1]
    )
    for key, position, value in rows:
        preceding = [
            row[2] for row in non_null_rows if row[0] == key and row[1] < position
        ]
        following = [
            row[2] for row in non_null_rows if row[0] == key and row[1] > position
        ]
        neighbors = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        yield key, position, value, *neighbors, max(preceding, default=None), sum(
            preceding
        )


@pytest.mark.parametrize("slice_rows", [1, 7, 10**6])
def test_slicing_does_not_change_the_result(configured, slice_rows):
    rows = make_skewed_rows()
    assert collect_neighbor_values(
        configured({SLICE_ROWS_SETTING: slice_rows}), rows
    ) == set(brute_force_neighbor_values(rows))


def test_preserves_all_rows_when_split_point_limit_is_reached(configured, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_CUTS", 3 * sequences.MIN_CUTS_PER_KEY)
    rows = make_skewed_rows()
    assert collect_neighbor_values(configured({SLICE_ROWS_SETTING: 1}), rows) == set(
        brute_force_neighbor_values(rows)
    )


def test_single_key_is_distributed_across_partitions(configured):
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = (
        configured({SLICE_ROWS_SETTING: 50, **settings})
        .range(10_000)
        .withColumn("key", F.col("id") * 0)
    )
    windowed_df = add_window_aggregates(
        df, ["key"], ["id"], previous=last_before(F.col("id"))
    )
    partition_counts = windowed_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous").alias("rows")
    )
    sizes = [size for (size,) in to_sorted_tuples(partition_counts, "rows")]
    assert sum(sizes) == 9_999
    assert max(sizes) < 2_500


@pytest.mark.parametrize("slice_rows", [2, 10**6])
def test_medians_are_exact(configured, slice_rows):
    rng = random.Random(4)
    groups = {
        "one": [5],
        "two": [1, 2],
        "tied": [7, 7, 7, 9],
        "odd": [rng.randrange(-20, 20) for _ in range(101)],
        None: [rng.randrange(10**12) for _ in range(100)],
    }
    rows = [
        (key, 0, value) for key, values in groups.items() for value in (*values, None)
    ]
    values = frame(
        configured({SLICE_ROWS_SETTING: slice_rows}),
        COLUMNS,
        [*rows, ("nulls", 0, None)],
    )
    medians = dict(to_sorted_tuples(exact_median(values, ["key"], "value")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_key_with_100k_split_points_has_small_plan_and_exact_result(configured):
    df = (
        configured({SLICE_ROWS_SETTING: 3})
        .range(300_000)
        .withColumn("key", F.col("id") * 0)
    )
    windowed_df = add_window_aggregates(
        df,
        ["key"],
        ["id"],
        previous=last_before(F.col("id")),
        place=sequences.preceding_row_count(),
    )
    assert get_physical_plan(windowed_df).count(") BroadcastHashJoin") <= 7
    assert (
        windowed_df.filter("place = id AND previous <=> nullif(id - 1, -1)").count()
        == 300_000
    )
