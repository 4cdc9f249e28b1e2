"""Exact medians of groups that are too large to hold in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.sequences import add_window_aggregates, sum_before


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact `median` of an integer column for each group, ignoring nulls.

    Spark's built-in `median` keeps a group's values in memory. This uses a running sum that starts at minus
    the group size, on a null sentinel row that sorts first, and increases by two per value. The middle
    values are those where the sum reaches or leaves zero. For an even count, the two are averaged.
    """
    values = df.select(*keys, F.col(column).alias("value")).filter("value IS NOT NULL")
    weights = (
        values.select(*keys, F.expr("stack(2, value, 2, NULL, -1) AS (value, weight)"))
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    running_sums = add_window_aggregates(
        weights,
        keys,
        ["value"],
        sample_from=values,
        balance=sum_before(F.col("weight")),
    )
    middle_values = running_sums.filter(
        "value IS NOT NULL AND 0 BETWEEN balance AND balance + weight"
    )
    return middle_values.groupBy(*keys).agg(
        ((F.min("value") + F.max("value")).cast("double") / 2).alias("median")
    )
