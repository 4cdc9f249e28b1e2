"""Helpers for increasing parallelism when cores are underutilized."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Keeps a small micro-batch on a large cluster from turning into thousands of near-empty tasks.
_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Exceptions are raised only after all actions finish. The threads inherit the caller's job group, so
    stopping a stream also cancels the writes of its current batch.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_underutilized(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a high-cardinality key before expensive work if under half the cores would be used.

    Large inputs already have enough partitions and are not shuffled. Streams are skipped: their size is unknown.
    """
    if df.isStreaming:
        return df
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_partitions * _MAX_CONCURRENT_ACTIONS), key)
        if 0 < num_partitions < num_cores / 2
        else df
    )
