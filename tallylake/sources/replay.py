"""Replay a stored log as a stream, in arrival order and with pauses.

The files of a stored log are unordered, but watermarking requires arrival order and simulating a
restart requires a stopping point.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import timestamp_literal, time_bucket_index
from tallylake.sources.files import stream_parquet
from tallylake.storage import folders
from tallylake.storage.scratch import Scratch


def split_by_arrival_time(
    log_df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split the log into consecutive periods by arrival time. Each cutoff starts a new period."""
    return [
        log_df.filter(condition)
        for condition in _period_conditions(arrival_col, cutoffs)
    ]


def replay(
    log_df: DataFrame, arrival_col: str, pause_times: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split the log at `pause_times` and yield the same stream after adding each non-empty period to it.

    Run the consumer to completion on each yielded stream. The log is read only once.
    """
    part_index = F.coalesce(
        *[
            F.when(condition, index)
            for index, condition in enumerate(
                _period_conditions(arrival_col, pause_times)
            )
        ]
    )
    return _replay_parts(log_df, part_index, limit_batches=True)


def replay_in_order(
    log_df: DataFrame, arrival_col: str, interval: timedelta
) -> Iterator[DataFrame]:
    """Replay the log for a watermarked consumer: one micro-batch per arrival interval, regardless of size."""
    return _replay_parts(
        log_df, time_bucket_index(F.col(arrival_col), interval), limit_batches=False
    )


def _replay_parts(
    log_df: DataFrame, part_index: Column, limit_batches: bool
) -> Iterator[DataFrame]:
    spark = log_df.sparkSession
    with Scratch(spark) as scratch:
        staging_dir = f"{scratch.folder}/waiting"
        input_dir = f"{scratch.folder}/inbox"
        log_df.withColumn("part", part_index).write.partitionBy("part").parquet(
            staging_dir
        )
        partition_values = [
            name.removeprefix("part=")
            for name in folders.list_names(spark, staging_dir)
        ]
        folders.make_folder(spark, input_dir)
        for index in sorted(map(int, filter(str.isdigit, partition_values))):
            folders.rename(spark, f"{staging_dir}/part={index}", f"{input_dir}/{index}")
            yield stream_parquet(
                spark, f"{input_dir}/*", dict(log_df.dtypes), limit_batches
            )


def _period_conditions(arrival_col: str, cutoffs: Sequence[datetime]) -> list[Column]:
    arrival_time = F.col(arrival_col)
    unbounded = F.lit(True)
    return [
        (arrival_time >= timestamp_literal(start) if start else unbounded)
        & (arrival_time < timestamp_literal(end) if end else unbounded)
        for start, end in pairwise([None, *sorted(cutoffs), None])
    ]
