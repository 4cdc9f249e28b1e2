"""Intermediate results materialized as Parquet in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallylake.storage.folders import remove_temp_path

# Key lookups read whole Parquet pages, so keep pages small.
PAGE_ROWS = 1_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tallylake-{uuid.uuid4().hex}"


def write_measured(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **measures: Column
) -> dict[str, Any]:
    """Write a new Parquet folder and return `row_count` and the given aggregates, observed in the same pass."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in measures.items()]
    observed_df = rows.observe(
        observation, F.expr("count(*) AS row_count"), *metric_cols
    )
    observed_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get


class SavedResult(NamedTuple):
    """A result read back from scratch space, with the metrics observed while writing it."""

    rows: DataFrame
    path: str
    row_count: int
    measures: dict[str, Any]


class Scratch:
    """A private folder for intermediate results, removed on exit when used as a context manager.

    Saving truncates the lineage and gives the optimizer accurate size statistics, so it broadcasts
    results under the broadcast threshold and can split skewed joins on larger ones.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        remove_temp_path(self.spark, self.folder)

    def save(self, rows: DataFrame, **measures: Column) -> SavedResult:
        """Materialize the rows as Parquet and read them back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        metrics = write_measured(rows, path, **measures)
        return SavedResult(
            self.spark.read.schema(rows.schema).parquet(path),
            path,
            metrics["row_count"],
            metrics,
        )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize the rows in scratch space. The files are kept because the result reads them lazily."""
    return Scratch(rows.sparkSession).save(rows).rows
