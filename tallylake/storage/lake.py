"""Access to the tables, logs, models and streaming checkpoints under a lake's root directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.relational import Location, RelationalTable
from tallylake.storage import folders
from tallylake.storage.epochs import EpochStore, TableNotFoundError
from tallylake.storage.log import LogSpec, MessageLog
from tallylake.storage.scratch import new_scratch_path
from tallylake.storage.serving import publish_parquet
from tallylake.storage.table import Table, TableSpec


@dataclass(frozen=True)
class Lake:
    """A data lake under `root`, on a file system shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table defined by `spec`, which may not exist yet."""
        return Table(self.spark, self.path(spec.name), spec)

    def log(self, spec: LogSpec) -> MessageLog:
        """Return a handle to the log defined by `spec`, which may not exist yet."""
        return MessageLog(self.spark, self.path(spec.name), spec)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")

    def new_model_path(self, model_name: str) -> str:
        """Return a path for a new model version. Earlier versions are kept, and paths sort chronologically."""
        return self.path(f"models/{model_name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a table's contents and read them back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as plain Parquet for external consumers and read it back."""
        publish_parquet(df, self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path`, detecting whether it is a tallylake table, a Delta table or plain Parquet.

    Delta tables require the Delta Lake package.
    """
    try:
        if EpochStore(spark, path).all():
            return Table.at(spark, path).read()
        is_delta = folders.exists(spark, f"{path}/_delta_log")
        return spark.read.format("delta" if is_delta else "parquet").load(path)
    except (PySparkException, Py4JJavaError) as error:
        raise TableNotFoundError(
            f"cannot read a table at {path}: {str(error).splitlines()[0]}"
        ) from error


def read_source(spark: SparkSession, source: Location, key: str) -> DataFrame:
    """Read a source table over JDBC, range-partitioned on `key`, or from a file path."""
    return (
        source.read(spark, key)
        if isinstance(source, RelationalTable)
        else open_table(spark, source)
    )
