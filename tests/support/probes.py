"""Helpers for inspecting expressions, query plans and data files, and for injecting job failures."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.rows import frame


def evaluate_column_function(spark, column_fn, sql_type, values):
    """Apply a column function to each value and return the results in input order."""
    df = frame(spark, {"value": sql_type}, [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def get_physical_plan(rows):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def records(data_dir, table):
    """Read the rows of an extract as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_valid_records(data_dir):
    """Read exported transactions with non-null transaction and account IDs and an amount in the valid range."""
    return [
        row
        for row in records(data_dir, "bank_transactions")
        if None not in (row["transaction_id"], row["account_id"], row["amount"])
        and 0 < row["amount"] < 10**6
    ]


def list_data_files(directory):
    """Map each Parquet data file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def partitions(table_dir):
    """Return the names of the partition directories that contain a table's data files."""
    return {path.parent.name for path in list_data_files(table_dir)}


def delete_last_checkpoint_commit(job):
    """Delete the latest checkpoint commit to simulate a crash after the write, so the micro-batch is replayed."""
    commits_dir = Path(job.lake.checkpoint(job.name), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


def failing(rows):
    """Return a version of the DataFrame that raises an error on the executors when evaluated."""
    return rows.coalesce(1).filter(
        F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull()
    )
