"""Shared helpers for building operator jobs: corpus column selection, partitioning and checkpointing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallylake.storage.scratch import SavedResult, Scratch

# A checkpoint is never recomputed, so its shuffle files can be deleted immediately instead of at a later
# garbage collection. This stops a job's shuffle files from accumulating on the executors' disks.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's default is 64 MiB, and both the JVM and the Python worker keep several buffers of that size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text` for Python tasks, so other columns cannot interfere."""
    use_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def select_id_and_utf8_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for operators that decode the text, replacing invalid UTF-8 with U+FFFD."""
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def group_round_robin(rows: DataFrame, key_col: str) -> GroupedData:
    """Group by a column of consecutive integers, partitioning round-robin to avoid the skew of hash partitioning."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn(key_col, F.col(key_col).cast("int"))
        .repartitionById(n_partitions, key_col)
        .groupBy(key_col)
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each completed write."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


class CheckpointStore(Scratch):
    """Scratch space in the cluster's shared directory for jobs that shuffle full texts several times."""

    def save(self, rows: DataFrame, **metrics: Column) -> SavedResult:
        """Materialise the rows, delete their shuffle files and read the rows back."""
        with freeing_shuffles(self.spark):
            return super().save(rows, **metrics)


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Checkpoint rows and retain the files, because a lazily evaluated result will read them later."""
    return CheckpointStore(rows.sparkSession).save(rows).rows
