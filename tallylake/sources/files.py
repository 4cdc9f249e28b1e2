"""Parquet file streaming, and schema validation for any source."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import Columns, to_ddl
from tallylake.storage.folders import is_file

# Session config for the maximum input bytes per micro-batch. A larger backlog is split across batches.
BATCH_BYTES_SETTING = "spark.tallylake.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 1024**4


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: Columns,
    limit_batches: bool = True,
    **options: str,
) -> DataFrame:
    """Stream a single Parquet file, or a directory's files as they arrive, oldest first."""
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream.schema(to_ddl(columns)).options(**options)
    if limit_batches:
        batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def require_columns(df: DataFrame, columns: Columns, source_name: str) -> DataFrame:
    """Select the declared columns, or raise an error listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {sql_type}"
        for name, sql_type in columns.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{source_name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*columns)
