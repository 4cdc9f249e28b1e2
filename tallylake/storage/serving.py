"""Publish lake tables to the serving store that dashboards read."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.relational import Location, RelationalTable
from tallylake.storage import folders
from tallylake.storage.table import TableSpec

# Empty marker file that distinguishes published output from an unrelated folder.
PUBLISHED_MARKER = "_PUBLISHED"


def publish(df: DataFrame, spec: TableSpec, target: Location) -> None:
    """Sync the target with `df`: create it if missing, upsert by key and delete keys absent from `df`.

    Readers see either the old or the new data, never a mix, and a failed publish is safe to rerun.
    """
    if isinstance(target, RelationalTable):
        _publish_relational(df.select(*spec.columns), spec.keys, target)
    else:
        publish_parquet(
            df.select(
                [F.col(name).cast(sql_type) for name, sql_type in spec.columns.items()]
            ),
            target,
        )


def publish_parquet(df: DataFrame, target: str) -> None:
    """Overwrite the target folder with `df` as plain Parquet files."""
    with publishing(df.sparkSession, target) as staging_path:
        df.write.parquet(staging_path)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that replaces the target if the block succeeds.

    The previous version is kept in the hidden folder `_NAME.versions` next to the target. The target is
    briefly missing between the two renames.
    """
    target = target.rstrip("/")
    existing_names = folders.list_names(spark, target)
    if existing_names and PUBLISHED_MARKER not in existing_names:
        raise ValueError(f"{target} holds something other than an earlier publication")
    parent, separator, name = target.rpartition("/")
    version_prefix = f"{parent}{separator}_{name}.versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{version_prefix}-staged"
    backup_path = f"{version_prefix}-replaced"
    try:
        yield staging_path
        folders.write_text(spark, f"{staging_path}/{PUBLISHED_MARKER}", "")
        if folders.exists(spark, target):
            folders.rename(spark, target, backup_path)
        folders.rename(spark, staging_path, target)
    except BaseException:
        if folders.exists(spark, backup_path) and not folders.exists(spark, target):
            folders.rename(spark, backup_path, target)
        folders.remove_temp_path(spark, staging_path)
        raise


def read_published(spark: SparkSession, spec: TableSpec, target: Location) -> DataFrame:
    """Read the data currently published to the target."""
    if isinstance(target, RelationalTable):
        return target.read(spark, spec.keys[0])
    return spark.read.parquet(target)


def build_sync_statements(
    target: str, staging_table: str, keys: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Build standard SQL that syncs `target` with `staging_table`, modifying only rows that differ.

    DISTINCT is needed because a retried task may have loaded its rows twice.
    """
    join_condition = " AND ".join(f"served.{key} = staged.{key}" for key in keys)
    value_cols = [name for name in columns if name not in keys]
    update_condition = " OR ".join(
        f"served.{name} IS DISTINCT FROM staged.{name}" for name in value_cols
    )
    assignments = ", ".join(f"{name} = staged.{name}" for name in value_cols)
    insert_values = ", ".join(f"staged.{name}" for name in columns)
    return [
        f"DELETE FROM {target} AS served"
        f" WHERE NOT EXISTS (SELECT 1 FROM {staging_table} AS staged WHERE {join_condition})",
        f"MERGE INTO {target} AS served USING (SELECT DISTINCT * FROM {staging_table}) AS staged ON {join_condition}"
        f" WHEN MATCHED AND ({update_condition}) THEN UPDATE SET {assignments}"
        f" WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({insert_values})",
    ]


def _publish_relational(
    df: DataFrame, keys: Sequence[str], target: RelationalTable
) -> None:
    """Load a per-run staging table in parallel, then merge it into the target in one transaction."""
    spark = df.sparkSession
    staging_table = replace(target, name=f"{target.name}_{uuid.uuid4().hex[:8]}")
    target.load(df.limit(0))
    try:
        staging_table.load(df)
        target.execute(
            spark,
            build_sync_statements(target.name, staging_table.name, keys, df.columns),
        )
    finally:
        staging_table.execute(spark, [f"DROP TABLE IF EXISTS {staging_table.name}"])
