"""Load the initial snapshot of a relational table as CDC records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import (
    epoch_millis,
    format_instant,
    timestamp_literal,
    now,
)
from tallylake.operators.frames import alias_columns
from tallylake.schemas import (
    POSITION_COLUMNS,
    TIME,
    TRANSACTIONS,
    CapturedTable,
    to_cdc_type,
)
from tallylake.sources.files import require_columns
from tallylake.sources.relational import Location
from tallylake.storage.lake import Lake, read_source
from tallylake.storage.table import TableSpec


def snapshot_table_spec(table: CapturedTable) -> TableSpec:
    """Return the bronze snapshot spec. A separate table keeps reruns from overwriting streamed changes."""
    columns = {**table.change_columns, "event_date": "date"}
    return TableSpec(
        f"bronze/{table.name}_snapshot", columns, partition_by=("event_date",)
    )


def select_keyed_rows(df: DataFrame, table: CapturedTable) -> DataFrame:
    """Select the table's declared columns from source rows with a non-null key."""
    return require_columns(df, table.columns, f"the source of {table.name}").filter(
        F.col(table.key).isNotNull()
    )


def cast_to_cdc_columns(table: CapturedTable) -> dict[str, Column]:
    """Return expressions that cast the table's columns to the types the CDC connector emits."""
    return {
        name: (
            format_instant(F.col(name))
            if sql_type == TIME
            else F.col(name).cast(to_cdc_type(sql_type))
        )
        for name, sql_type in table.columns.items()
    }


def to_change_records(
    df: DataFrame, table: CapturedTable, taken_at: datetime
) -> DataFrame:
    """Convert distinct rows with a non-null key to snapshot read (`r`) records, using the CDC connector's types."""
    null_position_columns = {
        name: F.lit(None).cast(sql_type) for name, sql_type in POSITION_COLUMNS.items()
    }
    change_columns = alias_columns(
        **cast_to_cdc_columns(table),
        __op=F.lit("r"),
        __source_ts_ms=epoch_millis(timestamp_literal(taken_at)),
        **null_position_columns,
        ingested_at=now(),
        event_date=F.col(table.dated_by).cast("date"),
    )
    return select_keyed_rows(df, table).distinct().select(*change_columns)


def load_snapshot(
    source: Location,
    lake: Lake,
    taken_at: datetime,
    table: CapturedTable = TRANSACTIONS,
) -> DataFrame:
    """Write a snapshot of the source to bronze, overwriting any previous snapshot, and return the stored rows."""
    records = to_change_records(
        read_source(lake.spark, source, table.key), table, taken_at
    )
    return lake.store(snapshot_table_spec(table), records)
