"""Additive schema evolution: new columns are applied on read, without rewriting old bronze files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_values import json_type, extract_object_fields
from tallylake.functions.risk import device_fingerprint
from tallylake.operators.cdc import added_column_value, in_source_types, uses_default
from tallylake.operators.frames import alias_columns
from tallylake.plans.bronze.landing import bronze_log_spec
from tallylake.schemas import CapturedTable
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec

FINGERPRINTED = TableSpec("silver/transactions_fingerprinted")


def read_with_evolved_schema(lake: Lake, table: CapturedTable) -> DataFrame:
    """Read a bronze log with the table's current schema, regardless of each row's schema version.

    A row that predates a column takes its value from `extra_fields`, where ingestion stores undeclared
    fields, falling back to the column's default. Later rows keep their stored values, including nulls.
    """
    row_schema_version = F.coalesce("schema_version", F.lit(1))
    extra_fields = _parse_extra_fields()
    evolved_columns, defaulted_names = {}, []
    for version, column in enumerate(table.added_columns, start=2):
        predates_column = row_schema_version < version
        name = column.name
        evolved_columns[name] = F.when(
            predates_column, added_column_value(extra_fields, column)
        ).otherwise(F.col(name))
        is_defaulted = F.array_contains("defaulted_columns", name) | (
            predates_column & uses_default(extra_fields, column)
        )
        defaulted_names.append(F.when(is_defaulted, name))
    evolved_columns["defaulted_columns"] = F.array_compact(
        F.array(*defaulted_names).cast("array<string>")
    )
    return lake.log(bronze_log_spec(table)).read().withColumns(evolved_columns)


def compute_column_conformance(lake: Lake, table: CapturedTable) -> DataFrame:
    """Count the non-null, defaulted and rejected values for each declared column of a bronze log.

    A value is rejected if it has the wrong JSON type, is an unparseable timestamp or does not fit its numeric type.
    """
    presence_flags = [
        F.isnotnull(name) | json_type(F.col("_kept")[name]).isNotNull()
        for name in table.columns
    ]
    bronze = (
        read_with_evolved_schema(lake, table)
        .withColumn("_kept", _parse_extra_fields())
        .withColumn("_sent", F.array(*presence_flags))
    )
    column_stats = [
        F.struct(
            *alias_columns(
                table_name=F.lit(table.name),
                column_name=F.lit(name),
                row_count=F.count("*"),
                filled_count=F.count(name),
                defaulted_count=F.count_if(F.array_contains("defaulted_columns", name)),
                rejected_count=F.count_if(F.col("_sent")[index] & F.isnull(name)),
            )
        )
        for index, name in enumerate(table.columns)
    ]
    return (
        in_source_types(bronze, table)
        .agg(F.array(*column_stats).alias("counts"))
        .select(F.inline("counts"))
    )


def _parse_extra_fields() -> Column:
    return extract_object_fields(F.try_parse_json("extra_fields"))


def backfill_fingerprints(transactions: DataFrame) -> DataFrame:
    """Backfill missing device fingerprints from the IP address, flagging those rows with `was_filled`."""
    existing_fingerprint = F.col("device_fingerprint")
    ip_address = F.col("ip_address")
    backfill_columns = {
        "device_fingerprint": F.coalesce(
            existing_fingerprint, device_fingerprint(ip_address)
        ),
        "was_filled": existing_fingerprint.isNull() & ip_address.isNotNull(),
    }
    return transactions.withColumns(backfill_columns)
