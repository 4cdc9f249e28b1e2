"""Detect schema drift between stored tables, over time, and against declared schemas."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_values import json_type
from tallylake.functions.times import epoch_millis, timestamp_literal
from tallylake.operators import cdc
from tallylake.operators.frames import alias_columns
from tallylake.schemas import CapturedTable


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, type and null count, computed in a single scan."""
    column_stats = [
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                position=F.lit(position),
                type=F.lit(sql_type),
                nulls=F.count_if(F.isnull(f"`{name}`")),
            )
        )
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compare_table_schemas(
    left_name: str, left: DataFrame, right_name: str, right: DataFrame
) -> DataFrame:
    """Compare two table schemas, labelling each column as the same, retyped or present on only one side."""

    def describe_with_prefix(prefix: str, df: DataFrame) -> DataFrame:
        return describe_columns(df).toDF(
            "column_name", f"{prefix}_position", f"{prefix}_type", f"{prefix}_nulls"
        )

    left_type = F.col(f"{left_name}_type")
    right_type = F.col(f"{right_name}_type")
    comparison = (
        F.when(right_type.isNull(), f"{left_name}_only")
        .when(left_type.isNull(), f"{right_name}_only")
        .when(left_type != right_type, "retyped")
        .otherwise("same")
    )
    joined = describe_with_prefix(left_name, left).join(
        describe_with_prefix(right_name, right), "column_name", "full"
    )
    return joined.withColumn("comparison", comparison)


def compare_period_schemas(
    messages: DataFrame, table: CapturedTable, changed_at: datetime
) -> DataFrame:
    """Compare the fields and JSON types of a table's row images before and since source time `changed_at`.

    Only non-null values are counted. Added fields are compatible with existing readers, while removed
    or retyped fields are breaking changes.
    """
    is_after = F.col("source_ts_ms") >= epoch_millis(timestamp_literal(changed_at))
    field_type_counts = (
        cdc.get_valid_changes(messages, [table])
        .select(
            is_after.alias("is_after"),
            F.explode(cdc.row_image()).alias("field_name", "value"),
        )
        .filter(~F.is_variant_null("value"))
        .groupBy("field_name", "is_after", json_type(F.col("value")).alias("json_type"))
        .count()
    )

    def count_occurrences(in_period: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(in_period, F.col("count"))))

    def collect_types(in_period: Column) -> Column:
        type_names = F.array_join(
            F.sort_array(F.collect_set(F.when(in_period, F.col("json_type")))), ","
        )
        return F.nullif(type_names, F.lit(""))

    is_after_col = F.col("is_after")
    difference = (
        F.when(F.col("before_count") == 0, "added")
        .when(F.col("after_count") == 0, "removed")
        .when(F.col("before_types") != F.col("after_types"), "retyped")
        .otherwise("same")
    )
    return (
        field_type_counts.groupBy("field_name")
        .agg(
            *alias_columns(
                before_count=count_occurrences(~is_after_col),
                after_count=count_occurrences(is_after_col),
                before_types=collect_types(~is_after_col),
                after_types=collect_types(is_after_col),
            )
        )
        .withColumn("difference", difference)
        .withColumn("is_breaking", F.col("difference").isin("removed", "retyped"))
    )


def count_undeclared_fields(
    messages: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Count occurrences of each undeclared field per topic, with its first and last source timestamps.

    Also supports streaming input, where the aggregation state is one small row per field.
    """
    undeclared_fields = F.coalesce(
        *[
            F.when(F.col("topic") == table.topic, cdc.row_image(without=table.columns))
            for table in tables
        ]
    )
    return (
        cdc.get_valid_changes(messages, tables)
        .select(
            "topic",
            "source_ts_ms",
            F.explode(undeclared_fields).alias("field_name", "value"),
        )
        .groupBy("topic", "field_name")
        .agg(
            *alias_columns(
                message_count=F.count("*"),
                filled_count=F.count_if(~F.is_variant_null("value")),
                first_source_ts_ms=F.min("source_ts_ms"),
                last_source_ts_ms=F.max("source_ts_ms"),
            )
        )
    )
