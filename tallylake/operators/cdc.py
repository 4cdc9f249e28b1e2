"""Parsing and routing of change data capture (CDC) messages.

The message body is the top-level JSON object, or its `payload` when the message embeds a schema. A body
with an `op` field is an envelope: `source` holds the change metadata and the row image is `after`, or
`before` for a delete. Any other body is flat: the row image plus `__`-prefixed metadata fields.

Each message is parsed once, in the JVM, and malformed content never fails the job.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_values import (
    fields_to_json,
    parse_framed_json,
    extract_framed_object,
    extract_object_fields,
    extract_typed_value,
)
from tallylake.functions.times import parse_instant
from tallylake.operators.frames import pushdown_barrier, alias_columns
from tallylake.operators.parallel import repartition_if_underutilized
from tallylake.schemas import OPERATIONS, TIME, AddedColumn, CapturedTable, to_cdc_type

# CDC metadata fields in a flat message, which are not part of the row image.
FLAT_METADATA = ("__op", "__source_ts_ms", "__table", "__db", "__deleted")

# Message routing destinations.
IGNORED = "ignored"
TOMBSTONE = "tombstone"
QUARANTINE = "quarantine"
BRONZE = "bronze"

_MESSAGE_COLUMNS = ("topic", "msg_partition", "msg_offset", "msg_time", "msg_value")


def classify(messages: DataFrame, tables: Sequence[CapturedTable]) -> DataFrame:
    """Parse each message and assign it a destination.

    `destination` is `ignored` if the topic matches none of `tables`, `tombstone` for a null value,
    `quarantine` for a message that fails validation, and `bronze` otherwise. Only quarantined messages
    have a `reason` and retain `msg_value`. `fields` holds the JSON object containing the row image.
    """
    is_captured = F.col("topic").isin([table.topic for table in tables])
    key_name = F.coalesce(
        *[F.when(F.col("topic") == table.topic, table.key) for table in tables]
    )
    changes = _extract_change_metadata(
        _parse_message_bodies(
            repartition_if_underutilized(messages, "msg_offset"), is_captured
        ),
        key_name,
    )
    quarantine_reason = (
        F.when(F.col("form").isNull(), "not_json_object")
        .when(F.col("op").isNull() | ~F.col("op").isin(*OPERATIONS), "bad_operation")
        .when(F.col("source_ts_ms").isNull(), "no_source_time")
        .when(F.col("row_key").isNull(), "no_key")
    )
    destination = (
        F.when(~is_captured, IGNORED)
        .when(F.col("msg_value").isNull(), TOMBSTONE)
        .when(quarantine_reason.isNotNull(), QUARANTINE)
        .otherwise(BRONZE)
    )
    is_quarantined = F.col("destination") == QUARANTINE
    return changes.withColumn("destination", destination).withColumns(
        {
            "reason": F.when(is_quarantined, quarantine_reason),
            "msg_value": F.when(is_quarantined, F.col("msg_value")),
        }
    )


def get_valid_changes(
    messages: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Parse the messages for the given tables and return those that pass validation."""
    return classify(filter_by_table_topics(messages, tables), tables).filter(
        F.col("destination") == BRONZE
    )


def normalize_changes(
    messages: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Return the valid changes for all tables in a common schema, with the row image as a JSON string."""
    return get_valid_changes(messages, tables).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "form",
        "is_wrapped",
        "op",
        "source_ts_ms",
        "source_table",
        "source_db",
        *alias_columns(
            is_deleted=F.col("op") == "d",
            row_key=F.col("row_key"),
            row_json=F.to_json(row_image()),
        ),
    )


def filter_by_table_topics(
    messages: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Filter messages to the topics of the given tables."""
    return messages.filter(F.col("topic").isin([table.topic for table in tables]))


def filter_table_changes(classified_df: DataFrame, table: CapturedTable) -> DataFrame:
    """Filter classified messages to the valid changes for one table."""
    return classified_df.filter(
        (F.col("destination") == BRONZE) & (F.col("topic") == table.topic)
    )


def decode(classified_df: DataFrame, table: CapturedTable) -> DataFrame:
    """Decode a table's valid changes into typed columns, with operation, source time, partition and offset.

    Missing fields and type mismatches become null. Mismatched values and fields outside the table schema
    are rescued as JSON in `extra_fields`, so undeclared fields can be promoted to columns later.
    `defaulted_columns` lists the columns that were filled with their default value.
    """
    fields = F.col("fields")
    original_columns = {
        name: extract_typed_value(fields[name], to_cdc_type(sql_type))
        for name, sql_type in table.original_columns.items()
    }
    added_columns = {
        column.name: added_column_value(fields, column)
        for column in table.added_columns
    }
    defaulted_names = [
        F.when(uses_default(fields, column), column.name)
        for column in table.added_columns
    ]
    return (
        filter_table_changes(classified_df, table)
        .select(
            pushdown_barrier(
                **original_columns,
                **added_columns,
                __op=F.col("op"),
                __source_ts_ms=F.col("source_ts_ms"),
            ),
            "msg_partition",
            "msg_offset",
            "msg_time",
            F.array_compact(F.array(*defaulted_names).cast("array<string>")).alias(
                "defaulted_columns"
            ),
            row_image().alias("extra_fields"),
        )
        .withColumn(
            "extra_fields", _get_rescued_fields(F.col("extra_fields"), table.columns)
        )
        .withColumn(
            "extra_fields",
            F.when(F.size("extra_fields") > 0, fields_to_json(F.col("extra_fields"))),
        )
    )


def _get_rescued_fields(row_fields: Column, columns: Collection[str]) -> Column:
    """Return the fields that are not in the schema or could not be converted to their column's type."""

    def should_rescue(name: Column, value: Column) -> Column:
        cast_failures = [
            F.when(name == column, F.isnull(column) & ~F.is_variant_null(value))
            for column in columns
        ]
        return F.coalesce(*cast_failures, F.lit(True))

    return F.map_filter(row_fields, should_rescue)


def uses_default(fields: Column, column: AddedColumn) -> Column:
    """Return whether an added column has a default and its field is absent."""
    return F.lit(column.default is not None) & ~F.map_contains_key(
        fields, column.name
    ).eqNullSafe(True)


def added_column_value(fields: Column, column: AddedColumn) -> Column:
    """Return an added column's value, or its default if the field is absent. Explicit nulls are preserved."""
    sql_type = to_cdc_type(column.sql_type)
    value = extract_typed_value(fields[column.name], sql_type)
    default = F.lit(column.default).cast(sql_type)
    return F.when(F.map_contains_key(fields, column.name), value).otherwise(default)


def row_image(without: Collection[str] = ()) -> Column:
    """Return a classified message's row image as a map of field name to JSON value, excluding `without`."""

    def drop_fields(*names: str) -> Column:
        return (
            F.map_filter("fields", lambda name, _: ~name.isin(*names))
            if names
            else F.col("fields")
        )

    is_flat = F.col("form") == "flat"
    return F.when(is_flat, drop_fields(*without, *FLAT_METADATA)).otherwise(
        drop_fields(*without)
    )


def in_source_types(changes: DataFrame, table: CapturedTable) -> DataFrame:
    """Cast CDC doubles and time strings back to source decimals and timestamps. Failed casts become null."""
    cast_columns = {
        name: (
            parse_instant(F.col(name))
            if sql_type == TIME
            else F.col(name).try_cast(sql_type)
        )
        for name, sql_type in table.columns.items()
        if to_cdc_type(sql_type) != sql_type
    }
    return changes.withColumns(cast_columns)


def _parse_message_bodies(messages: DataFrame, is_captured: Column) -> DataFrame:
    raw_json = F.col("msg_value")
    message = F.col("message")
    payload = F.col("payload")
    return (
        messages.withColumn("frame", F.when(is_captured, parse_framed_json(raw_json)))
        .withColumn("message", extract_framed_object(F.col("frame"), raw_json))
        .withColumn("payload", extract_object_fields(message["payload"]))
        .select(
            *_MESSAGE_COLUMNS,
            *alias_columns(
                is_wrapped=payload.isNotNull(), body=F.coalesce(payload, message)
            ),
        )
    )


def _extract_change_metadata(parsed_df: DataFrame, key_name: Column) -> DataFrame:
    body = F.col("body")
    source = F.col("source")
    is_envelope = F.col("is_envelope")

    def get_metadata(envelope_value: Column, flat_name: str, sql_type: str) -> Column:
        return extract_typed_value(
            F.when(is_envelope, envelope_value).otherwise(body[flat_name]), sql_type
        )

    envelope_row_image = extract_object_fields(
        F.when(F.col("op") == "d", body["before"]).otherwise(body["after"])
    )
    change_columns = pushdown_barrier(
        form=F.when(is_envelope, "envelope").when(~is_envelope, "flat"),
        is_wrapped=F.col("is_wrapped"),
        op=F.col("op"),
        source_ts_ms=get_metadata(source["ts_ms"], "__source_ts_ms", "bigint"),
        source_table=get_metadata(source["table"], "__table", "string"),
        source_db=get_metadata(source["db"], "__db", "string"),
        row_key=extract_typed_value(F.col("fields")[key_name], "bigint"),
        fields=F.col("fields"),
    )
    return (
        parsed_df.withColumn("is_envelope", F.map_contains_key(body, "op"))
        .withColumns(
            {
                "source": extract_object_fields(body["source"]),
                "op": get_metadata(body["op"], "__op", "string"),
            }
        )
        .withColumn("fields", F.when(is_envelope, envelope_row_image).otherwise(body))
        .select(*_MESSAGE_COLUMNS, change_columns)
    )
