"""Route classified messages to per-table bronze logs, the quarantine log or the skipped-message log."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_values import extract_typed_value
from tallylake.functions.times import now, parse_instant
from tallylake.operators import cdc
from tallylake.schemas import MESSAGE_COLUMNS, TRANSACTIONS, CapturedTable, pick_columns
from tallylake.storage.log import Extent, LogSpec, MessageLog, compute_extents

_MESSAGE_METADATA_COLUMNS = pick_columns(
    MESSAGE_COLUMNS, "topic", "msg_partition", "msg_offset", "msg_time"
)

QUARANTINE_LOG = LogSpec(
    "quarantine/messages",
    {**_MESSAGE_METADATA_COLUMNS, "reason": "string", "msg_value": "string"},
)
SKIPPED_LOG = LogSpec(
    "bronze/skipped_messages", {**_MESSAGE_METADATA_COLUMNS, "destination": "string"}
)


def bronze_log_spec(table: CapturedTable) -> LogSpec:
    """Return the spec for a captured table's bronze log, partitioned by `event_date`."""
    metadata_columns = {
        "extra_fields": "string",
        "defaulted_columns": "array<string>",
        "schema_version": "int",
        "event_date": "date",
    }
    return LogSpec(
        f"bronze/{table.name}",
        {**table.change_columns, **metadata_columns},
        ("event_date",),
    )


def with_event_date(
    changes: DataFrame, table: CapturedTable = TRANSACTIONS
) -> DataFrame:
    """Add `event_date`, the UTC date of the table's event time column, or null if it is missing or unparseable."""
    event_time = parse_instant(F.col(table.dated_by)) if table.dated_by else F.lit(None)
    return changes.withColumn("event_date", event_time.cast("date"))


def bronze_rows(classified: DataFrame, table: CapturedTable) -> DataFrame:
    """Decode a table's valid messages into bronze rows, adding the ingestion timestamp and schema version."""
    ingestion_metadata = {
        "ingested_at": now(),
        "schema_version": F.lit(table.schema_version),
    }
    decoded = with_event_date(cdc.decode(classified, table), table).withColumns(
        ingestion_metadata
    )
    return decoded.select(*bronze_log_spec(table).columns)


def prepare_dated_messages(
    classified: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Derive `event_date` for messages routed to bronze and drop the columns that the logs do not need."""
    event_time_field = F.coalesce(
        *[F.when(F.col("topic") == table.topic, table.dated_by) for table in tables]
    )
    raw_event_time = extract_typed_value(
        F.col("fields")[event_time_field.cast("string")], "string"
    )
    return (
        classified.withColumn(
            "event_time", F.when(F.col("destination") == cdc.BRONZE, raw_event_time)
        )
        .withColumn("event_date", parse_instant(F.col("event_time")).cast("date"))
        .drop("event_time", "is_wrapped", "source_table", "source_db", "row_key")
    )


def compute_log_extents(dated: DataFrame) -> defaultdict[str, Extent]:
    """Compute the extent of the messages routed to each log, keyed by topic for bronze and by log name otherwise."""
    log_key = (
        F.when(F.col("destination") == cdc.BRONZE, F.col("topic"))
        .when(F.col("destination") == cdc.QUARANTINE, QUARANTINE_LOG.name)
        .otherwise(SKIPPED_LOG.name)
    )
    return compute_extents(dated, log_key, ("topic", "msg_partition"), ("event_date",))


def append_to_bronze(
    dated: DataFrame,
    table: CapturedTable,
    log: MessageLog,
    extent: Extent | None = None,
) -> None:
    """Append a table's valid messages to its bronze log. Only new messages are decoded, at write time."""
    log.append_new(
        cdc.filter_table_changes(dated, table),
        partial(bronze_rows, table=table),
        extent,
    )


def select_quarantined_rows(classified: DataFrame) -> DataFrame:
    """Select the invalid messages, keeping their raw payloads so that they can be repaired."""
    return classified.filter(F.col("destination") == cdc.QUARANTINE).select(
        *QUARANTINE_LOG.columns
    )


def select_skipped_rows(classified: DataFrame) -> DataFrame:
    """Select the metadata of tombstones and messages on ignored topics, so that every offset is accounted for."""
    skipped = classified.filter(F.col("destination").isin(cdc.IGNORED, cdc.TOMBSTONE))
    return skipped.select(*SKIPPED_LOG.columns)


def quarantine_messages(
    messages: DataFrame, tables: Sequence[CapturedTable], log: MessageLog
) -> None:
    """Append invalid messages to the quarantine log, skipping any that are already present."""
    log.append_new(
        select_quarantined_rows(
            cdc.classify(cdc.filter_by_table_topics(messages, tables), tables)
        )
    )


def import_changes(changes: DataFrame, log: MessageLog) -> None:
    """Import externally decoded changes with their existing columns plus `event_date`, and no schema version."""
    log.append_new(with_event_date(changes))
