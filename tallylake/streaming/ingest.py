"""Ingest broker messages into bronze logs and table replicas."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import epoch_millis, timestamp_literal
from tallylake.operators import cdc
from tallylake.operators.frames import cached, union_by_name
from tallylake.operators.parallel import run_concurrently
from tallylake.operators.precedence import DeduplicationPolicy
from tallylake.plans.bronze import landing
from tallylake.plans.bronze.changes import is_delete
from tallylake.plans.evolution.drift import count_undeclared_fields
from tallylake.schemas import (
    CAPTURED_TABLES,
    CHANGE_COLUMNS,
    CHANGE_ORDER,
    CapturedTable,
    pick_columns,
)
from tallylake.storage.lake import Lake
from tallylake.storage.log import LogSpec
from tallylake.storage.table import TableSpec
from tallylake.streaming.jobs import (
    DEFAULT_INTERVAL,
    StreamJob,
    foreach_batch_job,
    get_state_partition_settings,
)

INGEST_INTERVAL = timedelta(seconds=10)

_PARSING_SETTINGS = {
    # Each task caches and rereads its parsed messages, which are about 15x their size on disk.
    "spark.sql.files.maxPartitionBytes": "16m",
}

UNDECLARED_FIELDS = TableSpec(
    "reports/undeclared_fields",
    {
        "topic": "string",
        "field_name": "string",
        "message_count": "bigint",
        "filled_count": "bigint",
        "first_source_ts_ms": "bigint",
        "last_source_ts_ms": "bigint",
    },
    keys=("topic", "field_name"),
)


def ingest_job(
    messages: DataFrame,
    lake: Lake,
    tables: Sequence[CapturedTable] = CAPTURED_TABLES,
    interval: timedelta = INGEST_INTERVAL,
) -> StreamJob:
    """Build a job that routes each message to its table's bronze log, the quarantine log or the skipped log.

    `tables` is the allowlist. Parsing, extent computation and decoding run once per micro-batch,
    regardless of the number of target logs.
    """
    bronze_logs = [
        (table, lake.log(landing.bronze_log_spec(table))) for table in tables
    ]
    quarantine_log = lake.log(landing.QUARANTINE_LOG)
    skipped_log = lake.log(landing.SKIPPED_LOG)

    def route_batch(batch_df: DataFrame) -> None:
        with cached(
            landing.prepare_dated_messages(cdc.classify(batch_df, tables), tables)
        ) as dated_df:
            extents = landing.compute_log_extents(dated_df)
            append_tasks = [
                partial(
                    landing.append_to_bronze, dated_df, table, log, extents[table.topic]
                )
                for table, log in bronze_logs
            ]
            for log, df in (
                (quarantine_log, landing.select_quarantined_rows(dated_df)),
                (skipped_log, landing.select_skipped_rows(dated_df)),
            ):
                append_tasks.append(
                    partial(log.append_new, df, extent=extents[log.spec.name])
                )
            run_concurrently(lake.spark, append_tasks)

    return replace(
        foreach_batch_job("ingest", lake, messages, route_batch, interval),
        default_settings=_PARSING_SETTINGS,
    )


def routing_report(
    lake: Lake, tables: Sequence[CapturedTable] = CAPTURED_TABLES
) -> DataFrame:
    """Count the messages written to the logs, by topic and destination."""
    message_count = F.count("*").alias("message_count")
    bronze_counts = [
        lake.log(landing.bronze_log_spec(table))
        .read()
        .withColumns(
            {"topic": F.lit(table.topic), "destination": F.lit(f"bronze_{table.name}")}
        )
        .groupBy("topic", "destination", F.col("__op").alias("op"))
        .agg(message_count, F.count_distinct(table.key).alias("key_count"))
        for table in tables
    ]
    quarantined_df = (
        lake.log(landing.QUARANTINE_LOG)
        .read()
        .withColumn("destination", F.lit(cdc.QUARANTINE))
    )
    excluded_df = union_by_name([quarantined_df, lake.log(landing.SKIPPED_LOG).read()])
    return union_by_name(
        [*bronze_counts, excluded_df.groupBy("topic", "destination").agg(message_count)]
    ).fillna({"key_count": 0})


def replica_table(table: CapturedTable) -> TableSpec:
    """Return the spec for a source table's replica, including the CDC metadata of each row's latest change."""
    columns = {**table.columns, **pick_columns(CHANGE_COLUMNS, "__op", *CHANGE_ORDER)}
    return TableSpec(f"replicas/{table.name}", columns, keys=(table.key,))


def replica_quarantine(table: CapturedTable) -> LogSpec:
    """Return the quarantine log spec for a replica job. Logs are single-writer, so each job has its own."""
    return LogSpec(f"quarantine/{table.name}_replica", landing.QUARANTINE_LOG.columns)


def seed_replica(extract_df: DataFrame, lake: Lake, table: CapturedTable) -> None:
    """Seed the replica from an extract if it is missing. Ordering columns are null, so any change takes precedence."""
    replica = lake.table(replica_table(table))
    if not replica.version():
        replica.replace(
            extract_df.withColumns(
                {name: F.lit(None) for name in ("__op", *CHANGE_ORDER)}
            )
        )


def replica_merge_job(
    messages: DataFrame,
    lake: Lake,
    table: CapturedTable,
    extracted_at: datetime,
    interval: timedelta = DEFAULT_INTERVAL,
) -> StreamJob:
    """Build a job that merges a table's CDC events into its replica.

    Events before `extracted_at` are skipped because the extract already includes them.
    """
    replica = lake.table(replica_table(table))
    quarantine_log = lake.log(replica_quarantine(table))
    dedup_policy = DeduplicationPolicy((table.key,), CHANGE_ORDER, "greatest")

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(cdc.classify(batch_df, [table])) as classified_df:
            quarantine_log.append_new(landing.select_quarantined_rows(classified_df))
            since_extract_df = classified_df.filter(
                F.col("source_ts_ms") >= epoch_millis(timestamp_literal(extracted_at))
            )
            cast_to_source_types = partial(cdc.in_source_types, table=table)
            replica.merge(
                cdc.decode(since_extract_df, table),
                dedup_policy,
                cast_to_source_types,
                deleted=is_delete(),
            )

    return foreach_batch_job(
        f"{table.name}_replica",
        lake,
        cdc.filter_by_table_topics(messages, [table]),
        merge_batch,
        interval,
    )


def read_replica(lake: Lake, table: CapturedTable) -> DataFrame:
    """Read the replica with each row's latest CDC operation as `last_op` (null if unchanged since seeding)."""
    return (
        lake.table(replica_table(table))
        .read()
        .selectExpr(*table.columns, "__op AS last_op")
    )


def undeclared_fields_job(
    messages: DataFrame,
    lake: Lake,
    tables: Sequence[CapturedTable] = CAPTURED_TABLES,
    interval: timedelta = DEFAULT_INTERVAL,
) -> StreamJob:
    """Build a job that tracks schema drift by recording row fields absent from the declared schemas.

    Running counts are kept in Spark's state store. They only increase, so the highest count is the latest.
    """
    report_table = lake.table(UNDECLARED_FIELDS)
    dedup_policy = DeduplicationPolicy(
        UNDECLARED_FIELDS.keys, ("message_count",), "greatest"
    )

    def upsert_counts(batch_df: DataFrame) -> None:
        with cached(batch_df) as counts_df:
            report_table.merge(counts_df, dedup_policy)

    job = foreach_batch_job(
        "field_watch",
        lake,
        count_undeclared_fields(messages, tables),
        upsert_counts,
        interval,
    )
    return replace(job, default_settings=get_state_partition_settings(lake.spark))
