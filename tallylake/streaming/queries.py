"""Streaming queries over a directory of extracts. Each processes all available input into a new lake."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.declarations import tables_from_settings, tables_to_settings
from tallylake.operators.frames import union_by_name
from tallylake.plans.audit.resync import apply_to_layers, resync
from tallylake.plans.bronze.changes import CHANGE_KEY
from tallylake.plans.bronze.landing import bronze_log_spec, import_changes
from tallylake.plans.evolution.added_columns import (
    compute_column_conformance,
    read_with_evolved_schema,
)
from tallylake.plans.gold.reports import union_gold_tables
from tallylake.plans.investigation.patterns import BURST_COUNT
from tallylake.plans.silver.tables import CHANGE_LOG, CURRENT, LINEAGE_COLUMNS
from tallylake.schemas import (
    ACCOUNTS,
    CAPTURED_TABLES,
    FRAUD_FLAGS,
    PAYMENTS,
    POSITION_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    EVOLVED_TRANSACTIONS,
    CapturedTable,
)
from tallylake.settings import TIMELINE
from tallylake.sources.extracts import Extracts
from tallylake.sources.replay import replay, replay_in_order
from tallylake.storage.lake import Lake
from tallylake.streaming import (
    alerter,
    alerts,
    ingest,
    jobs,
    layers,
    patterns,
    recovery,
    watermarks,
    windows,
)

_STATE_COLUMNS = (
    "transaction_id",
    "__source_ts_ms",
    "account_id",
    "status",
    "amount",
    "risk_score",
    "risk_tier",
    "txn_timestamp",
)

# Settings for the columns added to the source transaction table.
_ADDED_TO_TRANSACTIONS = (
    {"name": "device_fingerprint", "type": "string"},
    {"name": "txn_channel", "type": "string", "default": "app"},
    {"name": "batch_ref", "type": "bigint"},
)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw transaction messages into the append-only, date-partitioned bronze table and return its rows."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    ingest.ingest_job(reader.stream("change_messages"), lake, [TRANSACTIONS]).catch_up()
    bronze_df = lake.log(bronze_log_spec(TRANSACTIONS)).read()
    return bronze_df.select(
        *POSITION_COLUMNS, *TRANSACTION_COLUMNS, "__op", "__source_ts_ms", "event_date"
    )


def cdc_route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a multi-topic stream to one bronze table per source and return message counts by destination."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    ingest.ingest_job(reader.stream("change_messages"), lake).catch_up()
    return ingest.routing_report(lake)


def schema_evolved_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows with two new columns to an existing bronze table and read it with the evolved schema."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    import_changes(reader.changes(), lake.log(bronze_log_spec(TRANSACTIONS)))
    ingest.ingest_job(
        reader.stream("change_messages"), lake, [EVOLVED_TRANSACTIONS]
    ).catch_up()
    evolved_df = read_with_evolved_schema(lake, EVOLVED_TRANSACTIONS).selectExpr(
        *POSITION_COLUMNS,
        "IF(schema_version IS NULL, 'existing', 'appended') AS origin",
        "transaction_id",
        "__op",
        "__source_ts_ms",
        "amount",
        "status",
        "device_fingerprint",
        "txn_channel",
    )
    return evolved_df.distinct()


def schema_promoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote two fields that were undeclared at ingestion to typed columns, without rewriting the data."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    ingest.ingest_job(reader.stream("change_messages"), lake, [TRANSACTIONS]).catch_up()
    promoted_columns = [column.name for column in EVOLVED_TRANSACTIONS.added_columns]
    return read_with_evolved_schema(lake, EVOLVED_TRANSACTIONS).select(
        *POSITION_COLUMNS, "transaction_id", *promoted_columns
    )


def schema_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undeclared fields in the change stream and when each was first seen."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    ingest.undeclared_fields_job(reader.stream("change_messages"), lake).catch_up()
    return lake.table(ingest.UNDECLARED_FIELDS).read()


def declared_tables_stream(
    spark: SparkSession, data_dir: str, pause_at: datetime = TIMELINE.schema_change
) -> DataFrame:
    """Report per-column schema conformance for four tables declared in settings.

    The transaction table gains three columns at `pause_at`.
    """
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    settings = tables_to_settings([*CAPTURED_TABLES, FRAUD_FLAGS])
    evolved_settings = settings | {
        "transactions": settings["transactions"]
        | {"added_columns": _ADDED_TO_TRANSACTIONS}
    }
    for messages in replay(reader.messages(), "msg_time", [pause_at]):
        ingest.ingest_job(messages, lake, tables_from_settings(settings)).catch_up()
        settings = evolved_settings
    return union_by_name(
        compute_column_conformance(lake, table)
        for table in tables_from_settings(evolved_settings)
    )


def accounts_replica_merge(
    spark: SparkSession, data_dir: str, extracted_at: datetime = TIMELINE.extracted_at
) -> DataFrame:
    """Return the current account table by merging its change stream into its latest extract."""
    return _build_replica(
        Extracts(spark, data_dir), "bank_accounts", ACCOUNTS, extracted_at
    )


def payments_replica_merge(
    spark: SparkSession, data_dir: str, extracted_at: datetime = TIMELINE.extracted_at
) -> DataFrame:
    """Return the current payment table by merging its change stream into its latest extract."""
    return _build_replica(
        Extracts(spark, data_dir), "bank_payments", PAYMENTS, extracted_at
    )


def silver_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze to the silver change log, adding risk features and dropping replays, deletes and invalid amounts."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    layers.change_log_job(reader.stream("txn_changes"), lake).catch_up()
    return lake.table(CHANGE_LOG).read().drop(*LINEAGE_COLUMNS)


def ingest_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chained ingestion and bronze-to-silver streams and return the silver change log."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    jobs.run(
        layers.ingest_to_silver_jobs(reader.stream("change_messages"), lake), once=True
    )
    return lake.table(CHANGE_LOG).read().drop(*LINEAGE_COLUMNS)


def silver_replay_safe_stream(
    spark: SparkSession, data_dir: str, pause_at: datetime = TIMELINE.earlier_load
) -> DataFrame:
    """Return the current state after restarting the stream and verifying that a full replay is idempotent."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    for changes in replay(reader.changes(), "ingested_at", [pause_at]):
        layers.current_state_job(changes, lake).catch_up()
    recovery.verify_redelivery(reader.stream("txn_changes"), lake)
    return lake.table(CURRENT).read().select(*_STATE_COLUMNS)


def outage_catch_up(
    spark: SparkSession, data_dir: str, pause_at: datetime = TIMELINE.catch_up_pause
) -> DataFrame:
    """Return the current state after appending the broker backlog to existing bronze, with a restart at `pause_at`."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    import_changes(reader.changes(), lake.log(bronze_log_spec(TRANSACTIONS)))
    silver_job = layers.current_state_job(layers.read_bronze_stream(lake), lake)
    silver_job.catch_up()

    resumed_at = datetime.now(UTC)
    for backlog in replay(reader.messages(), "msg_time", [pause_at]):
        ingest.ingest_job(backlog, lake, [TRANSACTIONS]).catch_up()
    silver_job.catch_up()
    return recovery.with_backlog_counts(
        lake.table(CURRENT).read().select(*_STATE_COLUMNS), lake, resumed_at
    )


def gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold stream and return the union of the fraud summary, minute volumes and account profiles."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    layers.gold_job(reader.stream("txn_changes"), lake).catch_up()
    return union_gold_tables(lake)


def backfill_to_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake in batch, run all layers as streams, and return the gold tables."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    bronze_log = lake.log(bronze_log_spec(TRANSACTIONS))
    import_changes(reader.changes(), bronze_log)
    layers.backfill(lake)
    jobs.run(layers.live_jobs(reader.stream("change_messages"), lake), once=True)
    return union_gold_tables(lake)


def lake_resync_run(
    spark: SparkSession, data_dir: str, exported_at: datetime = TIMELINE.as_of
) -> DataFrame:
    """Load all changes, reconcile the lake with a fresh source export, and return the repairs."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    bronze_log = lake.log(bronze_log_spec(TRANSACTIONS))
    import_changes(reader.changes(), bronze_log)
    ingest.ingest_job(reader.stream("change_messages"), lake, [TRANSACTIONS]).catch_up()
    apply_to_layers(bronze_log.read(), lake)
    return resync(reader.transactions(), lake, exported_at)


def alerter_cycle_stream(
    spark: SparkSession,
    data_dir: str,
    first_cycle: datetime = TIMELINE.backlog_start,
    last_cycle: datetime = TIMELINE.as_of,
    extracted_at: datetime = TIMELINE.extracted_at,
) -> DataFrame:
    """Run the alerter and report each cycle's new alerts, alerts pending an account match, and both alarms."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    messages = reader.stream("change_messages")
    alerter.Alerter(lake, reader.accounts, extracted_at).job(
        messages, first_cycle, last_cycle
    ).catch_up()
    return lake.table(alerter.CYCLES).read()


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alert for each risky transaction, with the account holder's name and a message."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    alerts.build_alert_job(
        reader.stream("bank_transactions"), reader.accounts, lake
    ).catch_up()
    return lake.table(alerts.ALERTS).read().drop("alert_id")


def change_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per risky transaction in the change log, even if it only became risky in a later update."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    alerts.build_change_alert_job(
        reader.stream("txn_changes"), reader.accounts, lake
    ).catch_up()
    alerts_df = lake.table(alerts.CHANGE_ALERTS).read()
    return alerts_df.withColumnRenamed("ingested_at", "alerted_at").drop(
        *POSITION_COLUMNS
    )


def watermark_dedup_stream(
    spark: SparkSession, data_dir: str, batch_hours: int = 24
) -> DataFrame:
    """Deduplicate replayed changes, using a ten-minute watermark to bound state."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    for changes in replay_in_order(
        reader.changes(), "ingested_at", timedelta(hours=batch_hours)
    ):
        jobs.report_late_rows(watermarks.deduplication_job(changes, lake).catch_up())
    return lake.log(watermarks.DEDUPLICATED_LOG).read().select(*CHANGE_KEY)


def gold_windowed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and volume of all new transactions by minute and type, with a separate late count."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    windows.minute_window_job(reader.stream("txn_changes"), lake).catch_up()
    return windows.read_windows_by_type(lake)


def minute_windows_on_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute volumes of new transactions, counting those over ten minutes late separately."""
    reader = Extracts(spark, data_dir)
    lake = Lake.fresh(spark)
    windows.minute_window_job(reader.stream("txn_changes"), lake).catch_up()
    return windows.minute_windows(lake)


def account_velocity_stream(
    spark: SparkSession, data_dir: str, min_count: int = BURST_COUNT
) -> DataFrame:
    """Return the sliding ten-minute windows in which an account made at least `min_count` transactions."""
    transactions = Extracts(spark, data_dir).stream("bank_transactions")
    return _run_detector(spark, patterns.burst_detector(transactions, min_count))


def account_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's activity, ending a session after more than 30 minutes of inactivity."""
    return _run_detector(
        spark,
        patterns.session_detector(
            Extracts(spark, data_dir).stream("bank_transactions")
        ),
    )


def country_hop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect an account's consecutive transactions made in different countries within an hour."""
    transactions = Extracts(spark, data_dir).stream("bank_transactions")
    return _run_detector(spark, patterns.country_hop_detector(transactions))


def double_charge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate payments with the same account, merchant and amount within a minute."""
    transactions = Extracts(spark, data_dir).stream("bank_transactions")
    return _run_detector(spark, patterns.double_charge_detector(transactions))


def flag_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match high-risk transactions to fraud flags raised within an hour, keeping unflagged transactions."""
    reader = Extracts(spark, data_dir)
    detector = patterns.flag_match_detector(
        reader.stream("bank_transactions"), reader.stream("fraud_flags")
    )
    return _run_detector(spark, detector)


def _build_replica(
    reader: Extracts, extract_name: str, table: CapturedTable, extracted_at: datetime
) -> DataFrame:
    lake = Lake.fresh(reader.spark)
    ingest.seed_replica(reader.read(extract_name), lake, table)
    ingest.replica_merge_job(
        reader.stream("change_messages"), lake, table, extracted_at
    ).catch_up()
    return ingest.read_replica(lake, table)


def _run_detector(spark: SparkSession, detector: patterns.Detector) -> DataFrame:
    lake = Lake.fresh(spark)
    detector.job(lake).catch_up()
    return detector.results(lake)
