"""Streaming commands. Streams run until interrupted or, with `--once`, until available data is processed."""

import json
from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallylake.cli.options import (
    Commands,
    accounts_of,
    number,
    seconds,
    parse_table_location,
    utc_time,
)
from tallylake.declarations import tables_from_settings, tables_to_settings
from tallylake.schemas import (
    ACCOUNTS,
    FLAG_COLUMNS,
    PAYMENTS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    EVOLVED_TRANSACTIONS,
    CapturedTable,
)
from tallylake.settings import THRESHOLDS, Thresholds
from tallylake.sources.broker import FileMessageSource, KafkaMessageSource
from tallylake.sources.files import stream_parquet
from tallylake.storage.lake import Lake, read_source
from tallylake.streaming import jobs, layers, patterns, recovery, watermarks, windows
from tallylake.streaming.alerter import Alerter
from tallylake.streaming.alerts import build_alert_job, build_change_alert_job
from tallylake.streaming.ingest import (
    INGEST_INTERVAL,
    undeclared_fields_job,
    replica_merge_job,
    seed_replica,
)

MESSAGES_PER_BATCH = 10_000_000

_CDC_TABLES = {
    table.name: table for table in (EVOLVED_TRANSACTIONS, ACCOUNTS, PAYMENTS)
}

_FEEDS = {
    "deduplicated": watermarks.deduplication_job,
    "minute-windows": windows.minute_window_job,
}

_DETECTORS = {
    "bursts": patterns.burst_detector,
    "sessions": patterns.session_detector,
    "country-hops": patterns.country_hop_detector,
    "double-charges": patterns.double_charge_detector,
}


def register(registry: Commands) -> None:
    """Register the streaming commands."""
    _add_table_options(registry.add(show_settings))
    _add_once_option(
        _add_table_options(_add_message_source_options(registry.add(live, "lake")))
    )

    parser = _add_table_options(
        _add_message_source_options(
            _add_trigger_options(registry.add(ingest, "lake"), INGEST_INTERVAL)
        )
    )
    parser.add_argument(
        "--silver-interval",
        type=seconds,
        default=layers.SILVER_INTERVAL,
        metavar="SECONDS",
    )
    parser.add_argument(
        "--watch-fields", action="store_true", help="also report undeclared fields"
    )

    parser = _add_message_source_options(
        _add_trigger_options(registry.add(replicate, "lake", "extract"))
    )
    parser.add_argument("--table", required=True, choices=_CDC_TABLES)
    parser.add_argument("--extracted-at", required=True, type=utc_time, metavar="TIME")

    _add_bronze_options(
        _add_trigger_options(registry.add(gold, "lake"), layers.GOLD_INTERVAL)
    )
    parser = _add_bronze_options(_add_trigger_options(registry.add(feed, "lake")))
    parser.add_argument("feeds", nargs="+", choices=_FEEDS)
    _add_bronze_options(registry.add(redeliver, "lake"))

    parser = _add_threshold_options(
        _add_message_source_options(
            _add_trigger_options(registry.add(alerter, "lake", "accounts"))
        )
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    for name, default in (
        ("first-cycle", now),
        ("last-cycle", datetime.max),
        ("extracted-at", datetime.min),
    ):
        parser.add_argument(f"--{name}", type=utc_time, default=default, metavar="TIME")
    _add_threshold_options(
        _add_trigger_options(
            registry.add(alerts, "lake", "transaction-files", "accounts")
        )
    )
    _add_threshold_options(
        _add_bronze_options(
            _add_trigger_options(registry.add(change_alerts, "lake", "accounts"))
        )
    )
    parser = _add_trigger_options(registry.add(detect, "lake", "transaction-files"))
    parser.add_argument(
        "--patterns", nargs="+", choices=_DETECTORS, default=list(_DETECTORS)
    )
    _add_trigger_options(
        registry.add(match_flags, "lake", "transaction-files", "flag-files")
    )


def show_settings(_: SparkSession, options: Namespace) -> None:
    """Print the CDC table definitions as JSON, to be edited and passed as --settings."""
    print(json.dumps(tables_to_settings(_tables(options)), indent=2))


def live(spark: SparkSession, options: Namespace) -> None:
    """Run the full streaming pipeline: messages to bronze, bronze to both silver tables, and silver to gold."""
    lake = Lake(spark, options.lake)
    tables = _tables(options)
    stream_jobs = layers.live_jobs(
        _read_message_stream(spark, options, [table.topic for table in tables]),
        lake,
        tables,
    )
    jobs.run(
        [*stream_jobs, layers.change_log_job(layers.read_bronze_stream(lake), lake)],
        options.once,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream CDC messages into bronze, and bronze into both silver tables."""
    lake = Lake(spark, options.lake)
    tables = _tables(options)
    messages_df = _read_message_stream(
        spark, options, [table.topic for table in tables]
    )
    stream_jobs = layers.ingest_to_silver_jobs(
        messages_df, lake, tables, options.interval, options.silver_interval
    )
    stream_jobs.append(
        layers.current_state_job(
            layers.read_bronze_stream(lake), lake, options.silver_interval
        )
    )
    if options.watch_fields:
        stream_jobs.append(undeclared_fields_job(messages_df, lake, tables))
    jobs.run(stream_jobs, options.once)


def replicate(spark: SparkSession, options: Namespace) -> None:
    """Seed a replica of a source table from an extract and keep it in sync."""
    lake = Lake(spark, options.lake)
    table = _CDC_TABLES[options.table]
    seed_replica(
        read_source(spark, parse_table_location(options.extract), table.key),
        lake,
        table,
    )
    messages_df = _read_message_stream(spark, options, [table.topic])
    jobs.run(
        [
            replica_merge_job(
                messages_df, lake, table, options.extracted_at, options.interval
            )
        ],
        options.once,
    )


def gold(spark: SparkSession, options: Namespace) -> None:
    """Update the gold tables from the bronze stream."""
    lake = Lake(spark, options.lake)
    jobs.run(
        [layers.gold_job(_read_bronze_stream(lake, options), lake, options.interval)],
        options.once,
    )


def feed(spark: SparkSession, options: Namespace) -> None:
    """Derive append-only tables from bronze: deduplicated changes, or volumes per finalized one-minute window."""
    lake = Lake(spark, options.lake)
    bronze_df = _read_bronze_stream(lake, options)
    jobs.run(
        [_FEEDS[name](bronze_df, lake, options.interval) for name in options.feeds],
        options.once,
    )


def redeliver(spark: SparkSession, options: Namespace) -> int:
    """Replay all of bronze into silver. Exit with status 1 if the replay changed silver."""
    lake = Lake(spark, options.lake)
    try:
        recovery.verify_redelivery(_read_bronze_stream(lake, options), lake)
    except recovery.ReplayChangedStateError as error:
        print(error)
        return 1
    print("silver is unchanged")
    return 0


def alerter(spark: SparkSession, options: Namespace) -> None:
    """Raise fraud alerts from CDC messages and evaluate the data alarms on every cycle."""
    load_accounts = partial(accounts_of, spark, options)
    lake = Lake(spark, options.lake)
    messages_df = _read_message_stream(
        spark, options, [TRANSACTIONS.topic, ACCOUNTS.topic]
    )
    fraud_alerter = Alerter(
        lake, load_accounts, options.extracted_at, _build_thresholds(options)
    )
    jobs.run(
        [
            fraud_alerter.job(
                messages_df, options.first_cycle, options.last_cycle, options.interval
            )
        ],
        options.once,
    )


def alerts(spark: SparkSession, options: Namespace) -> None:
    """Stream risky transactions into the alert table."""
    transactions_df = stream_parquet(
        spark, options.transaction_files, TRANSACTION_COLUMNS
    )
    load_accounts = partial(accounts_of, spark, options)
    lake = Lake(spark, options.lake)
    jobs.run(
        [
            build_alert_job(
                transactions_df,
                load_accounts,
                lake,
                options.interval,
                _build_thresholds(options),
            )
        ],
        options.once,
    )


def change_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert on the first change in bronze that shows a transaction as risky."""
    load_accounts = partial(accounts_of, spark, options)
    lake = Lake(spark, options.lake)
    job = build_change_alert_job(
        _read_bronze_stream(lake, options),
        load_accounts,
        lake,
        options.interval,
        _build_thresholds(options),
    )
    jobs.run([job], options.once)


def detect(spark: SparkSession, options: Namespace) -> None:
    """Stream transactions through fraud pattern detectors."""
    lake = Lake(spark, options.lake)
    transactions_df = stream_parquet(
        spark, options.transaction_files, TRANSACTION_COLUMNS
    )
    detectors = [_DETECTORS[name](transactions_df) for name in options.patterns]
    jobs.run(
        [detector.job(lake, options.interval) for detector in detectors], options.once
    )


def match_flags(spark: SparkSession, options: Namespace) -> None:
    """Join the stream of high-risk transactions to the stream of fraud flags raised on them."""
    transactions_df = stream_parquet(
        spark, options.transaction_files, TRANSACTION_COLUMNS
    )
    flags_df = stream_parquet(spark, options.flag_files, FLAG_COLUMNS)
    detector = patterns.flag_match_detector(transactions_df, flags_df)
    jobs.run([detector.job(Lake(spark, options.lake), options.interval)], options.once)


def _add_trigger_options(
    parser: ArgumentParser, interval: timedelta = jobs.DEFAULT_INTERVAL
) -> ArgumentParser:
    parser.add_argument("--interval", type=seconds, default=interval, metavar="SECONDS")
    return _add_once_option(parser)


def _add_once_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    return parser


def _add_table_options(parser: ArgumentParser) -> ArgumentParser:
    table_group = parser.add_mutually_exclusive_group()
    table_group.add_argument(
        "--tables", nargs="+", choices=_CDC_TABLES, default=list(_CDC_TABLES)
    )
    table_group.add_argument(
        "--settings",
        type=Path,
        metavar="FILE",
        help="JSON that declares the tables to capture",
    )
    return parser


def _tables(options: Namespace) -> list[CapturedTable]:
    if options.settings:
        return tables_from_settings(
            json.loads(options.settings.read_text(encoding="utf-8"))
        )
    return [_CDC_TABLES[name] for name in options.tables]


def _add_message_source_options(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the broker"
    )
    source_group.add_argument(
        "--messages", metavar="PATH", help="Parquet file or folder of broker messages"
    )
    parser.add_argument(
        "--max-messages",
        type=int,
        default=MESSAGES_PER_BATCH,
        help="most Kafka messages per batch; the rest wait",
    )
    return parser


def _read_message_stream(
    spark: SparkSession, options: Namespace, topics: list[str]
) -> DataFrame:
    if options.kafka:
        return KafkaMessageSource(
            options.kafka, topics, max_messages_per_batch=options.max_messages
        ).stream(spark)
    return FileMessageSource(options.messages).stream(spark)


def _add_bronze_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--bronze",
        metavar="PATH",
        help="read this Parquet log instead of the lake's own",
    )
    return parser


def _read_bronze_stream(lake: Lake, options: Namespace) -> DataFrame:
    if options.bronze:
        return stream_parquet(lake.spark, options.bronze, TRANSACTIONS.change_columns)
    return layers.read_bronze_stream(lake)


def _add_threshold_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--risk-threshold", type=number, default=THRESHOLDS.alert_score)
    parser.add_argument(
        "--amount-threshold", type=number, default=THRESHOLDS.alert_amount
    )
    return parser


def _build_thresholds(options: Namespace) -> Thresholds:
    return replace(
        THRESHOLDS,
        alert_score=options.risk_threshold,
        alert_amount=options.amount_threshold,
    )
