"""Batch commands that build or maintain tables. All are safe to rerun."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tallylake.cli.options import (
    Commands,
    accounts_of,
    show,
    parse_table_location,
    load_transactions,
    utc_time,
    add_as_of_option,
)
from tallylake.plans.audit import resync as healing
from tallylake.plans.boards.publication import (
    compute_published_totals,
    refresh_dashboards,
)
from tallylake.plans.boards.refresh import refresh_boards
from tallylake.plans.bronze.compaction import compact_log
from tallylake.plans.bronze.snapshot import load_snapshot
from tallylake.plans.gold.reports import publish_profiles
from tallylake.plans.gold.tables import ACCOUNT_PROFILES
from tallylake.plans.models.build import (
    TAGS,
    TEST_REPORT,
    build_models,
    compute_control_totals,
    run_batch_pipeline,
)
from tallylake.plans.silver import tables as silver
from tallylake.storage.lake import Lake, open_table
from tallylake.storage.table import Table


def register(registry: Commands) -> None:
    """Register the batch commands."""
    add_as_of_option(registry.add(snapshot, "lake", "transactions"))
    registry.add(backfill, "bronze", "silver")
    registry.add(rebuild, "lake", "bronze", "accounts")
    parser = registry.add(models, "lake", "transactions", "accounts")
    parser.add_argument("--tags", nargs="+", choices=TAGS, default=TAGS)
    parser.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a data test failed"
    )
    add_as_of_option(registry.add(boards, "lake", "transactions", "accounts"))
    parser = add_as_of_option(registry.add(dashboards, "lake", "accounts", "target"))
    parser.add_argument(
        "--since",
        required=True,
        type=utc_time,
        metavar="TIME",
        help="start of the panels' range",
    )
    parser = registry.add(resync, "lake", "transactions")
    parser.add_argument("--exported-at", required=True, type=utc_time, metavar="TIME")
    registry.add(publish, "lake", "target")
    registry.add(compact, "table")
    parser = registry.add(compact_bronze, "lake", "bronze")
    parser.add_argument("--horizon", required=True, type=utc_time, metavar="TIME")


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap a lake from a snapshot of the transaction table, before its streams first run."""
    lake = Lake(spark, options.lake)
    snapshot_df = load_snapshot(
        parse_table_location(options.transactions), lake, options.as_of
    )
    healing.apply_to_layers(snapshot_df, lake)


def resync(spark: SparkSession, options: Namespace) -> None:
    """Repair a lake from a fresh export of the transaction table and show repair counts by type."""
    repairs_df = healing.resync(
        load_transactions(spark, options),
        Lake(spark, options.lake),
        options.exported_at,
    )
    show(repairs_df.groupBy("repair").count())


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a current-state silver table from bronze, creating it or merging into it."""
    silver.backfill(spark, options.bronze, options.silver)


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver, gold and the marts in batch from a bronze table."""
    bronze_df = open_table(spark, options.bronze)
    accounts_df = accounts_of(spark, options)
    show(
        compute_control_totals(
            run_batch_pipeline(bronze_df, accounts_df, Lake(spark, options.lake))
        )
    )


def models(spark: SparkSession, options: Namespace) -> int:
    """Build and test the staging views and marts."""
    lake = Lake(spark, options.lake)
    built_models = build_models(
        load_transactions(spark, options),
        accounts_of(spark, options),
        lake,
        options.tags,
    )
    failed_tests_df = lake.table(TEST_REPORT).read().filter("NOT passed")
    show(compute_control_totals(built_models))
    show(failed_tests_df)
    return int(options.strict and not failed_tests_df.isEmpty())


def boards(spark: SparkSession, options: Namespace) -> None:
    """Materialize the panel data for the fraud and health dashboards."""
    lake = Lake(spark, options.lake)
    refresh_boards(
        load_transactions(spark, options),
        accounts_of(spark, options),
        lake,
        options.as_of,
    )


def dashboards(spark: SparkSession, options: Namespace) -> None:
    """Publish transactions, accounts, gold tables and both dashboards' panels as plain Parquet."""
    lake = Lake(spark, options.lake)
    accounts_df = accounts_of(spark, options)
    refresh_dashboards(lake, accounts_df, options.target, options.since, options.as_of)
    show(compute_published_totals(spark, options.target))


def publish(spark: SparkSession, options: Namespace) -> None:
    """Sync the gold account profiles to the serving store."""
    profiles_df = open_table(
        spark, Lake(spark, options.lake).path(ACCOUNT_PROFILES.spec.name)
    )
    publish_profiles(profiles_df, parse_table_location(options.target))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's patches into a snapshot. Safe to run while its stream is active."""
    Table.at(spark, options.table).compact()


def compact_bronze(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of bronze with history before the horizon compacted to one change per transaction."""
    compact_log(
        open_table(spark, options.bronze), Lake(spark, options.lake), options.horizon
    )
