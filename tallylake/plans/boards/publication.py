"""Publish the lake as plain Parquet for any SQL engine, and compute dashboard panels from those files alone."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.numbers import coalesce_to_zero
from tallylake.functions.times import timestamp_literal
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.parallel import run_concurrently
from tallylake.plans.boards.fraud import ORANGE_FROM, RED_FROM
from tallylake.plans.boards.panels import PANEL_QUERIES
from tallylake.plans.gold.tables import GOLD_TABLES, compute_contributions
from tallylake.plans.silver.tables import CURRENT, to_source_rows
from tallylake.schemas import MONEY_TOTAL
from tallylake.settings import THRESHOLDS
from tallylake.storage.lake import Lake
from tallylake.storage.serving import publishing

# Maps each published table to the column that is summed to reconcile it with the lake.
CONTROL_TOTAL_COLUMNS = {
    "transactions": "amount",
    "accounts": "balance",
    "fraud_summary": "total_amount",
    "volume_by_minute": "total_volume",
    "account_risk_profile": "total_txns",
}


def refresh_dashboards(
    lake: Lake,
    accounts: DataFrame,
    target_dir: str,
    start: datetime,
    end: datetime,
    panels: Mapping[str, str] = PANEL_QUERIES,
) -> None:
    """Publish the tables in `CONTROL_TOTAL_COLUMNS` to `target_dir`, with each panel's result under `panels/`.

    Silver is read once and the gold tables are aggregated from that published copy, so all five tables are
    consistent even while streams are writing. All outputs become visible together, and a failed refresh
    leaves the previous version in place.
    """
    spark = lake.spark
    current = lake.table(CURRENT).read()
    parameters = {
        "start": timestamp_literal(start),
        "end": timestamp_literal(end),
        "high_score": THRESHOLDS.high_score,
    }
    parameters |= {"orange_from": ORANGE_FROM, "red_from": RED_FROM}

    def write_tables(tables: Mapping[str, DataFrame], base_dir: str) -> None:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{base_dir}/{name}")
                for name, df in tables.items()
            ],
        )

    with publishing(spark, target_dir) as staging_dir:
        write_tables(
            {"transactions": to_source_rows(current), "accounts": accounts}, staging_dir
        )
        write_tables(
            _build_gold_tables(spark.read.parquet(f"{staging_dir}/transactions")),
            staging_dir,
        )
        published = _read_tables(spark, staging_dir)
        write_tables(
            {
                name: spark.sql(query, parameters, **published)
                for name, query in panels.items()
            },
            f"{staging_dir}/panels",
        )


def compute_published_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return the row count and control total of each published table."""
    return union_by_name(
        df.select(
            *alias_columns(
                table_name=F.lit(name),
                row_count=F.count("*"),
                control_total=coalesce_to_zero(
                    F.sum(CONTROL_TOTAL_COLUMNS[name]), MONEY_TOTAL
                ),
            )
        )
        for name, df in _read_tables(spark, target_dir).items()
    )


def _build_gold_tables(transactions: DataFrame) -> dict[str, DataFrame]:
    contributions = compute_contributions(
        transactions.withColumnRenamed("created_at", "txn_timestamp")
    )
    return {
        table.spec.name.removeprefix("gold/"): table.build(contributions).select(
            *table.spec.columns
        )
        for table in GOLD_TABLES
    }


def _read_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.parquet(f"{base_dir}/{name}") for name in CONTROL_TOTAL_COLUMNS
    }
