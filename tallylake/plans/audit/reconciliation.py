"""Source-to-lake and bronze-to-gold reconciliation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import parse_instant
from tallylake.operators.cdc import in_source_types
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.plans.bronze.changes import (
    is_delete,
    is_valid_change,
    latest_changes,
    filter_valid_changes,
)
from tallylake.plans.silver.tables import enrich, is_removed_from_current
from tallylake.schemas import TRANSACTIONS

COMPARED_COLUMNS = ("account_id", "status", "amount", "risk_score")


class Fingerprint(NamedTuple):
    """A checksum of a table's contents that does not depend on row order or file layout."""

    row_count: int
    hash_sum: int


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Compute the fingerprint in a single pass. Null flags are hashed too, because `xxhash64` skips nulls."""
    columns = [F.col(name) for name in df.columns]
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return Fingerprint(row_count, int(hash_sum or 0))


def compare_daily_counts(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count distinct transactions per day in the source, bronze and the current state, and add a `verdict`."""
    cdc_date = parse_instant(F.col("created_at")).cast("date").alias("txn_date")
    source_date = F.col("created_at").cast("date").alias("txn_date")
    keyed_source = source.filter("transaction_id IS NOT NULL")
    upserts = filter_valid_changes(bronze).filter(~is_delete())
    layers = {
        "source_count": keyed_source.select("transaction_id", source_date).distinct(),
        "bronze_count": upserts.select("transaction_id", cdc_date).distinct(),
        "current_count": latest_changes(bronze).filter(~is_delete()).select(cdc_date),
    }
    counts = union_by_name(
        df.groupBy("txn_date").agg(F.count("*").alias(name))
        for name, df in layers.items()
    )
    return (
        counts.groupBy("txn_date")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in layers])
        .withColumn("shortfall", F.col("source_count") - F.col("current_count"))
        .withColumn(
            "verdict", F.when(F.col("shortfall") <= 0, "pass").otherwise("delayed")
        )
    )


def find_mismatches(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the transactions that differ between source and lake, which a row count check can miss.

    A transaction absent from the lake is `delayed` if it was created after the last ingestion and
    `missing_in_lake` otherwise. The two sides are unioned and grouped rather than joined, so an id that is
    heavily duplicated in the source is partially aggregated before the shuffle.
    """
    source_side = source.filter("transaction_id IS NOT NULL").select(
        "transaction_id", *COMPARED_COLUMNS, "created_at", F.lit(1).alias("source_rows")
    )
    # Encode the operation as its ASCII code, since aggregating a string would force a sort-based aggregation.
    lake_side = in_source_types(latest_changes(bronze), TRANSACTIONS).selectExpr(
        "transaction_id",
        *COMPARED_COLUMNS,
        "ascii(__op) AS lake_op",
        "__source_ts_ms AS lake_source_ts_ms"
    )
    agg_exprs = [
        F.zeroifnull(F.sum("source_rows")).alias("source_rows"),
        *[
            F.max(name).alias(name)
            for name in ("created_at", "lake_op", "lake_source_ts_ms")
        ],
    ]
    in_source = F.col("source_rows") > 0
    in_lake = F.col("lake_op").isNotNull() & (F.col("lake_op") != ord("d"))
    transactions = (
        union_by_name([source_side, lake_side])
        .groupBy("transaction_id", *COMPARED_COLUMNS)
        .agg(*agg_exprs)
        .groupBy("transaction_id")
        .agg(F.bool_or(in_source & in_lake).alias("agrees"), *agg_exprs)
    )
    last_ingested_at = bronze.agg(F.max("ingested_at")).scalar()
    issue = (
        F.when(in_source & in_lake, "differs")
        .when(in_lake, "missing_in_source")
        .when(F.col("created_at") > last_ingested_at, "delayed")
        .otherwise("missing_in_lake")
    )
    return transactions.filter((in_source | in_lake) & ~F.col("agrees")).select(
        "transaction_id",
        issue.alias("issue"),
        "source_rows",
        F.char("lake_op").alias("lake_op"),
        "lake_source_ts_ms",
    )


def count_row_outcomes(bronze: DataFrame) -> DataFrame:
    """Count bronze rows per ingest date by their bronze-to-gold outcome. Each row has exactly one outcome.

    Every valid row except a transaction's latest change is `superseded`, including duplicates and replays.
    """
    ingest_date = F.col("ingested_at").cast("date").alias("ingest_date")
    is_positive = F.col("amount") > 0
    ingest_counts = bronze.groupBy(ingest_date).agg(
        *alias_columns(row_count=F.count("*"), invalid=F.count_if(~is_valid_change()))
    )
    outcomes = {
        "deleting": F.count_if(is_delete()),
        "unreadable_time": F.count_if(is_removed_from_current() & ~is_delete()),
        "amount_not_positive": F.count_if(~is_removed_from_current() & ~is_positive),
        "in_gold": F.count_if(~is_removed_from_current() & is_positive),
    }
    outcome_counts = (
        enrich(latest_changes(bronze))
        .groupBy(ingest_date)
        .agg(*alias_columns(**outcomes))
    )
    superseded = F.col("row_count") - sum(map(F.col, outcomes), F.col("invalid"))
    return (
        ingest_counts.join(outcome_counts, "ingest_date", "left")
        .fillna(0)
        .withColumn("superseded", superseded)
    )
