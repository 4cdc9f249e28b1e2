"""Health checks for bronze and silver. Each runs one or two full table scans over a few columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_divide
from tallylake.functions.times import parse_instant
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.plans.bronze.changes import is_delete
from tallylake.schemas import CHANGE_ORDER
from tallylake.storage.lake import open_table

PREVIEW_ROWS = 5
RECENT_ROWS = 1000


def preview(title: str, df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    """Print a table's schema and a few of its rows."""
    print(title)
    df.printSchema()
    df.show(num_rows)


def check_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Preview the bronze table at `path` and return its health metrics."""
    bronze = open_table(spark, path)
    preview(f"bronze at {path}", bronze)
    return check_bronze_health(bronze)


def check_silver(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Preview the silver tables in `paths`, keyed by layer name, and return one row of metrics per table."""
    metrics = []
    for layer, path in paths.items():
        silver = open_table(spark, path)
        preview(f"silver {layer} at {path}", silver)
        metrics.append(
            check_silver_health(silver).select(F.lit(layer).alias("layer"), "*")
        )
    return union_by_name(metrics)


def check_bronze_health(bronze: DataFrame) -> DataFrame:
    """Return one row of data quality counts and the latest event time. Tolerates missing CDC columns."""
    has_cdc_columns = {"__op", "__source_ts_ms"} <= set(bronze.columns)
    is_delete_row = is_delete() if "__op" in bronze.columns else F.lit(False)
    return bronze.withColumn("event_at", parse_instant(F.col("created_at"))).agg(
        *alias_columns(
            row_count=F.count("*"),
            change_columns_present=F.lit(has_cdc_columns),
            null_ids=F.count_if(F.col("transaction_id").isNull()),
            negative_amounts=F.count_if(F.col("amount") < 0),
            delete_rows=F.count_if(is_delete_row),
            unreadable_times=F.count("created_at") - F.count("event_at"),
            latest_event_at=F.max("event_at"),
        )
    )


def check_silver_health(silver: DataFrame) -> DataFrame:
    """Return one row with counts of duplicate IDs, leftover deletes and nulls, and the latest transaction time."""
    duplicates = silver.groupBy("transaction_id").count().filter("count > 1")
    metrics = silver.agg(
        *alias_columns(
            row_count=F.count("*"),
            delete_rows=F.count_if(is_delete()),
            null_scores=F.count("*") - F.count("risk_score"),
            null_times=F.count("*") - F.count("txn_timestamp"),
            latest_txn_at=F.max("txn_timestamp"),
        )
    )
    duplicate_id_count = duplicates.agg(F.count("*")).scalar().alias("duplicate_ids")
    return metrics.select("row_count", duplicate_id_count, *metrics.columns[1:])


def summarize_recent_operations(
    bronze: DataFrame, num_rows: int = RECENT_ROWS
) -> DataFrame:
    """Count total rows per CDC operation, plus rows, null IDs and negative amounts in the latest changes."""
    recent = (
        bronze.select("__op", "transaction_id", "amount", *CHANGE_ORDER)
        .orderBy(*[F.desc_nulls_last(name) for name in CHANGE_ORDER])
        .limit(num_rows)
        .withColumn("is_recent", F.lit(True))
    )
    is_recent = F.col("is_recent")
    return (
        union_by_name([bronze.groupBy("__op").count(), recent])
        .groupBy("__op")
        .agg(
            *alias_columns(
                total_count=F.sum("count"),
                recent_count=F.count_if(is_recent),
                recent_null_ids=F.count_if(
                    is_recent & F.col("transaction_id").isNull()
                ),
                recent_negative_amounts=F.count_if(is_recent & (F.col("amount") < 0)),
            )
        )
    )


def summarize_recent_tiers(silver: DataFrame, num_rows: int = RECENT_ROWS) -> DataFrame:
    """Compare risk tier counts and the overall large-transaction ratio between all rows and the latest rows."""
    group_keys = ("risk_tier", "is_large_transaction")
    scopes = ("total", "recent")
    recent = (
        silver.select(*group_keys, "txn_timestamp", "transaction_id")
        .orderBy(F.desc("txn_timestamp"), F.desc("transaction_id"))
        .limit(num_rows)
        .select(*group_keys, F.lit(1).alias("recent"))
    )
    counts = union_by_name(
        [silver.groupBy(*group_keys).agg(F.count("*").alias("total")), recent]
    ).fillna(0)
    per_tier = counts.groupBy("risk_tier").agg(
        *[F.sum(scope).alias(f"{scope}_count") for scope in scopes],
        *[
            F.expr(f"sum(IF(is_large_transaction, {scope}, 0)) AS {scope}_large")
            for scope in scopes
        ],
    )
    large_ratios = {
        f"{scope}_large_ratio": safe_divide(
            F.sum(f"{scope}_large"), F.sum(f"{scope}_count")
        )
        for scope in scopes
    }
    # There are only four tiers, so the list collected alongside the overall ratios is bounded.
    tiers = F.collect_list(F.struct("risk_tier", "total_count", "recent_count"))
    return per_tier.agg(*alias_columns(tiers=tiers, **large_ratios)).select(
        F.inline("tiers"), *large_ratios
    )
