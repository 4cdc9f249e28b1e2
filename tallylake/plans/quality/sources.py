"""Data quality checks for source extracts: freshness, orphaned foreign keys and duplicate keys."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import MINUTE, timestamp_literal, seconds_between
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.joins import KeySet
from tallylake.operators.rules import Tables, value_counts, find_orphans
from tallylake.storage.scratch import Scratch

TableColumn = tuple[str, str]


def freshness(
    tables: Tables,
    loaded_at_columns: Mapping[str, str],
    as_of: datetime,
    warn_after: timedelta = 2 * MINUTE,
    error_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Mark each table `pass`, `warn` or `error` by the age of its latest row, or `error` if it has no timestamps."""
    latest_per_table = union_by_name(
        tables[name].select(
            *alias_columns(table_name=F.lit(name), latest_at=F.max(column))
        )
        for name, column in loaded_at_columns.items()
    )
    latest = F.col("latest_at")
    status = (
        F.when(latest >= timestamp_literal(as_of - warn_after), "pass")
        .when(latest >= timestamp_literal(as_of - error_after), "warn")
        .otherwise("error")
    )
    return latest_per_table.withColumns(
        {
            "age_seconds": seconds_between(latest, timestamp_literal(as_of)),
            "freshness": status,
        }
    )


def find_orphan_keys(
    tables: Tables, foreign_keys: Mapping[TableColumn, Sequence[TableColumn]]
) -> DataFrame:
    """Return orphaned foreign key values with their child row counts. Each parent table is joined once."""
    orphans = []
    for (parent, key), children in foreign_keys.items():
        reference_counts = union_by_name(
            value_counts(tables[child], column).withColumns(
                {"child_table": F.lit(child), "child_column": F.lit(column)}
            )
            for child, column in children
        )
        orphans.append(find_orphans(reference_counts, tables[parent], key))
    return union_by_name(orphans).selectExpr(
        "child_table", "child_column", "value AS missing_id", "row_count AS child_rows"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count, distinct version count and differing columns.

    Duplicates are detected from the key column alone, so full rows are shuffled only for those keys.
    """
    counts = (
        value_counts(df, key).filter("row_count > 1").withColumnRenamed("value", key)
    )
    _, duplicate_keys = KeySet.save(Scratch(df.sparkSession), counts, [key])
    versions = (
        duplicate_keys.keep(df).groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    )
    differing_columns = [
        F.when(
            F.expr(
                f"min(`{name}`) <> max(`{name}`) OR count(`{name}`) NOT IN (0, count(*))"
            ),
            name,
        )
        for name in df.columns
        if name != key
    ]
    return versions.groupBy(key).agg(
        *alias_columns(
            row_count=F.sum("_rows"),
            version_count=F.count("*"),
            differing_columns=F.concat_ws(",", *differing_columns),
        )
    )
