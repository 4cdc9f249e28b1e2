"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.schemas import Columns

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can identify as an empty relation."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE FALSE")


def pushdown_barrier(**columns: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    The optimizer pushes a filter below a projection by inlining the projected expressions, but it
    cannot push the filter below a generator.
    """
    return F.inline(F.array(F.struct(*alias_columns(**columns))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
