"""Declarative data quality rules and a runner that reports their results."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import alias_columns, union_by_name

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A rule evaluated on each row independently. All of a table's row rules share one scan."""

    column: str
    name: str
    is_broken: Callable[[Column], Column]


@dataclass(frozen=True)
class ValueRule:
    """A rule evaluated on a column's distinct non-null values, given as `value` and `row_count`."""

    column: str
    name: str
    count_failures: Callable[[DataFrame, Tables], DataFrame]


Rule = RowRule | ValueRule
RulesByTable = Mapping[str, Sequence[Rule]]


def not_null(column: str) -> Rule:
    """Require a non-null value in every row. This is the only rule that fails on nulls."""
    return RowRule(column, "not_null", lambda value: value.isNull())


def accepted_values(column: str, allowed: Sequence[str]) -> Rule:
    """Require every value to exactly match one of the allowed values."""
    return RowRule(column, "accepted_values", lambda value: ~value.isin(*allowed))


def in_range(column: str, low: float | None = None, high: float | None = None) -> Rule:
    """Require every value to be within the inclusive bounds. Either bound may be omitted."""
    return RowRule(
        column, "in_range", lambda value: (value < F.lit(low)) | (value > F.lit(high))
    )


def positive(column: str) -> Rule:
    """Require every value to be greater than zero."""
    return RowRule(column, "positive", lambda value: value <= 0)


def expression_is_true(column: str, condition: str) -> Rule:
    """Require that a SQL condition is never false. It may reference any column of the row."""
    return RowRule(column, "expression_is_true", lambda _: ~F.expr(condition))


def unique(column: str) -> Rule:
    """Require values to be unique. Each duplicated value counts as one failure."""
    return ValueRule(
        column,
        "unique",
        lambda values, _: values.filter("row_count > 1").groupBy().count(),
    )


def relationships(column: str, parent_table: str, parent_column: str) -> Rule:
    """Require referential integrity with a parent table's column. Each orphaned row counts as one failure."""

    def count_orphans(values: DataFrame, tables: Tables) -> DataFrame:
        return find_orphans(values, tables[parent_table], parent_column).agg(
            F.sum("row_count")
        )

    return ValueRule(column, "relationships", count_orphans)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each distinct non-null value. Aggregating first avoids skew in later joins."""
    non_null_values = df.select(F.col(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    return non_null_values.groupBy("value").agg(F.count("*").alias("row_count"))


def find_orphans(
    values: DataFrame, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose `value` has no match in the parent column."""
    return values.join(
        parent_df.select(F.col(parent_column).alias("value")).distinct(),
        "value",
        "left_anti",
    )


def run_rules(tables: Tables, rules_by_table: RulesByTable) -> DataFrame:
    """Return one result row per table, column and rule. Failed rules are reported without stopping the run."""
    return union_by_name(
        _check_table(name, tables, rules) for name, rules in rules_by_table.items()
    )


def _check_table(table_name: str, tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    df = tables[table_name]
    count_exprs = [F.count("*").alias("total_rows")]
    outcomes = []
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            count_exprs.append(
                F.count_if(rule.is_broken(F.col(rule.column))).alias(f"broken_{index}")
            )
            failures = F.col(f"broken_{index}")
        else:
            failures = F.zeroifnull(
                rule.count_failures(value_counts(df, rule.column), tables).scalar()
            )
        outcome = alias_columns(
            column_name=F.lit(rule.column), rule=F.lit(rule.name), failures=failures
        )
        outcomes.append(F.struct(*outcome))
    return (
        df.agg(*count_exprs)
        .select(F.array(*outcomes).alias("outcomes"), "total_rows")
        .select(
            F.lit(table_name).alias("table_name"), F.inline("outcomes"), "total_rows"
        )
        .withColumn("passed", F.col("failures") == 0)
    )
