"""Backtests of the suspect rules and the alert threshold against raised fraud flags."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import percent
from tallylake.functions.risk import (
    threshold_independent_alert_condition,
    build_suspect_rules,
)
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.joins import join_aggregated
from tallylake.settings import THRESHOLDS, Thresholds

# Inclusive range of risk score thresholds to sweep, in hundredths.
LOWEST_STEP, HIGHEST_STEP = 50, 100


def with_confirmation(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `is_confirmed`, which is true if the transaction has at least one fraud flag."""
    flagged_ids = (
        flags.select("transaction_id")
        .distinct()
        .withColumn("is_confirmed", F.lit(True))
    )
    return join_aggregated(transactions, flagged_ids, "transaction_id").fillna(
        {"is_confirmed": False}
    )


def rule_backtest(
    staged: DataFrame, flags: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute hits, precision and recall for each suspect rule and for `any_rule` in a single pass.

    `sole_hits` counts rows matched by exactly one rule, which would be missed without that rule. Hits are
    pre-aggregated by id before joining to the flags, so a skewed id contributes only one row to the join.
    """
    rules = build_suspect_rules(limits)
    rule_names = [*rules, "any_rule"]
    match_count = reduce(add, [F.col(name).cast("int") for name in rules])
    hits_by_id = (
        staged.select("transaction_id", *alias_columns(**rules))
        .withColumn("any_rule", match_count > 0)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(name).alias(f"{name}_hits") for name in rule_names],
            *[
                F.count_if(F.col(name) & (match_count == 1)).alias(f"{name}_alone")
                for name in rule_names
            ],
        )
    )

    def sum_sql(column: str, condition: str = "TRUE") -> str:
        return f"zeroifnull(sum({column}) FILTER (WHERE {condition}))"

    metric_structs = [
        f"struct('{name}' AS rule, {sum_sql(f'{name}_hits')} AS hits,"
        f" {sum_sql(f'{name}_hits', 'is_confirmed')} AS confirmed_hits, {sum_sql(f'{name}_alone')} AS sole_hits)"
        for name in rule_names
    ]
    return (
        with_confirmation(hits_by_id, flags)
        .selectExpr(
            f"array({', '.join(metric_structs)}) AS tallies",
            f"{sum_sql('row_count', 'is_confirmed')} AS confirmed",
        )
        .select(F.inline("tallies"), "confirmed")
        .withColumns(_precision_and_recall("confirmed_hits", "hits", "confirmed"))
        .drop("confirmed")
    )


def threshold_sweep(
    transactions: DataFrame,
    accounts: DataFrame,
    flags: DataFrame,
    limits: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Compute alert volume, precision and recall at every score threshold from 0.50 to 1.00.

    Each row triggers an alert at every threshold up to its `highest_step`. The data is aggregated once by
    that step, and only the small aggregate is exploded across the thresholds.
    """
    score_step = F.floor(F.col("risk_score") * 100).cast("int")
    highest_step = F.when(
        threshold_independent_alert_condition(limits), HIGHEST_STEP
    ).otherwise(
        F.least(F.greatest(score_step, F.lit(LOWEST_STEP - 1)), F.lit(HIGHEST_STEP))
    )
    binned = transactions.filter(
        "transaction_id IS NOT NULL AND created_at IS NOT NULL"
    ).select("transaction_id", "account_id", highest_step.alias("highest_step"))
    step_counts = _count_by_highest_threshold(
        with_confirmation(binned.groupBy(binned.columns).count(), flags), accounts
    )

    def sum_alerted(column: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("highest_step") >= F.col("step"), F.col(column)))
        )

    all_steps = transactions.sparkSession.range(
        LOWEST_STEP, HIGHEST_STEP + 1, numPartitions=1
    ).toDF("step")
    exploded = step_counts.withColumn(
        "step", F.explode(F.sequence(F.lit(LOWEST_STEP), F.lit(HIGHEST_STEP)))
    )
    return (
        union_by_name([exploded, all_steps])
        .groupBy((F.col("step") / 100).cast("decimal(3,2)").alias("risk_threshold"))
        .agg(
            *alias_columns(
                alert_count=sum_alerted("rows"),
                account_count=sum_alerted("accounts"),
                confirmed_count=sum_alerted("confirmed"),
                confirmed=F.sum("confirmed"),
            )
        )
        .withColumns(
            _precision_and_recall("confirmed_count", "alert_count", "confirmed")
        )
        .drop("confirmed")
    )


def _count_by_highest_threshold(
    txn_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count total and confirmed rows of known accounts per step. Each account is counted at its highest step."""
    return (
        txn_counts.groupBy("account_id", "highest_step")
        .agg(
            *alias_columns(
                rows=F.sum("count"), confirmed=F.expr("sum(IF(is_confirmed, count, 0))")
            )
        )
        .join(accounts.select("account_id"), "account_id")
        .withColumn(
            "account_step", F.max("highest_step").over(Window.partitionBy("account_id"))
        )
        .groupBy("highest_step")
        .agg(
            *alias_columns(
                rows=F.sum("rows"),
                confirmed=F.sum("confirmed"),
                accounts=F.count_if(F.col("highest_step") == F.col("account_step")),
            )
        )
    )


def _precision_and_recall(
    confirmed_hits_col: str, hits_col: str, total_confirmed_col: str
) -> dict[str, Column]:
    return {
        "precision_pct": percent(F.col(confirmed_hits_col), F.col(hits_col)),
        "recall_pct": percent(F.col(confirmed_hits_col), F.col(total_confirmed_col)),
    }
