"""Transaction version history (SCD Type 2) and status transition statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import as_money, as_score, safe_divide
from tallylake.operators.frames import alias_columns
from tallylake.operators.sequences import (
    first_after,
    last_before,
    add_window_aggregates,
    sum_before,
)
from tallylake.plans.bronze.changes import (
    LAST_DELIVERY,
    is_delete,
    filter_valid_changes,
)
from tallylake.storage.table import TableSpec

HISTORY = TableSpec("silver/transaction_history")

_TRANSACTION = ["transaction_id"]
_SOURCE_TIME = ["__source_ts_ms"]


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Return one row per transaction version, with a validity interval based on source timestamps."""
    valid_changes = filter_valid_changes(bronze)
    changes = add_window_aggregates(
        LAST_DELIVERY.winners(valid_changes),
        _TRANSACTION,
        _SOURCE_TIME,
        sample_from=valid_changes,
        successor=first_after(F.struct("__source_ts_ms", "__op")),
        earlier_versions=sum_before((~is_delete()).cast("int")),
    )
    return changes.filter(~is_delete()).select(
        "transaction_id",
        *alias_columns(
            version_no=(F.col("earlier_versions") + 1).cast("int"),
            valid_from_ms=F.col("__source_ts_ms"),
            valid_to_ms=F.col("successor.__source_ts_ms"),
            is_current=F.col("successor").isNull(),
            ended_by_delete=F.col("successor.__op").eqNullSafe("d"),
        ),
        "account_id",
        "status",
        *alias_columns(
            amount=as_money(F.col("amount")), risk_score=as_score(F.col("risk_score"))
        ),
    )


def compute_transition_statistics(bronze: DataFrame) -> DataFrame:
    """Count transitions between each pair of states and measure the time spent in the previous state."""
    valid_changes = filter_valid_changes(bronze)
    state = F.when(is_delete(), "deleted").otherwise(
        F.coalesce(F.lower("status"), F.lit("unknown"))
    )
    states = LAST_DELIVERY.winners(valid_changes).select(
        *_TRANSACTION, *_SOURCE_TIME, state.alias("to_state")
    )
    state_changes = add_window_aggregates(
        states,
        _TRANSACTION,
        _SOURCE_TIME,
        sample_from=valid_changes,
        from_state=last_before(F.col("to_state")),
    ).filter("from_state IS DISTINCT FROM to_state")
    transitions = add_window_aggregates(
        state_changes,
        _TRANSACTION,
        _SOURCE_TIME,
        sample_from=valid_changes,
        since_ms=last_before(F.col("__source_ts_ms")),
    ).filter("from_state IS NOT NULL")

    duration = F.col("__source_ts_ms") - F.col("since_ms")
    per_transaction = transitions.groupBy(
        "transaction_id", "from_state", "to_state"
    ).agg(
        *alias_columns(
            moves=F.count("*"),
            total_ms=F.sum(duration.cast("decimal(19,0)")),
            max_ms=F.max(duration),
        )
    )
    return per_transaction.groupBy("from_state", "to_state").agg(
        *alias_columns(
            transition_count=F.sum("moves"),
            transaction_count=F.count("*"),
            avg_ms=safe_divide(F.sum("total_ms"), F.sum("moves")),
            max_ms=F.max("max_ms"),
        )
    )
