"""Resync a lake with missing or corrupted changes from a fresh export of the source table.

Repairs are regular change records, stamped with the export time and appended to bronze. This preserves
history, stops a replayed older change from reverting a repair, and still lets a newer change take precedence.

Every transaction is compared by row digest, and full rows are shuffled only where the digests differ.
Bronze files are immutable, so a transaction that matched the export still matches unless a file containing
one of its changes was added or removed. Verification relies on this to run incrementally, and otherwise
falls back to a full comparison.
"""

from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import epoch_millis, timestamp_literal, now
from tallylake.operators.cdc import in_source_types
from tallylake.operators.frames import empty_frame, alias_columns, union_by_name
from tallylake.operators.joins import KeySet, join_aggregated, prevent_broadcast
from tallylake.operators.parallel import run_concurrently
from tallylake.plans.bronze.changes import is_delete, latest_changes
from tallylake.plans.bronze.landing import bronze_log_spec, with_event_date
from tallylake.plans.bronze.snapshot import (
    to_change_records,
    cast_to_cdc_columns,
    select_keyed_rows,
    snapshot_table_spec,
)
from tallylake.plans.gold.tables import GoldLayer
from tallylake.plans.silver.tables import merge_both
from tallylake.schemas import TRANSACTION_COLUMNS, TRANSACTIONS, to_ddl
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.storage.table import TableSpec

REPAIRS = TableSpec("reports/resync_repairs")
CONFLICTS = TableSpec("quarantine/export_conflicts")

_KEY = TRANSACTIONS.key
_REPORTED_COLUMNS = ("account_id", "status", "amount", "risk_score", "created_at")


class ResyncMismatchError(RuntimeError):
    """Raised when the repaired lake still differs from the export, excluding conflicts."""


def resync(export: DataFrame, lake: Lake, exported_at: datetime) -> DataFrame:
    """Repair bronze, silver and gold from the export, and return each repair with its resulting values.

    Transactions are skipped if they changed at or after the export time or match one of their exported rows.
    If the export has multiple rows for an id and none match, those rows are quarantined as a `conflict`.
    Stop the lake's streams first. An interrupted run is safe to retry.
    """
    with Scratch(lake.spark) as scratch:
        export = scratch.save(
            _with_digest(select_keyed_rows(export, TRANSACTIONS))
        ).rows
        history_before = _read_change_history(lake)
        compared_files = set(history_before.inputFiles())
        exported, history = _find_mismatched_rows(
            export, history_before, exported_at, scratch
        )
        repairs = scratch.save(_differences(exported, history, exported_at)).rows
        is_conflict = F.col("repair") == "conflict"
        conflicting_rows = exported.join(
            prevent_broadcast(repairs.filter(is_conflict)), _KEY, "left_semi"
        )
        lake.table(CONFLICTS).replace(conflicting_rows.select("image.*"))
        lake.log(bronze_log_spec(TRANSACTIONS)).append(
            _repairs_to_changes(repairs.filter(~is_conflict), exported_at)
        )

        apply_to_layers(
            scratch.save(
                _read_change_history(lake).filter(_is_repair(exported_at))
            ).rows,
            lake,
        )
        history_after = _read_change_history(lake)
        appended = _read_appended_repairs(history_after, compared_files, repairs)
        if appended is None:
            exported, history = _find_mismatched_rows(
                export, history_after, exported_at, scratch
            )
        else:
            repaired = union_by_name([history, appended])
            mismatched_ids = _find_mismatched_ids(
                exported.withColumn("digest", _row_digest()),
                repaired,
                exported_at,
                scratch,
            )
            exported, history = mismatched_ids.keep(exported), mismatched_ids.keep(
                repaired
            )
        if (
            not _differences(exported, history, exported_at)
            .filter(~is_conflict)
            .isEmpty()
        ):
            raise ResyncMismatchError(
                f"{lake.root} still differs from the export of {exported_at}"
            )
        final_row = F.when(is_conflict, F.col("held")).otherwise(F.col("image"))
        return lake.store(
            REPAIRS,
            repairs.select(
                _KEY,
                "repair",
                *[final_row[name].alias(name) for name in _REPORTED_COLUMNS],
            ),
        )


def apply_to_layers(changes: DataFrame, lake: Lake) -> None:
    """Merge bronze changes into both silver tables and gold."""
    run_concurrently(
        lake.spark,
        [partial(merge_both, changes, lake), partial(GoldLayer(lake).apply, changes)],
    )


def _read_change_history(lake: Lake) -> DataFrame:
    snapshot = lake.table(snapshot_table_spec(TRANSACTIONS)).read()
    return (
        lake.log(bronze_log_spec(TRANSACTIONS))
        .read()
        .select(*snapshot.columns)
        .union(snapshot)
    )


def _read_appended_repairs(
    history: DataFrame, compared_files: set[str], repairs: DataFrame
) -> DataFrame | None:
    """Read the changes in newly added files. Return None if a file was removed or a change's id is not in `repairs`."""
    spark = history.sparkSession
    columns = TRANSACTIONS.change_columns
    current_files = set(history.inputFiles())
    if compared_files - current_files:
        return None
    new_files = [unquote(url) for url in sorted(current_files - compared_files)]
    if not new_files:
        return empty_frame(spark, columns)
    appended = spark.read.schema(to_ddl(columns)).parquet(*new_files)
    return (
        appended
        if appended.join(prevent_broadcast(repairs), _KEY, "left_anti").isEmpty()
        else None
    )


def _is_repair(exported_at: datetime) -> Column:
    return (
        F.col("__source_ts_ms") == epoch_millis(timestamp_literal(exported_at))
    ) & F.isnull("msg_offset")


def _is_newer_than_export(exported_at: datetime) -> Column:
    return (
        F.col("__source_ts_ms") >= epoch_millis(timestamp_literal(exported_at))
    ) & ~_is_repair(exported_at)


def _row_digest() -> Column:
    """Return the first 128 bits of the SHA-256 hash of a row cast to source types.

    Value lengths are included to distinguish nulls from empty strings and keep field boundaries unambiguous.
    """
    values = [F.col(name).cast("string") for name in TRANSACTION_COLUMNS]
    lengths = [
        F.ifnull(F.octet_length(value), F.lit(-1)).cast("string") for value in values
    ]
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", *lengths, *values), 256), 1, 32))


def _with_digest(export: DataFrame) -> DataFrame:
    """Add the `digest` that each exported row would have in the lake."""
    cdc_rows = export.withColumn("row", F.struct(*export.columns)).withColumns(
        cast_to_cdc_columns(TRANSACTIONS)
    )
    return in_source_types(cdc_rows, TRANSACTIONS).select(
        "row.*", _row_digest().alias("digest")
    )


def _find_mismatched_ids(
    export: DataFrame, history: DataFrame, exported_at: datetime, scratch: Scratch
) -> KeySet:
    """Return the ids whose digests differ between export and lake, ignoring those changed since the export."""
    hashed_history = in_source_types(history, TRANSACTIONS).withColumn(
        "held", F.when(~is_delete(), _row_digest())
    )
    latest = latest_changes(hashed_history).select(
        _KEY, "held", _is_newer_than_export(exported_at).alias("is_newer")
    )
    export_digests = export.groupBy(_KEY).agg(
        *alias_columns(least=F.min("digest"), greatest=F.max("digest"))
    )
    is_up_to_date = F.expr("is_newer IS TRUE OR (held <=> least AND held <=> greatest)")
    mismatches = latest.join(export_digests, _KEY, "full").filter(~is_up_to_date)
    _, mismatched_ids = KeySet.save(scratch, mismatches.select(_KEY), [_KEY])
    return mismatched_ids


def _find_mismatched_rows(
    export: DataFrame, history: DataFrame, exported_at: datetime, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the exported rows and the latest change for each transaction that differs between export and lake."""
    mismatched_ids = _find_mismatched_ids(export, history, exported_at, scratch)
    exported = _with_row_image(
        to_change_records(mismatched_ids.keep(export), TRANSACTIONS, exported_at)
    )
    return (
        scratch.save(exported).rows,
        scratch.save(latest_changes(mismatched_ids.keep(history))).rows,
    )


def _with_row_image(changes: DataFrame) -> DataFrame:
    """Add the row as two structs: `captured` in CDC types, and `image` in source types for comparison."""
    row_struct = F.struct(*TRANSACTION_COLUMNS)
    return in_source_types(
        changes.withColumn("captured", row_struct), TRANSACTIONS
    ).withColumn("image", row_struct)


def _differences(
    exported: DataFrame, history: DataFrame, exported_at: datetime
) -> DataFrame:
    """Return the `repair` type of each out-of-sync transaction, with its lake row (`held`) and one exported row."""
    latest = _with_row_image(latest_changes(history)).select(
        _KEY,
        *alias_columns(
            held=F.when(~is_delete(), F.col("image")),
            is_newer=_is_newer_than_export(exported_at),
        ),
    )
    agg_exprs = [
        "count(*) AS versions",
        "any(image <=> held) AS agrees",
        "first((image, captured)) AS one",
    ]
    export_by_key = (
        join_aggregated(prevent_broadcast(exported), latest, _KEY)
        .groupBy(_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    repair_sql = """CASE WHEN is_newer OR agrees THEN NULL
                     WHEN versions IS NULL THEN IF(held IS NULL, NULL, 'delete')
                     WHEN versions > 1 THEN 'conflict'
                     ELSE IF(held IS NULL, 'insert', 'update') END AS repair"""
    return (
        latest.join(export_by_key, _KEY, "full")
        .selectExpr(_KEY, repair_sql, "held", "one.*")
        .filter("repair IS NOT NULL")
    )


def _repairs_to_changes(repairs: DataFrame, exported_at: datetime) -> DataFrame:
    operation = F.expr(
        "CASE repair WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' ELSE 'd' END"
    )
    return with_event_date(
        repairs.select(
            _KEY,
            *[f"captured.{name}" for name in TRANSACTION_COLUMNS if name != _KEY],
            *alias_columns(
                __op=operation,
                __source_ts_ms=epoch_millis(timestamp_literal(exported_at)),
                ingested_at=now(),
            ),
        )
    )
