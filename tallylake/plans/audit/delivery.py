"""Audits of at-least-once delivery: offset gaps, duplicates, replays and late-arriving changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import from_epoch_millis
from tallylake.operators.frames import alias_columns, union_by_name
from tallylake.operators.sequences import last_before, add_window_aggregates, max_before
from tallylake.plans.bronze.changes import is_valid_change, filter_valid_changes
from tallylake.settings import ALLOWED_LATENESS
from tallylake.storage.scratch import truncate_lineage

_TOPIC_PARTITION_COLUMNS = ("topic", "msg_partition")


def find_offset_gaps(offsets: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the lowest and highest observed offsets of each topic partition.

    A broker has few partitions, so sorting each one's offsets would concentrate the data in a few tasks.
    Instead, offsets are packed into 64-bit bitmaps before the shuffle, and only the boundaries of each
    bitmap's runs of set bits are sorted.
    """
    bitmaps = offsets.groupBy(
        *_TOPIC_PARTITION_COLUMNS,
        F.expr("shiftleft(shiftright(msg_offset, 6), 6) AS base"),
    ).agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS seen"))

    def bitmap_to_offsets_sql(bitmap: str) -> str:
        return f"transform(filter(sequence(0, 63), bit -> bit_get({bitmap}, bit) = 1), bit -> base + bit)"

    runs = bitmaps.selectExpr(
        *_TOPIC_PARTITION_COLUMNS,
        bitmap_to_offsets_sql("seen & ~shiftleft(seen, 1)") + " AS run_start",
        bitmap_to_offsets_sql("seen & ~shiftrightunsigned(seen, 1)") + " AS run_end",
    ).select(*_TOPIC_PARTITION_COLUMNS, F.inline(F.arrays_zip("run_start", "run_end")))
    return (
        add_window_aggregates(
            truncate_lineage(runs),
            _TOPIC_PARTITION_COLUMNS,
            ["run_start"],
            previous_end=last_before(F.col("run_end")),
        )
        .filter("previous_end + 1 < run_start")
        .selectExpr(
            *_TOPIC_PARTITION_COLUMNS,
            "previous_end + 1 AS first_missing",
            "run_start - 1 AS last_missing",
            "run_start - 1 - previous_end AS missing_count",
        )
    )


def compute_delivery_metrics(
    bronze: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count rows, distinct messages and messages with each delivery issue, per ingest date and partition.

    A replay duplicates an earlier change in the same partition under a new offset. A change is out of order
    if a newer change to the same transaction preceded it, and late if it took longer than `allowed_lateness`
    to reach bronze.
    """
    group_keys = ("ingest_date", "msg_partition")
    change_keys = ("msg_partition", "transaction_id", "__source_ts_ms", "__op")
    changes = bronze.withColumn("ingest_date", F.col("ingested_at").cast("date"))
    valid_changes = filter_valid_changes(changes)

    invalid_counts = (
        changes.filter(~is_valid_change())
        .groupBy(*group_keys)
        .agg(*alias_columns(rows=F.count("*"), invalid=F.count_distinct("msg_offset")))
    )
    messages = add_window_aggregates(
        valid_changes.groupBy(
            *change_keys, "msg_offset", "ingested_at", "ingest_date"
        ).agg(F.count("*").alias("copies")),
        ["msg_partition", "transaction_id"],
        ["msg_offset"],
        sample_from=valid_changes,
        newest_so_far=max_before(F.col("__source_ts_ms")),
    )
    deadline = from_epoch_millis(F.col("__source_ts_ms")) + F.lit(allowed_lateness)
    valid_counts = messages.groupBy(*group_keys).agg(
        *alias_columns(
            rows=F.sum("copies"),
            valid=F.count("*"),
            out_of_order=F.count_if(F.col("newest_so_far") > F.col("__source_ts_ms")),
            late=F.count_if(F.col("ingested_at") > deadline),
        )
    )
    first_delivery_counts = (
        valid_changes.groupBy(*change_keys)
        .agg(F.min_by("ingest_date", "msg_offset").alias("ingest_date"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("originals"))
    )
    return (
        union_by_name([invalid_counts, valid_counts, first_delivery_counts])
        .fillna(0)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                row_count=F.sum("rows"),
                message_count=F.sum("valid") + F.sum("invalid"),
                invalid_count=F.sum("invalid"),
                replay_count=F.sum("valid") - F.sum("originals"),
                out_of_order_count=F.sum("out_of_order"),
                late_count=F.sum("late"),
            )
        )
    )
