"""Streaming deduplication using Spark's state store, which evicts keys older than the watermark.

State size and work per micro-batch do not grow with history. The trade-off is that input must be
processed in arrival order, and rows that arrive too late are dropped and counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import to_watermark_timestamp, to_whole_seconds
from tallylake.plans.bronze.changes import CHANGE_KEY, filter_valid_changes
from tallylake.schemas import TRANSACTIONS
from tallylake.settings import ALLOWED_LATENESS
from tallylake.storage.lake import Lake
from tallylake.storage.log import LogSpec
from tallylake.streaming.jobs import (
    DEFAULT_INTERVAL,
    StreamJob,
    get_state_partition_settings,
)

DEDUPLICATED_LOG = LogSpec(
    "bronze/transactions_deduplicated", TRANSACTIONS.change_columns
)

# Use RocksDB because a backlog adds an entire micro-batch of keys to the state at once, too many for the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplication_job(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta = DEFAULT_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Build a job that appends deduplicated changes, keeping state only within `lateness` of the latest source time.

    The watermark uses the source time because `created_at` is stale for updates and deletes. Rows older
    than the watermark are dropped without a state lookup, so an evicted change is never appended twice.
    """
    deduplicated_df = (
        filter_valid_changes(bronze)
        .withColumn("source_time", to_watermark_timestamp(F.col("__source_ts_ms")))
        .withWatermark("source_time", f"{to_whole_seconds(lateness)} seconds")
        .dropDuplicates([*CHANGE_KEY, "source_time"])
    )
    writer = deduplicated_df.select(*DEDUPLICATED_LOG.columns).writeStream.format(
        "parquet"
    )
    settings = _ROCKSDB_STATE_SETTINGS | get_state_partition_settings(lake.spark)
    return StreamJob(
        "deduplication",
        lake,
        writer.option("path", lake.path(DEDUPLICATED_LOG.name)),
        interval,
        settings,
    )
