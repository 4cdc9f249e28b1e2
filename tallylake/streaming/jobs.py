"""Utilities for starting, monitoring and stopping streaming jobs."""

from __future__ import annotations

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallylake.storage.lake import Lake

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL = timedelta(seconds=30)


@dataclass(frozen=True)
class StreamJob:
    """A runnable stream and its sink, checkpointed in the lake under the job name.

    `conclude` is an optional callback for work that needs all input so far, or must run even without
    new input. When it is set, the job runs in cycles: process the backlog, call `conclude`, and wait
    for the next interval.
    """

    name: str
    lake: Lake
    writer: DataStreamWriter
    interval: timedelta = DEFAULT_INTERVAL
    default_settings: Mapping[str, str] = field(default_factory=dict)
    conclude: Callable[[], None] | None = None

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0):
            raise ValueError(f"the trigger interval of {self.name} must be positive")

    def start(self) -> StreamingQuery | PeriodicJobRunner:
        """Start the job in the background, running one micro-batch or cycle per interval."""
        if self.conclude:
            return PeriodicJobRunner(self)
        return self._start(
            processingTime=f"{self.interval // timedelta(milliseconds=1)} milliseconds"
        )

    def catch_up(
        self, should_stop: Callable[[], bool] = lambda: False
    ) -> StreamingQuery:
        """Process all input available since the last checkpoint, then stop."""
        query = self._start(availableNow=True)
        try:
            while not query.awaitTermination(1):
                if should_stop():
                    return query
        finally:
            query.stop()
        if self.conclude:
            self.conclude()
        return query

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        writer = self.writer.option(
            "checkpointLocation", self.lake.checkpoint(self.name)
        ).trigger(**trigger_options)
        with _session_defaults(self.lake.spark, self.default_settings):
            return writer.start()


class PeriodicJobRunner:
    """Run a job's `catch_up` once per interval. Failures are logged and retried in the next cycle.

    Member names match `StreamingQuery` so that both can be monitored the same way.
    """

    def __init__(self, job: StreamJob) -> None:
        self.recentProgress: list[StreamingQueryProgress] = []
        self._stopping = threading.Event()
        self._thread = threading.Thread(
            target=self._run, args=[job], name=job.name, daemon=True
        )
        self._thread.start()

    def awaitTermination(self, timeout: float) -> bool:
        """Wait up to `timeout` seconds and return whether the job has terminated."""
        self._thread.join(timeout)
        return not self._thread.is_alive()

    def stop(self) -> None:
        """Stop the job and block until it terminates."""
        self._stopping.set()
        self._thread.join()

    def _run(self, job: StreamJob) -> None:
        start_time = time.monotonic()
        interval_seconds = job.interval.total_seconds()
        while not self._stopping.is_set():
            try:
                self.recentProgress = job.catch_up(self._stopping.is_set).recentProgress
            except Exception:
                logger.exception("a cycle of %s failed", job.name)
            self._stopping.wait(
                interval_seconds - (time.monotonic() - start_time) % interval_seconds
            )


def foreach_batch_job(
    name: str,
    lake: Lake,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: timedelta,
) -> StreamJob:
    """Build a job that calls `process_batch` on each micro-batch. Rows may be redelivered after a failure."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return StreamJob(name, lake, writer, interval)


def backfill_and_skip_backlog(
    name: str, lake: Lake, stream_df: DataFrame, backfill: Callable[[], None]
) -> None:
    """Run a backfill over the stream's entire source and advance the named job's checkpoint past the backlog.

    The stream records the available offsets before the backfill starts, without reading the data, and
    commits them once it finishes. The job processes any later input, plus the backlog if the backfill fails.
    """
    backfill_once = cache(backfill)
    foreach_batch_job(
        name, lake, stream_df, lambda _: backfill_once(), DEFAULT_INTERVAL
    ).catch_up()
    # An empty backlog triggers no micro-batch, so the backfill may not have run yet.
    backfill_once()


def get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings that give a stateful job one state store partition per core in local mode.

    Spark defaults to 200. The count is not overridden on a cluster, because it cannot change once checkpointed.
    """
    spark_context = spark.sparkContext
    is_local = spark_context.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(spark_context.defaultParallelism)}
        if is_local
        else {}
    )


def run(jobs: Sequence[StreamJob], once: bool = False) -> None:
    """Run the jobs concurrently until one terminates or SIGINT or SIGTERM is received, then stop them all.

    If a job fails, its exception is raised after the others have stopped. With `once`, the jobs instead
    process their backlogs sequentially, so each sees the previous job's output.
    """
    if once:
        for job in jobs:
            _log_batches(job, job.catch_up(), after=-1)
        return
    queries = []
    last_logged_batch_ids = {job.name: -1 for job in jobs}
    with _stop_event_on_signal() as stop_event, ExitStack() as stack:
        for job in jobs:
            queries.append(job.start())
            stack.callback(queries[-1].stop)
        while not stop_event.is_set() and not any(
            query.awaitTermination(1) for query in queries
        ):
            for job, query in zip(jobs, queries, strict=True):
                last_logged_batch_ids[job.name] = _log_batches(
                    job, query, after=last_logged_batch_ids[job.name]
                )
        logger.info("stopping %d streams", len(queries))


def report_late_rows(query: StreamingQuery) -> int:
    """Log and return the number of late rows dropped by the watermark in the query's recent micro-batches."""
    dropped_count = sum(map(_count_late_rows, query.recentProgress))
    logger.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%d rows were dropped as late",
        dropped_count,
    )
    return dropped_count


def _count_late_rows(batch: StreamingQueryProgress) -> int:
    return sum(operator.numRowsDroppedByWatermark for operator in batch.stateOperators)


def _log_batches(job: StreamJob, query: StreamingQuery, after: int) -> int:
    """Log non-empty micro-batches with IDs greater than `after`. Return the last ID, or `after` if there are none.

    Spark counts an input row each time the sink reads it, so a merge can count a row up to three times.
    """
    batches = [
        batch
        for batch in query.recentProgress
        if batch.batchId > after and batch.numInputRows
    ]
    for batch in batches:
        metrics = (
            batch.batchId,
            batch.numInputRows,
            batch.batchDuration,
            _count_late_rows(batch),
        )
        logger.info(
            "%s, batch %d: %d row reads in %d ms, %d dropped as late",
            job.name,
            *metrics,
        )
    return batches[-1].batchId if batches else after


@contextmanager
def _stop_event_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. PySpark's own handler breaks in-flight JVM calls."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signums = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A stream copies the config when it starts."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
