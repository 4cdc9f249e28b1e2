"""As-of and range joins on each key's timestamped events, with a cost that scales with the output size.

A join on the key with a time predicate would compare every probe row of a skewed key with all its events
in one task. Instead, events are indexed in time order, each time range is converted to an index range,
and the events are fetched with an equi-join on key and index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import union_by_name
from tallylake.operators.sequences import (
    last_before,
    add_window_aggregates,
    preceding_row_count,
)
from tallylake.storage.scratch import Scratch

# A wide range is split into chunks of this many events so that several tasks can fetch it.
EVENTS_PER_LOT = 1_000


class Timeline:
    """An index of events, each with key columns and an `event` struct whose first field `at` is an integer time.

    Results are materialized in the scratch space or read from data stored there.
    """

    def __init__(
        self, events: DataFrame, keys: Sequence[str], scratch: Scratch
    ) -> None:
        self._keys, self._scratch = list(keys), scratch
        events = scratch.save(events.select(*keys, "event")).rows
        self._events = scratch.save(
            add_window_aggregates(
                events, keys, ["event"], _number=preceding_row_count()
            )
        ).rows

    def latest(self, probes: DataFrame, until: Column) -> DataFrame:
        """Join each probe row to its key's latest `event` at or before `until`, dropping unmatched rows."""
        return (
            self._found(probes, until)
            .filter("_found IS NOT NULL")
            .select(*probes.columns, "_found.event")
        )

    def between(self, probes: DataFrame, after: Column, until: Column) -> DataFrame:
        """Join each probe row to every `event` of its key in the time range `(after, until]`."""
        with_end_index = self._found(probes, until).selectExpr(
            *probes.columns, "_found._number AS _last"
        )
        chunks = (
            self._found(with_end_index.filter("_last IS NOT NULL"), after)
            .withColumn("_first", F.expr("coalesce(_found._number + 1, 0)"))
            .filter("_first <= _last")
            .withColumn(
                "_first", F.expr(f"explode(sequence(_first, _last, {EVENTS_PER_LOT}))")
            )
        )
        event_indices = F.expr(
            f"explode(sequence(_first, least(_last, _first + {EVENTS_PER_LOT - 1}))) AS _number"
        )
        num_partitions = int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        exploded_probes = chunks.repartition(
            num_partitions, *probes.columns, "_first"
        ).select(*probes.columns, event_indices)
        return exploded_probes.join(self._events, [*self._keys, "_number"]).drop(
            "_number"
        )

    def _found(self, probes: DataFrame, until: Column) -> DataFrame:
        tagged_probes = self._scratch.save(
            probes.withColumns({"_at": until, "_is_probe": F.lit(True)})
        ).rows
        events = self._events.selectExpr(
            *self._keys,
            "event.at AS _at",
            "FALSE AS _is_probe",
            "(event, _number) AS _numbered",
        )
        order = ["_at", "_is_probe", "_numbered"]
        latest_event = last_before(F.col("_numbered"))
        with_latest_event = add_window_aggregates(
            union_by_name([tagged_probes, events]),
            self._keys,
            order,
            _found=latest_event,
        )
        return with_latest_event.filter("_is_probe").select(*probes.columns, "_found")
