"""Time range filters for dashboard panels."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import timestamp_literal
from tallylake.operators.frames import union_by_name


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range from `start` to `end`. A bound of None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def last(cls, duration: timedelta, as_of: datetime) -> TimeRange:
        """Return the range of the given duration ending at `as_of`."""
        return cls(as_of - duration, as_of)

    def select(self, transactions: DataFrame) -> DataFrame:
        """Filter to transactions created in the range. Rows with a null `created_at` are always excluded.

        If the table has a `txn_date` column, the bounds are also applied to it to enable partition pruning.
        """
        filtered = transactions.filter("created_at IS NOT NULL")
        for name, sql_type in transactions.dtypes:
            if name not in ("created_at", "txn_date"):
                continue
            if self.start is not None:
                filtered = filtered.filter(
                    F.col(name) >= timestamp_literal(self.start).cast(sql_type)
                )
            if self.end is not None:
                filtered = filtered.filter(
                    F.col(name) <= timestamp_literal(self.end).cast(sql_type)
                )
        return filtered


ALL_TIME = TimeRange()


def for_each_range(
    transactions: DataFrame,
    ranges: Mapping[str, TimeRange],
    build_panel: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build a panel for each named range and union the results, labelled by a `time_range` column."""
    return union_by_name(
        build_panel(time_range.select(transactions)).select(
            F.lit(name).alias("time_range"), "*"
        )
        for name, time_range in ranges.items()
    )
