"""Precedence rules for deduplicating rows by key."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeduplicationPolicy:
    """Keeps the row with the greatest or least `order` for each key, ranking nulls last.

    If `order` is empty, rows that share a key are assumed to be exact duplicates.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    keep: Literal["greatest", "least"] = "greatest"

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key.

        Spark plans a filter on the first row number as a top-1 per key on both sides of the shuffle, so
        each task shuffles only one row even for a heavily skewed key.
        """
        if not self.order:
            return df.distinct()
        sort_order = F.desc_nulls_last if self.keep == "greatest" else F.asc_nulls_last
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*map(sort_order, self.order))
        )
        return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

    def rank(self) -> Column:
        """Return the row's sort key as a single struct, for comparison in `outranks`."""
        null_flag = F.isnotnull if self.keep == "greatest" else F.isnull
        return F.struct(
            *[field for name in self.order for field in (null_flag(name), F.col(name))]
        )

    def outranks(self, other_rank: Column) -> Column:
        """Return a condition that is true if the row takes precedence over `other_rank` or that rank is null."""
        takes_precedence = (
            self.rank() > other_rank
            if self.keep == "greatest"
            else self.rank() < other_rank
        )
        return other_rank.isNull() | takes_precedence
