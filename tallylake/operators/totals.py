"""Grouped sums that can be fully recomputed or updated incrementally from signed changes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import alias_columns


@dataclass(frozen=True)
class GroupedSums:
    """Sums of SQL expressions grouped by `keys`. The first sum must be the group's row count."""

    keys: tuple[str, ...]
    sums: Mapping[str, str]

    def of(self, df: DataFrame, **others: Column) -> DataFrame:
        """Compute each group's totals, along with any additional aggregates in `others`."""
        sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in self.sums.items()]
        return df.groupBy(*self.keys).agg(*sums, *alias_columns(**others))

    def net_of(self, changes: DataFrame, sign: str, **others: Column) -> DataFrame:
        """Compute the net change in each total from inserts (positive sign) and deletes (negative sign)."""
        sums = [
            F.expr(f"sum(IF({sign} > 0, {expr}, -({expr}))) AS {name}")
            for name, expr in self.sums.items()
        ]
        return changes.groupBy(*self.keys).agg(*sums, *alias_columns(**others))

    def moved(self) -> Column:
        """Return a condition that is true if any of a group's net changes is non-zero."""
        return F.expr(" OR ".join(f"{name} <> 0" for name in self.sums))

    def plus(
        self, stored_totals: DataFrame, net_changes: DataFrame, **others: Column
    ) -> DataFrame:
        """Apply net changes to the stored totals, dropping groups that have no rows left."""
        combined_df = stored_totals.unionByName(net_changes, allowMissingColumns=True)
        sums = [F.sum(name).alias(name) for name in self.sums]
        count_column = next(iter(self.sums))
        return (
            combined_df.groupBy(*self.keys)
            .agg(*sums, *alias_columns(**others))
            .filter(F.col(count_column) > 0)
        )
