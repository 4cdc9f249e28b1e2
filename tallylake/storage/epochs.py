"""Versioned Parquet directories (epochs) that make up a table.

Each write is staged in a hidden directory and committed by renaming it. Nothing is overwritten, so a
failed job leaves the table unchanged and readers never see a partial write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import Columns
from tallylake.storage import folders
from tallylake.storage.scratch import write_measured

EPOCH_COLUMN = "epoch"
LAYOUT_FILE = "_layout.json"


class EpochKind(StrEnum):
    """The type of write stored in an epoch."""

    FULL = "full"  # Replaces the whole table
    PATCH = "patch"  # Replaces the rows for a subset of keys
    SNAPSHOT = "snapshot"  # Full table state as of the write with the same epoch number


class Epoch(NamedTuple):
    """A committed write, whose fields are encoded in its directory name."""

    number: int
    kind: EpochKind
    source_version: int
    row_count: int = 0


class TableLayout(NamedTuple):
    """Table metadata that readers need but cannot infer from the Parquet files."""

    columns: Columns
    keys: Sequence[str]
    partition_by: Sequence[str]


class TableNotFoundError(LookupError):
    """Raised when no readable table exists at a path."""


class EpochStore:
    """Lists and commits the epochs of a table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def all(self) -> list[Epoch]:
        """Return all stored epochs, oldest first."""
        name_parts = [
            name.partition("=") for name in folders.list_names(self.spark, self.path)
        ]
        fields = [
            value.split("-")
            for column, _, value in name_parts
            if column == EPOCH_COLUMN and "-" in value
        ]
        return sorted(
            Epoch(int(number), EpochKind(kind), int(source_version), int(row_count))
            for number, kind, source_version, row_count in fields
        )

    def current(self) -> list[Epoch]:
        """Return the latest full or snapshot epoch, followed by any later patches."""
        epochs = self.all()
        return epochs[
            max(
                (
                    index
                    for index, epoch in enumerate(epochs)
                    if epoch.kind is not EpochKind.PATCH
                ),
                default=0,
            ) :
        ]

    def superseded(self) -> list[str]:
        """Return the epoch directories that new readers no longer need."""
        current = self.current()
        return [
            self.folder(epoch) for epoch in self.all() if current and epoch < current[0]
        ]

    def folder(self, epoch: Epoch) -> str:
        """Return the epoch's directory path. Directory names sort chronologically."""
        return f"{self.path}/{EPOCH_COLUMN}={epoch.number:010d}-{epoch.kind}-{epoch.source_version}-{epoch.row_count}"

    def layout(self) -> TableLayout:
        """Read the table layout from the latest epoch."""
        epochs = self.all()
        if not epochs:
            raise TableNotFoundError(f"no table has been written to {self.path}")
        return TableLayout(
            **json.loads(
                folders.read_text(
                    self.spark, f"{self.folder(epochs[-1])}/{LAYOUT_FILE}"
                )
            )
        )

    def add(self, rows: DataFrame, epoch: Epoch, layout: TableLayout) -> None:
        """Write the rows as the given epoch, skipping the commit if the write is a no-op."""
        is_noop_if_empty = epoch.kind is EpochKind.PATCH or [
            existing.row_count for existing in self.current()
        ] == [0]
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        try:
            row_count = write_measured(rows, staging_dir, layout.partition_by)[
                "row_count"
            ]
            if row_count or epoch.source_version or not is_noop_if_empty:
                folders.write_text(
                    self.spark,
                    f"{staging_dir}/{LAYOUT_FILE}",
                    json.dumps(layout._asdict()),
                )
                folders.rename(
                    self.spark,
                    staging_dir,
                    self.folder(epoch._replace(row_count=row_count)),
                )
        finally:
            folders.remove_temp_path(self.spark, staging_dir)
