"""Config-driven CDC table definitions, so capturing a new table or column requires no code changes.

    {"transactions": {"topic": "bank.public.transactions", "key": "transaction_id", "dated_by": "created_at",
                      "columns": {"transaction_id": "bigint", "created_at": "timestamp_ntz"},
                      "added_columns": [{"name": "txn_channel", "type": "string", "default": "app"}]}}

`key` defaults to the first column, and `dated_by` to the first timestamp column. Once a table has been
ingested, do not modify its `columns`. Append new columns to `added_columns`, optionally with defaults.
"""

import re
from collections.abc import Iterable, Mapping
from typing import Any

from tallylake.schemas import TIME, AddedColumn, CapturedTable

Settings = Mapping[str, Mapping[str, Any]]

_SUPPORTED_TYPE_PATTERN = re.compile(
    rf"bigint|double|string|boolean|{TIME}|decimal\(\d+,\d+\)"
)


def tables_from_settings(settings: Settings) -> list[CapturedTable]:
    """Parse and validate the table definitions in the settings."""
    try:
        tables = [_parse_table(name, config) for name, config in settings.items()]
    except KeyError as error:
        raise ValueError(f"a table's settings lack {error}") from error
    if not tables or len({table.topic for table in tables}) < len(tables):
        raise ValueError("declare at least one table, and each with a topic of its own")
    return tables


def tables_to_settings(tables: Iterable[CapturedTable]) -> dict[str, dict[str, Any]]:
    """Convert table definitions to JSON-serializable settings."""
    return {
        table.name: {
            "topic": table.topic,
            "key": table.key,
            "dated_by": table.dated_by,
            "columns": dict(table.original_columns),
            "added_columns": [
                {
                    "name": column.name,
                    "type": column.sql_type,
                    "default": column.default,
                }
                for column in table.added_columns
            ],
        }
        for table in tables
    }


def _parse_table(name: str, config: Mapping[str, Any]) -> CapturedTable:
    columns = dict(config["columns"])
    key = config.get("key") or next(iter(columns), None)
    timestamp_column = config.get("dated_by") or next(
        (column for column in columns if columns[column] == TIME), None
    )
    table = CapturedTable(name, config["topic"], key, columns, timestamp_column)
    for column_config in config.get("added_columns", ()):
        table = table.widened(
            AddedColumn(
                column_config["name"],
                column_config["type"],
                column_config.get("default"),
            )
        )

    unsupported_types = [
        sql_type
        for sql_type in table.columns.values()
        if not _SUPPORTED_TYPE_PATTERN.fullmatch(sql_type)
    ]
    if unsupported_types:
        raise ValueError(
            f"{name} has columns of types that messages cannot carry: {', '.join(unsupported_types)}"
        )
    if columns.get(key) != "bigint" or (
        timestamp_column and columns.get(timestamp_column) != TIME
    ):
        raise ValueError(
            f"the key of {name} must be a bigint column, and dated_by a {TIME} column"
        )
    return table
