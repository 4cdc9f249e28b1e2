"""Shared CLI options, with helpers to parse them and load the tables they refer to."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.silver.tables import to_source_rows
from tallylake.schemas import ACCOUNTS, TRANSACTIONS
from tallylake.sources.files import require_columns
from tallylake.sources.relational import Location, RelationalTable
from tallylake.storage.lake import read_source

# A command returns its exit status, or None for success.
Command = Callable[[SparkSession, Namespace], int | None]

_LOCATION_FORMAT_HELP = "as a path or jdbc:URL#TABLE"
_LOCATION_HELP = {
    "lake": "root folder of the lake",
    "data": "folder of Parquet extracts",
    "bronze": "a bronze table of transaction changes",
    "silver": "the current-state silver table",
    "changes": "the silver change log",
    "table": "a table of the lake",
    "transaction-files": "Parquet file or folder in which transactions arrive",
    "flag-files": "Parquet file or folder in which fraud flags arrive",
    "transactions": f"the source's transaction table or silver, {_LOCATION_FORMAT_HELP}",
    "accounts": f"the source's account table or its replica, {_LOCATION_FORMAT_HELP}",
    "flags": f"the source's table of fraud flags, {_LOCATION_FORMAT_HELP}",
    "extract": f"the table that the replica starts from, {_LOCATION_FORMAT_HELP}",
    "target": f"the serving table, {_LOCATION_FORMAT_HELP}",
}

# Database credentials come from environment variables to keep them off the command line.
_JDBC_CREDENTIAL_ENV_VARS = {
    "user": "TALLYLAKE_JDBC_USER",
    "password": "TALLYLAKE_JDBC_PASSWORD",
}

_MAX_DISPLAY_ROWS = 100


@dataclass(frozen=True)
class Commands:
    """Registers functions as subcommands, using each function's name and its docstring as the help text."""

    add_parser: Callable[..., ArgumentParser]

    def add(self, handler: Command, *location_options: str) -> ArgumentParser:
        """Register a subcommand with the given required location options and return its parser."""
        parser = self.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        parser.set_defaults(run=handler)
        for option in location_options:
            parser.add_argument(
                f"--{option}",
                required=True,
                metavar="PATH",
                help=_LOCATION_HELP[option],
            )
        return parser


def add_as_of_option(parser: ArgumentParser) -> ArgumentParser:
    """Add the `--as-of` option, which defaults to the current UTC time."""
    now = datetime.now(UTC).replace(tzinfo=None)
    parser.add_argument(
        "--as-of", type=utc_time, default=now, metavar="TIME", help="default: now"
    )
    return parser


def parse_table_location(text: str) -> Location:
    """Parse `jdbc:URL#TABLE` into a RelationalTable, or return a path unchanged."""
    if not text.startswith("jdbc:"):
        return text
    url, _, table_name = text.rpartition("#")
    if not url or not table_name:
        raise ValueError("a relational table is given as jdbc:URL#TABLE")
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _JDBC_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return RelationalTable(url, table_name, credentials)


def load_transactions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the `--transactions` table and validate it against the declared schema."""
    df = to_source_rows(
        read_source(spark, parse_table_location(options.transactions), TRANSACTIONS.key)
    )
    require_columns(df, TRANSACTIONS.columns, "the transaction table")
    return df


def accounts_of(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the `--accounts` table and validate it against the declared schema."""
    df = read_source(spark, parse_table_location(options.accounts), ACCOUNTS.key)
    return require_columns(df, ACCOUNTS.columns, "the account table")


def show(df: DataFrame) -> None:
    """Print the first rows of a DataFrame without truncating values."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def number(text: str) -> Decimal:
    """Parse a numeric option value into a Decimal."""
    return Decimal(str(float(text)))


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime. Values without an offset are assumed to be UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
