"""Commands that report on tables."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tallylake.catalog import Query, discover_queries
from tallylake.cli.options import (
    Commands,
    accounts_of,
    show,
    load_transactions,
    utc_time,
    add_as_of_option,
)
from tallylake.plans.alerts import polling
from tallylake.plans.alerts.alarms import evaluate_alarms
from tallylake.plans.quality import layers
from tallylake.storage.epochs import EpochStore
from tallylake.storage.lake import open_table


def register(registry: Commands) -> None:
    """Register the reporting commands."""
    parser = registry.add(query, "data")
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        dest="parameters",
    )
    parser.add_argument(
        "--output", metavar="PATH", help="write the result to this new Parquet folder"
    )

    parser = registry.add(poll, "transactions", "accounts")
    parser.add_argument("--after", required=True, type=utc_time, metavar="TIME")
    parser.add_argument(
        "--delivered",
        type=int,
        help="alerts at exactly that time that were already seen",
    )

    add_as_of_option(registry.add(alarms, "transactions"))
    registry.add(check_bronze, "bronze")
    registry.add(check_silver, "changes", "silver")
    registry.add(preview, "table").add_argument(
        "--rows", type=int, default=layers.PREVIEW_ROWS
    )
    registry.add(superseded, "table")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of extracts."""
    query_fn = discover_queries()[options.name]
    result_df = query_fn(
        spark, options.data, **_parse_query_parameters(query_fn, options.parameters)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        show(result_df)


def poll(spark: SparkSession, options: Namespace) -> None:
    """Show the next page of alerts and the cursor options for the following page."""
    cursor = polling.Cursor(options.after, options.delivered)
    alerts_df, cursor = polling.poll(
        load_transactions(spark, options), accounts_of(spark, options), cursor
    )
    show(alerts_df)
    delivered_option = (
        "" if cursor.delivered is None else f" --delivered {cursor.delivered}"
    )
    print(f"next page: --after {cursor.time.isoformat()}{delivered_option}")


def alarms(spark: SparkSession, options: Namespace) -> int:
    """Check that transactions are arriving and being scored. Exit with status 1 if not."""
    alarm_state = evaluate_alarms(
        load_transactions(spark, options), options.as_of
    ).first()
    print(alarm_state.asDict())
    return int(alarm_state["no_data_alarm"] or alarm_state["null_rate_alarm"])


def check_bronze(spark: SparkSession, options: Namespace) -> None:
    """Show health checks for a bronze table and a breakdown of its latest changes by operation."""
    show(layers.check_bronze(spark, options.bronze))
    show(layers.summarize_recent_operations(open_table(spark, options.bronze)))


def check_silver(spark: SparkSession, options: Namespace) -> None:
    """Show health checks for both silver tables and a breakdown of the latest transactions by risk tier."""
    show(
        layers.check_silver(
            spark, {"changes": options.changes, "current": options.silver}
        )
    )
    show(layers.summarize_recent_tiers(open_table(spark, options.silver)))


def preview(spark: SparkSession, options: Namespace) -> None:
    """Show the schema and a few rows of any table."""
    layers.preview(options.table, open_table(spark, options.table), options.rows)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List table directories superseded by a later snapshot, for a retention job to remove."""
    for path in EpochStore(spark, options.table).superseded():
        print(path)


def _parse_query_parameters(
    query_fn: Query, assignments: Sequence[str]
) -> dict[str, int | datetime]:
    """Parse `name=value` strings into query keyword arguments. Each value is an integer or a timestamp."""
    _, _, *valid_names = inspect.signature(query_fn).parameters
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in valid_names:
            raise ValueError(
                f"{query_fn.__name__} takes {', '.join(valid_names) or 'no parameters'}, not {name}"
            )
        parameters[name] = (
            int(raw_value) if raw_value.isdigit() else utc_time(raw_value)
        )
    return parameters
