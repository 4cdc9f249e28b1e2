"""Command-line interface. Options are validated before a Spark session is started."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from tallylake.catalog import discover_queries
from tallylake.cli import batch, learning, reports, streams
from tallylake.cli.options import Commands
from tallylake.session import build_session
from tallylake.storage.epochs import TableNotFoundError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 for a failed check, 2 for invalid input."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        return options.run(build_session(f"tallylake {options.command}"), options) or 0
    except (TableNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(
        prog="tallylake", description="Jobs and reports of the transaction lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for module in (streams, batch, learning, reports):
        module.register(Commands(subparsers.add_parser))
    return parser
