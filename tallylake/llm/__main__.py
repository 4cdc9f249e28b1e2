"""Run a corpus query and write its result: `python -m tallylake.llm NAME --data FOLDER --output PATH`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallylake.llm import queries
from tallylake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
        and function is not queries.read_documents
    }
    parser = ArgumentParser(
        prog="python -m tallylake.llm", description="Run one operator over a corpus."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet or embeddings.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet folder"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        build_session(f"tallylake {args.name}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
