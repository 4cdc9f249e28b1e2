"""CLI entry point. Run with `python -m tallylake`, or pass this file to `spark-submit`."""

import sys

from tallylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
