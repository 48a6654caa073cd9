"""CLI entry point. Run with `python -m poolflow` or pass this file to spark-submit."""

import sys

from poolflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
