"""Command-line interface generated from the function signatures in `poolflow.commands`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from poolflow.chain import BlockRange
from poolflow.commands import COMMANDS
from poolflow.errors import PoolflowError
from poolflow.jobs.result import JobResult
from poolflow.session import build_session

MAX_DISPLAY_ROWS = 20


def block_range(text: str) -> BlockRange:
    """Parse a block range in FIRST-LAST format."""
    first, last = text.split("-")
    return BlockRange(int(first), int(last))


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


ARGUMENT_OPTIONS_BY_TYPE = {
    BlockRange: {"type": block_range, "metavar": "FIRST-LAST"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": moment, "metavar": "YYYY-MM-DDTHH:MM"},
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, arg_options = parameter.annotation, {}
    while get_args(arg_type):
        if get_origin(arg_type) is list:
            arg_options["nargs"] = "+"
        arg_type = get_args(arg_type)[0]
    arg_options |= ARGUMENT_OPTIONS_BY_TYPE[arg_type]
    if parameter.default is parameter.empty:
        arg_options["required"] = True
    else:
        arg_options["default"] = parameter.default
        if arg_type in (int, str) and parameter.default is not None:
            arg_options["help"] = "default: %(default)s"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **arg_options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per registered command."""
    parser = argparse.ArgumentParser(
        "poolflow", description="Liquidity-pool analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave unset under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, metavar="N", help="print this many result rows"
    )
    parser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write all result rows as Parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report or rows, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    name, master, show, save = (
        options.pop(key) for key in ("command", "master", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = COMMANDS[name](build_session(master), **options)
    except (PoolflowError, AnalysisException) as error:
        print(f"poolflow {name}: {error}", file=sys.stderr)
        return 1

    is_job = isinstance(result, JobResult)
    result_df = result.rows if is_job else result
    if is_job:
        print(json.dumps(result.report, indent=2))
    if save:
        result_df.write.parquet(save)
    if show or not (is_job or save):
        result_df.show(show or MAX_DISPLAY_ROWS, truncate=False)
    return 1 if is_job and result.stopped else 0
