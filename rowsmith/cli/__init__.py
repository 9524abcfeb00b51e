"""Command-line interface. Each function registered in :mod:`rowsmith.cli.commands` is a command.

The function's name, docstring and parameters become the command's name, help text and options.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException

from rowsmith.cli.commands import COMMANDS, OPTION_HELP
from rowsmith.cli.inputs import Inputs
from rowsmith.errors import DataError
from rowsmith.runtime.session import build_session
from rowsmith.sources.csv_cells import NULL_VALUES


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the data fails a check."""
    options = vars(build_parser().parse_args(arguments))
    command = options.pop("command")
    master = options.pop("master")
    spark_conf = dict(entry.split("=", 1) for entry in options.pop("conf"))
    na_values = options.pop("missing")
    reader = Inputs(
        build_session(master, spark_conf), na_values.split(",") if na_values else []
    )
    try:
        command(reader, **options)
    except DataError as exc:
        error_message = str(exc)
    except SparkRuntimeException as exc:
        if exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        error_message = exc.getMessageParameters()["errorMessage"]
    else:
        return 0
    print(f"error: {error_message}", file=sys.stderr)
    return 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="rowsmith",
        description="Prepare, validate and classify passenger tables on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--missing",
        default=",".join(NULL_VALUES),
        metavar="SPELLINGS",
        help="comma-separated texts that mean a missing value in CSV input; give none for files "
        "that rowsmith wrote (default: '%(default)s')",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _, *params = inspect.signature(command).parameters.values()
        for param in params:
            subparser.add_argument(
                f"--{_to_kebab_case(param.name)}",
                help=OPTION_HELP[param.name],
                required=param.default is param.empty,
                default=param.default,
                type=int if param.annotation is int else str,
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
