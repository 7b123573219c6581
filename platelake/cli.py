"""Command-line interface with one subcommand for each function in `platelake.commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platelake.commands import COMMANDS
from platelake.runtime import materialize, releasing_tables
from platelake.session import build_session

MAX_DISPLAY_ROWS = 100
DESCRIPTION = "Jobs of the licence-plate data lake."

_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
}


def build_parser(
    commands: Sequence[Callable] = COMMANDS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with options derived from each command's signature."""
    parser = argparse.ArgumentParser(prog="platelake", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or not parameter.default
                    else "default: %(default)s"
                ),
                **_OPTION_TYPES[parameter.annotation],
            )
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--report", help="write the whole result to this new folder"
            )
    return parser


@releasing_tables()
def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a parsed command and show or write its result. Return 1 if any check failed, else 0."""
    options = dict(vars(arguments))
    command = options.pop("command")
    report_path = options.pop("report", None)
    result = command(spark, **options)
    if result is None:
        return 0
    has_checks = "passed" in result.columns
    if has_checks:
        result = materialize(result)
    if report_path:
        result.write.parquet(report_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(has_checks and not result.filter("NOT passed").isEmpty())


def main(
    argv: Sequence[str] | None = None,
    commands: Sequence[Callable] = COMMANDS,
    description: str = DESCRIPTION,
) -> int:
    """Parse the arguments, start a Spark session and run the command."""
    parser = build_parser(commands, description)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("platelake").setLevel(logging.INFO)
    spark = build_session(f"platelake {arguments.command.__name__}")
    try:
        return run(spark, arguments)
    except ValueError as error:
        parser.error(str(error))
    finally:
        spark.stop()
