"""Command-line interface: ``python -m costward <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costward import commands
from costward.queries import find_queries

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in sorted(find_queries().items()):
            print(f"{name:32} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("costward").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"costward {_to_kebab_case(command.__name__)}"
    ).getOrCreate()
    result = command(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        _show(result)
    elif isinstance(result, dict):
        for title, df in result.items():
            print(title)
            _show(df)


def _show(df: DataFrame) -> None:
    """Print the first rows, formatting doubles without scientific notation."""
    formatted_columns = {
        name: F.call_function("format_number", F.col(name), F.lit("#,##0.00####"))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.withColumns(formatted_columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per ``commands.ALL`` entry and an option per parameter."""
    parser = argparse.ArgumentParser(
        prog="costward", description="Provider cost analytics."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in commands.ALL:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=_get_doc_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    arg_type, *_ = getattr(parameter.annotation, "__args__", [parameter.annotation])
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
