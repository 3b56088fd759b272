"""Run a predefined query from the command line: ``python -m uptally --help``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from uptally.plans.catalog import available_queries, database_jobs
from uptally.session import get_spark


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    """Run the query selected on the command line and display the result or write it to Parquet."""
    options = vars(
        _build_parser(queries or available_queries() | database_jobs()).parse_args(argv)
    )
    query = options.pop("query")
    output_path = options.pop("output")
    result_df = query(get_spark(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="uptally", description="Run a ready-made query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, some rows are shown",
        )
        _session, *parameters = inspect.signature(query).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a query parameter as an option if it has a default, otherwise as a positional argument."""
    converter = (
        str if parameter.annotation in (str, str | None) else _parse_json_or_text
    )
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=converter)
    else:
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _parse_json_or_text(argument: str) -> Any:
    try:
        return json.loads(argument)
    except json.JSONDecodeError:
        return argument


if __name__ == "__main__":
    main()
