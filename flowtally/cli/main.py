"""Build the CLI from the command function signatures and dispatch the selected command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from flowtally.cli import degrees, films, monitoring, social, traffic
from flowtally.degrees import queries as degree_queries
from flowtally.films import queries as film_queries
from flowtally.monitoring import queries as monitoring_queries
from flowtally.plans.settings import get_or_create_session
from flowtally.social import queries as social_queries
from flowtally.sources.files import WRITE_OPTIONS
from flowtally.traffic import queries as traffic_queries

# Maps each command group to its description and the modules that define its commands.
CommandGroups = Mapping[str, tuple[str, Sequence[ModuleType]]]

_GROUPS = {
    "degrees": (degrees.__doc__, [degrees]),
    "films": (films.__doc__, [films]),
    "traffic": (traffic.__doc__, [traffic]),
    "social": (social.__doc__, [social]),
    "monitoring": (monitoring.__doc__, [monitoring]),
    "query": (
        "Queries over a folder of Parquet tables.",
        [
            degree_queries,
            film_queries,
            traffic_queries,
            social_queries,
            monitoring_queries,
        ],
    ),
}


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as an option if it is keyword-only or has a default, else as a positional."""
    arg_type, arg_kwargs = parameter.annotation, {}
    if get_origin(arg_type) is not None:
        if get_origin(arg_type) is not UnionType:
            arg_kwargs["nargs"] = "+"
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        arg_kwargs["action"] = "store_true"
    else:
        arg_kwargs["type"] = date.fromisoformat if arg_type is date else arg_type

    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is not parameter.empty:
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **arg_kwargs
        )
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(option, required=True, **arg_kwargs)
    else:
        parser.add_argument(parameter.name, **arg_kwargs)


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        name.replace("_", "-"), help=summary, description=description
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_parameter(parser, parameter)
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    result_group.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new folder instead"
    )
    result_group.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")
    parser.set_defaults(command=function)


def build_parser(command_groups: CommandGroups = _GROUPS) -> argparse.ArgumentParser:
    """Build the argument parser for ``flowtally <group> <command> ...``."""
    parser = argparse.ArgumentParser(prog="flowtally")
    group_subparsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (description, modules) in command_groups.items():
        group_parser = group_subparsers.add_parser(
            group,
            help=description.splitlines()[0],
            description=description.replace("``", ""),
        )
        command_subparsers = group_parser.add_subparsers(
            required=True, metavar="COMMAND"
        )
        for module in modules:
            for name, function in get_public_functions(module).items():
                _add_command(command_subparsers, name, function)
    return parser


def _output_result(
    df: DataFrame, num_rows: int, folder: str | None, file_format: str
) -> None:
    if folder is None:
        df.show(num_rows, truncate=False)
    else:
        df.write.options(**WRITE_OPTIONS[file_format]).save(folder, file_format)


def main(
    argv: Sequence[str] | None = None, command_groups: CommandGroups = _GROUPS
) -> None:
    """Parse ``argv`` and run the selected command."""
    args = vars(build_parser(command_groups).parse_args(argv))
    command, *output_args = (
        args.pop(name) for name in ("command", "show", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowtally").setLevel(logging.INFO)
    result_df = command(get_or_create_session(), **args)
    if result_df is not None:
        _output_result(result_df, *output_args)
