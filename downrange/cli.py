"""CLI that exposes each function in `commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from downrange import commands
from downrange.jobs.load import LoadFailed
from downrange.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit code is 1 for a failed load or check, 2 for invalid settings."""
    options = vars(_parser().parse_args(argv))
    command, master, num_rows = (
        options.pop(name) for name in ("command", "master", "rows")
    )
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("downrange").setLevel(logging.INFO)
    try:
        result = command(build_session(master), **options)
    except (LoadFailed, commands.ChecksFailed) as error:
        print(error, file=sys.stderr)
        return 1
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 2
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=60)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="downrange", description="Launch-market analytics."
    )
    parser.add_argument("--master", help="Spark master URL; by default, spark-submit's")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a report to show"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.all_commands().items():
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        if annotation is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(annotation) is Literal:
            kwargs = {
                "choices": get_args(annotation),
                "metavar": name.upper(),
                "help": "%(choices)s",
            }
        else:
            kwargs = {
                "type": int if int in (annotation, *get_args(annotation)) else str
            }
        default = None if required else parameter.default
        parser.add_argument(
            f"--{name.replace('_', '-')}", required=required, default=default, **kwargs
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="write the whole report to this new Parquet folder"
        )
