"""Command-line interface. Maps each function in `spokeline.commands` to a subcommand and its parameters to arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from itertools import permutations
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spokeline.commands import COMMANDS, Replaced
from spokeline.errors import BadInputError, SchemaConflictError, UndrainedStreamError
from spokeline.session import build_session, scratch_scope
from spokeline.sources import filesystem
from spokeline.sources.addresses import is_service
from spokeline.sources.topics import Start
from spokeline.streaming.runs import StreamRun, require_drained

log = logging.getLogger("spokeline")

EXIT_REJECTED = 1
EXIT_DRAIN_TIMEOUT = 3


def _time_limit(text: str) -> float | None:
    return None if text == "none" else float(text)


def _add_run_options(parser: argparse.ArgumentParser, time_limit: float | None) -> None:
    options = parser.add_argument_group("stream options")
    options.add_argument(
        "--checkpoint", required=True, help="folder from which the next run resumes"
    )
    options.add_argument(
        "--start",
        type=Start,
        choices=list(Start),
        default=Start.EARLIEST,
        help="first run only",
    )
    options.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when drained",
    )
    options.add_argument(
        "--time-limit",
        type=_time_limit,
        default=time_limit,
        help="seconds or 'none' (%(default)s)",
    )
    options.add_argument(
        "--batch-bytes", type=int, help="input per micro-batch (16 MiB for each core)"
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    if get_origin(annotation) is Literal:
        return {
            "choices": get_args(annotation),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        }
    if annotation is bool:
        return {"action": "store_true"}
    value_type = next(iter(get_args(annotation)), annotation)
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "help": "replaced if it exists" if value_type is Replaced else None,
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as an option if it has a default, or as a positional argument otherwise."""
    kwargs = _get_argparse_kwargs(parameter.annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        help_kwargs = {"help": "default: %(default)s"} if parameter.default else {}
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **kwargs | help_kwargs,
        )


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command, eval_str=True).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="spokeline",
        description="Spark jobs for the trips of a bike-share service.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for command, time_limit in COMMANDS.items():
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            if parameter.annotation is StreamRun:
                _add_run_options(subparser, time_limit)
            else:
                _add_argument(subparser, parameter)
    return parser


def _validate_no_input_overwrite(
    spark: SparkSession, command: Callable, args: dict[str, Any]
) -> None:
    """Reject overwriting a directory that contains an input, since Spark deletes the output before reading."""
    values = (
        args[param.name]
        for param in _get_command_parameters(command)
        if get_origin(param.annotation) is not Literal
    )
    paths = [
        value for value in values if isinstance(value, str) and not is_service(value)
    ]
    for output, other in permutations(paths, 2):
        if isinstance(output, Replaced) and filesystem.contains(spark, output, other):
            raise BadInputError(f"Replacing {output} would destroy {other}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 1 for rejected input, 3 if a stream times out before draining."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if "checkpoint" in args:
        args["run"] = StreamRun(
            *(args.pop(option.name) for option in fields(StreamRun))
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        _validate_no_input_overwrite(spark, command, args)
        with scratch_scope(spark):
            result = command(spark, **args)
        if "run" in args and not args["run"].follow:
            require_drained(result is not False, "The stream")
    except (
        AnalysisException,
        BadInputError,
        FileExistsError,
        SchemaConflictError,
    ) as error:
        log.error("%s", error)
        return EXIT_REJECTED
    except UndrainedStreamError as error:
        log.error("%s", error)
        return EXIT_DRAIN_TIMEOUT
    return 0
