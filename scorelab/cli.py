"""Run any job from the command line: ``python -m scorelab <job> --data-dir ...``.

Every public function in the job modules is a subcommand, and its keyword arguments are the options.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from scorelab.plans import (
    decisions,
    evaluation,
    explanation,
    exploration,
    fairness,
    features,
    ingestion,
    lifecycle,
    quality,
    serving,
    streams,
    survival,
    tracking,
    training,
    tuning,
)
from scorelab.session import build_session

JOB_MODULES = (
    ingestion,
    quality,
    exploration,
    features,
    training,
    tuning,
    lifecycle,
    evaluation,
    decisions,
    fairness,
    survival,
    explanation,
    serving,
    tracking,
    streams,
)
DESCRIPTION = "Train, evaluate, audit and serve exit-risk models."


def discover_jobs(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name, in workflow order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parse(kind: type, text: str) -> Any:
    """Parse an option value as type ``kind``. Dataclasses use the format ``field=value,field=value``."""
    try:
        if dataclasses.is_dataclass(kind):
            field_types = typing.get_type_hints(kind)
            pairs = (pair.split("=", 1) for pair in text.split(","))
            return kind(
                **{name: _parse(field_types[name], value) for name, value in pairs}
            )
        if kind is bool:
            return {"true": True, "false": False}[text.lower()]
        return (
            datetime.date.fromisoformat(text) if kind is datetime.date else kind(text)
        )
    except (KeyError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no valid {kind.__name__}: {error}"
        ) from error


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = f"default: {default}"
    if isinstance(kind, types.UnionType):
        (kind,) = set(typing.get_args(kind)) - {types.NoneType}
    if name == "output_dir":
        parser.add_argument(
            flag,
            required=True,
            help="folder for the tables, models and reports of the job",
        )
    elif kind is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(kind) is Sequence:
        parser.add_argument(
            flag,
            nargs="+",
            type=partial(_parse, *typing.get_args(kind)),
            default=default,
            help=help_text,
        )
    else:
        parser.add_argument(
            flag, type=partial(_parse, kind), default=default, help=help_text
        )


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
    program: str = "scorelab",
    description: str = DESCRIPTION,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        type_hints = typing.get_type_hints(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                subparser, parameter.name, type_hints[parameter.name], parameter.default
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job named in ``argv``. Pass a ``parser`` from :func:`build_parser` to expose a different set of jobs."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scorelab").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows, truncate=40)
