"""Command-line interface: ``python -m feedgauge JOB SOURCE [--option value ...]``.

Each job is exposed as a subcommand whose arguments are derived from the job's signature.
"""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from feedgauge.jobs import (
    comparisons,
    experiments,
    loading,
    models,
    monitoring,
    reports,
    rollout,
    slices,
    streams,
    users,
)
from feedgauge.session import build_session
from feedgauge.sources.database import Database

MODULES = (
    slices,
    users,
    reports,
    monitoring,
    loading,
    experiments,
    comparisons,
    rollout,
    models,
    streams,
)

# Holds JDBC options (e.g. user, password) as a JSON object, keeping them off the command line.
JDBC_OPTIONS_ENV_VAR = "FEEDGAUGE_JDBC_OPTIONS"


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _pair(text: str) -> tuple[int, int]:
    control, treatment = map(int, text.split(":"))
    return control, treatment


def _database(url: str) -> Database:
    return Database(url, json.loads(os.environ.get(JDBC_OPTIONS_ENV_VAR, "{}")))


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for parsing a value of the annotated type."""
    base_type = get_origin(annotation) or annotation
    type_args = get_args(annotation)
    if base_type is UnionType:
        return _get_argument_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if base_type is Sequence:
        return _get_argument_options(type_args[0]) | {"nargs": "*"}
    options_by_type = {
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        tuple: {"type": _pair, "metavar": "CONTROL:TREATMENT"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
        Database: {"type": _database, "metavar": "JDBC_URL"},
    }
    return options_by_type.get(base_type, {"type": base_type})


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgauge", allow_abbrev=False)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _get_argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                default = (
                    date.today() if parameter.name == "run_date" else parameter.default
                )
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=default, help="default: %(default)s", **kwargs
                )
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(arguments))
    job, master, show, save = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    result = job(build_session(master), **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=False)
