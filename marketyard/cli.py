"""Command-line interface: `python -m marketyard <job> --input <folder> [--output <folder>] [options]`."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from marketyard import jobs
from marketyard.errors import MarketyardError
from marketyard.session import build_session

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_FLAGS = {"data_dir": "--input", "output_dir": "--output"}
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def discover_jobs() -> JobRegistry:
    """Return the jobs from every module in `marketyard.jobs`, keyed by name."""
    modules = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in get_module_jobs(importlib.import_module(info.name)).items()
    }


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return a module's public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    registry = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        first_params = list(inspect.signature(function).parameters)[:2]
        if (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and first_params == ["spark", "data_dir"]
        ):
            registry[name] = function
    return registry


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="marketyard", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            help="new folder for the whole result; without it, a preview is shown",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    try:
        result_df = job(build_session(), **options)
    except MarketyardError as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    param_type = get_origin(param_type) or param_type
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type is tuple:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": _ARGUMENT_PARSERS.get(param_type, param_type)}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    flag = _FLAGS.get(parameter.name, f"--{parameter.name.replace('_', '-')}")
    subparser.add_argument(flag, dest=parameter.name, **kwargs)
