"""Run a job from the command line. Each job's parameters are exposed as options."""

import argparse
import collections.abc
import dataclasses
import importlib
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from outskirts import plans, streaming
from outskirts.session import build_session
from outskirts.sources.csv_files import read_csv
from outskirts.sources.logs import read_text_lines

Job = Callable[..., DataFrame]


def get_module_jobs(module: types.ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take a ``spark`` parameter."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run the job named on the command line, and save its result or show its first rows."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(prog="outskirts", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saved",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="a Spark setting",
        )
    options = vars(parser.parse_args(argv))

    spark_conf = dict(setting.split("=", 1) for setting in options["conf"])
    spark = spark or build_session(f"outskirts {options['job']}", spark_conf)
    job = jobs[options["job"]]
    result = job(spark, **_build_arguments(job, options, spark))
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=40)


def _get_parameters(target: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return (parameter, type) pairs for all parameters except ``spark``. Unions resolve to their first member."""
    return [
        (
            p,
            (
                typing.get_args(p.annotation)[0]
                if isinstance(p.annotation, types.UnionType)
                else p.annotation
            ),
        )
        for p in inspect.signature(target).parameters.values()
        if p.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter, param_type in _get_parameters(target):
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        required = parameter.default is parameter.empty
        kwargs = {
            "help": None if required else f"default: {parameter.default!r}",
            **_argparse_kwargs(param_type),
        }
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **kwargs
        )


def _argparse_kwargs(param_type: type) -> dict:
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if param_type is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if param_type is DataFrame:
        return {
            "metavar": "PATH",
            "help": "Parquet data, or csv:PATH, or text:PATH for log lines",
        }
    if typing.get_origin(param_type) is collections.abc.Sequence:
        return {"type": typing.get_args(param_type)[0], "nargs": "+"}
    if typing.get_origin(param_type) is collections.abc.Mapping:
        # Read mappings from a file to keep passwords out of the process list.
        return {
            "type": lambda path: json.loads(Path(path).read_text()),
            "metavar": "FILE",
            "help": "a JSON object",
        }
    return {"type": param_type}


def _build_arguments(target: Callable, options: dict, spark: SparkSession) -> dict:
    arguments = {}
    for parameter, param_type in _get_parameters(target):
        if dataclasses.is_dataclass(param_type):
            arguments[parameter.name] = param_type(
                **_build_arguments(param_type, options, spark)
            )
        elif parameter.name in options:
            value = options[parameter.name]
            arguments[parameter.name] = (
                _read_source(spark, value) if param_type is DataFrame else value
            )
    return arguments


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    prefix, _, path = source.partition(":")
    readers = {"csv": read_csv, "text": read_text_lines}
    return (
        readers[prefix](spark, path)
        if prefix in readers
        else spark.read.parquet(source)
    )
