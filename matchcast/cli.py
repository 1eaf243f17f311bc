"""Command-line interface: ``matchcast <job> <data_dir> [options]``.

Each query and job in :mod:`matchcast.plans` is exposed as a subcommand, with its keyword parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from matchcast import plans
from matchcast.runtime import build_session
from matchcast.sources import sinks

Job = Callable[..., DataFrame]

WRITERS = {"parquet": sinks.write_parquet, "csv": sinks.write_csv}


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in ``plans`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ != module_info.name or name.startswith("_"):
                continue
            hints = get_type_hints(function)
            if (
                list(hints)[:2] == ["spark", "data_dir"]
                and hints["return"] is DataFrame
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="matchcast",
        description="Team ratings and head-to-head forecasts on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of Parquet tables or of CSV files"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there instead of showing its first rows",
        )
        subparser.add_argument(
            "--format",
            choices=WRITERS,
            default="parquet",
            help="format of the saved result",
        )
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                **_argparse_kwargs(hints[parameter.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    writer = WRITERS[options.pop("format")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchcast").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        writer(result, output_path.rstrip("/"))
    else:
        result.show()


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Map a type hint to keyword arguments for ``add_argument``."""
    if NoneType in get_args(hint):
        return _argparse_kwargs(get_args(hint)[0])
    if get_origin(hint) is Sequence:
        return {**_argparse_kwargs(get_args(hint)[0]), "nargs": "+"}
    if get_origin(hint) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": hint, "help": "default: %(default)s"}
