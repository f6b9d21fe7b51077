"""Run any job from the command line: `python -m ridelog JOB DATA_DIR [--option VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from ridelog.settings import build_session

_JOB_PACKAGES = (
    "plans",
    "loads",
    "writes",
    "reports",
    "integrity",
    "streaming",
    "analytics",
    "learning",
    "lookups",
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return all jobs that operate on the track's tables, keyed by name."""
    jobs = {}
    for package in (import_module(f"ridelog.{name}") for name in _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the jobs defined in a module: public functions taking `(spark, data_dir, ...)`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, _is_job)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and inspect.getfullargspec(member).args[:2] == [
        "spark",
        "data_dir",
    ]


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridelog", description=__doc__)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="a folder of input tables, or a store")
        command.add_argument(
            "--output", help="a new folder for the result; by default it is shown"
        )
        hints = get_type_hints(job)
        for option in list(inspect.signature(job).parameters.values())[2:]:
            option_type = next(iter(get_args(hints[option.name])), hints[option.name])
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_day if option_type is date else option_type,
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run one job and show or save its result. Statuses and model scores are logged."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig()
    logging.getLogger("ridelog").setLevel(logging.INFO)
    result = job(build_session(f"ridelog {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
