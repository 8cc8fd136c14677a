"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from jobtide.plans import (
    crawl,
    learning,
    loading,
    maintenance,
    market,
    search,
    skills,
    statistics,
    streams,
)
from jobtide.session import create_session

JOB_MODULES = (
    loading,
    statistics,
    maintenance,
    crawl,
    search,
    skills,
    market,
    streams,
    learning,
)


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs (public functions) defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def day(text: str) -> date:
    """Parse an ISO date such as ``2024-02-15``, or the literal ``today``."""
    return date.today() if text == "today" else date.fromisoformat(text)


def _add_job_option(
    subparser: argparse.ArgumentParser, name: str, default: object
) -> None:
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+"}
    elif isinstance(default, date):
        kwargs = {"type": day}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = f"--{name.replace('_', '-')}"
    subparser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _get_job_options(job: Callable) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "jobtide", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for option, default in _get_job_options(job).items():
            _add_job_option(subparser, option, default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print unless saving"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job and print or save its result."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    job = jobs(modules)[args.job]
    options = {option: getattr(args, option) for option in _get_job_options(job)}
    result = job(create_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
