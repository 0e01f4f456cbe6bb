"""CLI for ``python -m threadmill``, with one subcommand per job generated from its signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

import threadmill
from threadmill import catalog
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, JobFailed, Report
from threadmill.runtime.session import build_session
from threadmill.sources.sinks import write_table

Commands = Mapping[str, Callable[..., Report]]


@batch_job
def query(spark: SparkSession, name: str, tables: str, output: str) -> Report:
    """Run a query against a directory of site tables and write the result as a Parquet table."""
    queries = catalog.discover_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    counters = Counters()
    write_table(counters.watch_all(queries[name](spark, tables)), output)
    return counters.report()


def build_parser(commands: Commands | None = None) -> argparse.ArgumentParser:
    """Build an argument parser for the given commands, defaulting to ``query`` and all catalog jobs."""
    parser = argparse.ArgumentParser(prog="threadmill", description=threadmill.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, job in (commands or {"query": query, **catalog.discover_jobs()}).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        _add_arguments(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable[..., Report]) -> None:
    """Add the job's required parameters as positional arguments and those with defaults as options."""
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        kwargs = {"action": "store_true"} if arg_type is bool else {"type": arg_type}
        if typing.get_origin(parameter.annotation) in (list, Sequence):
            kwargs["nargs"] = "+"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def main(argv: Sequence[str] | None = None, commands: Commands | None = None) -> int:
    """Run a job, print its report as tab-separated lines and return the exit code."""
    args = vars(build_parser(commands).parse_args(argv))
    job = args.pop("job")
    spark = SparkSession.getActiveSession() or build_session(
        f"threadmill {job.__name__}"
    )
    try:
        report, exit_code = job(spark, **args), 0
    except JobFailed as failure:
        report, exit_code = failure.report, 1
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"threadmill: {error}", file=sys.stderr)
        return 2
    for name, value in report.items():
        print(f"{name}\t{value}")
    return exit_code
