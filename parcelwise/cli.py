"""Command-line interface: ``python -m parcelwise JOB --source DIR [--output DIR] [--set NAME=VALUE]...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_type_hints

from parcelwise.plans.catalog import JOBS
from parcelwise.session import build_session
from parcelwise.sources.tables import SourceError
from parcelwise.sources.workspace import Workspace

# String parser for each parameter type that --set supports.
_ARG_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    Sequence[str]: lambda text: text.split(",") if text else [],
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, write its result if an output directory is given, and show the first rows."""
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    job_kwargs = _settings(job, args.set)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelwise").setLevel(logging.INFO)
    spark = build_session(args.master)

    output_dir = args.output and f"{args.output.rstrip('/')}/{args.job}"
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    try:
        result_df = job(spark, args.source, **output_kwargs, **job_kwargs)
    except SourceError as error:
        raise SystemExit(f"parcelwise: {error}") from error
    if output_dir:
        table = Workspace(spark, output_dir).table("result")
        result_df = table.write(result_df)
        print(f"The result is in {table.location()}")
    result_df.show(args.rows)


def _get_arg_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    return {
        name: _ARG_PARSERS[hint]
        for name, hint in get_type_hints(job).items()
        if hint in _ARG_PARSERS
    }


def _settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    parsers, job_kwargs = _get_arg_parsers(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise SystemExit(
                f"parcelwise: the job has no argument {name}; it has {', '.join(parsers) or 'none'}"
            )
        try:
            job_kwargs[name] = parsers[name](raw_value)
        except ValueError as error:
            raise SystemExit(f"parcelwise: {name}: {error}") from error
    return job_kwargs


def _format_job_help(name: str, job: Callable) -> str:
    defaults = {
        param: inspect.signature(job).parameters[param].default
        for param in _get_arg_parsers(job)
    }
    pairs = (
        f"{key}={','.join(value) if isinstance(value, tuple) else value}"
        for key, value in defaults.items()
    )
    return f"  {name:<26}{inspect.getdoc(job).splitlines()[0]}" + (
        f"\n{'':<30}{'  '.join(pairs)}" if defaults else ""
    )


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelwise",
        description="Run a job on a folder of source tables.",
        epilog="\n".join(
            [
                "jobs, with the defaults of their arguments:",
                *map(_format_job_help, jobs, jobs.values()),
            ]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--source", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output",
        help="the result, and whatever else the job stores, go to OUTPUT/JOB",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    return parser
