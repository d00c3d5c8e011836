"""Command-line interface for listing and running jobs."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from foldsmith import plans, streaming
from foldsmith.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. Each module exports its jobs through `__all__`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, or list all jobs if none is given."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(
        prog="foldsmith", description="Run one job. Without arguments, list them all."
    )
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output-dir",
        help="where a job that writes files, models or reports puts them",
    )
    parser.add_argument(
        "--result",
        help="write the returned table to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's parameters or settings",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of Spark's settings",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in sorted(jobs.items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.data_dir is None:
        parser.error("the data folder is missing")
    if args.output_dir and "output_dir" not in inspect.signature(job).parameters:
        parser.error(
            f"{args.job} writes no files of its own; use --result to keep its table"
        )
    try:
        job_kwargs = parse_job_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldsmith").setLevel(logging.INFO)
    output_kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result_df = job(spark, args.data_dir, **output_kwargs, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse assignments like `patience=20` into job kwargs. Values are parsed as JSON, falling back to plain strings.

    Use a dotted name, such as `embeddings.blocks=400`, for a field of a settings object other than the job's main one.
    """
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {param.name: param.default for param in optional_params}
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        settings_name, field = name.split(".", 1) if "." in name else ("settings", name)
        settings = (defaults | overrides).get(settings_name)
        if name in defaults:
            overrides[name] = value
        elif hasattr(settings, field):
            overrides[settings_name] = replace(settings, **{field: value})
        else:
            raise ValueError(
                f"{job.__name__} has no parameter or setting called {name}"
            )
    return overrides
