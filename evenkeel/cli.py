"""Run one job from the command line: ``python -m evenkeel <job> --input <directory> --output <directory>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs import (
    comparisons,
    enrichment,
    estimates,
    existing,
    generation,
    layout,
    profiling,
    shuffled,
    streams,
    summaries,
    upserts,
    versioning,
)
from evenkeel.plans.shuffle import estimate_initial_partitions
from evenkeel.plans.tuning import initial_partitions, tuned
from evenkeel.session import build_session
from evenkeel.sources.inputs import input_bytes
from evenkeel.tables.table import Table

_JOB_MODULES = (
    enrichment,
    shuffled,
    profiling,
    estimates,
    upserts,
    existing,
    versioning,
    summaries,
    layout,
    streams,
    generation,
    comparisons,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="evenkeel",
        description="Spark jobs for skewed and very large sales tables.",
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parameters = inspect.signature(job).parameters
        if "input_dir" in parameters:
            command.add_argument(
                "--input",
                dest="input_dir",
                required=True,
                help="folder with the input tables",
            )
        if "table_path" in parameters:
            command.add_argument(
                "--table",
                dest="table_path",
                required=True,
                help="path of the stored table",
            )
        if "output_dir" in parameters:
            command.add_argument(
                "--output",
                dest="output_dir",
                help="folder for the job's tables and reports",
            )
        command.add_argument(
            "--result",
            help="store the returned rows as a table at this path instead of showing some",
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                option = "--" + parameter.name.replace("_", "-")
                default = parameter.default
                option_type = int if default is None else type(default)
                option_kwargs = (
                    {"action": "store_true"}
                    if option_type is bool
                    else {"type": option_type}
                )
                command.add_argument(
                    option, default=default, help=f"default: {default}", **option_kwargs
                )
    return parser


def _input_size_bytes(spark: SparkSession, options: Mapping[str, str]) -> int:
    """Return the total size in bytes of a job's input tables."""
    input_dir_bytes = (
        input_bytes(spark, options["input_dir"]) if "input_dir" in options else 0
    )
    folders = (
        Table(spark, options["table_path"]).version().folders
        if "table_path" in options
        else ()
    )
    return input_dir_bytes + sum(folder.bytes for folder in folders)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)

    spark = build_session()
    # Comparison jobs need the unmodified session config. For other jobs, scale shuffle partitions to the input size.
    settings = {}
    if job.__module__ != comparisons.__name__:
        settings = initial_partitions(
            estimate_initial_partitions(spark, _input_size_bytes(spark, options))
        )
    with tuned(spark, settings):
        result = job(spark, **options)
        if result_path:
            Table(spark, result_path).overwrite(result)
        else:
            result.show(truncate=40)
