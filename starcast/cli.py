"""Run any job from the command line: ``python -m starcast <job> <input paths> [--output folder]``."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from starcast.session import build_session
from starcast.sources.editions import get_latest_edition, is_published
from starcast.sources.results import FORMATS, write_results

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.ingest",
    "plans.review",
    "plans.genres",
    "plans.timeline",
    "plans.trends",
    "plans.preparation",
    "plans.modelling",
    "plans.tuning",
    "plans.refinements",
    "plans.recommendations",
    "plans.study",
    "streaming.ingest",
    "streaming.feed",
)


def _is_job_function(function: Job) -> bool:
    signature = inspect.signature(function)
    return "spark" in signature.parameters and signature.return_annotation is DataFrame


def jobs(modules: Sequence[str] = _JOB_MODULES) -> dict[str, Job]:
    """Return the jobs by name: public functions in ``modules`` that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in (importlib.import_module(f"starcast.{name}") for name in modules)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job_function(function)
    }


def _build_parser(modules: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Run a job on Spark, and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="export the returned table here instead of showing it",
        )
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="the file format for --save",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = _JOB_MODULES
) -> None:
    """Run the job specified on the command line, and show or save its result.

    If ``data_dir`` contains published editions, it resolves to the latest one.
    """
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    file_format = options.pop("format")
    spark = build_session()
    if "data_dir" in options and is_published(spark, options["data_dir"]):
        options["data_dir"] = get_latest_edition(spark, options["data_dir"]).path
    result = job(spark, **options)
    if save_dir:
        write_results({job.__name__: result}, save_dir, file_format)
        print(f"{save_dir}/{job.__name__}")
    else:
        result.show(truncate=80)
