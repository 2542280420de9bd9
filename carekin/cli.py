"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carekin.plans import (
    cohort,
    concepts,
    evaluation,
    graph,
    ingest,
    learning,
    lookup,
    mortality,
    outcomes,
    population,
    quality,
    report,
    sensitivity,
    studies,
    updates,
    vocabulary,
    walks,
    withdrawal,
)
from carekin.session import start_session
from carekin.sources.outputs import Output
from carekin.sources.tables import DatabaseSource
from carekin.streaming import neighbours, predictions, records
from carekin.streaming.arrivals import Arrivals

_QUERY_MODULES = report, lookup, cohort, mortality, outcomes, evaluation
_ANALYSIS_MODULES = studies, sensitivity, population, walks, concepts, learning
_MAINTENANCE_MODULES = ingest, quality, vocabulary, graph, updates, withdrawal
_STREAMING_MODULES = records, neighbours, predictions

# A job is any public function defined in these modules whose first parameter is the SparkSession.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name.replace("_", "-"): function
    for module in _QUERY_MODULES
    + _ANALYSIS_MODULES
    + _MAINTENANCE_MODULES
    + _STREAMING_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "spark" in inspect.signature(function).parameters
}

DATABASE = "database"
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Source": {
        "nargs": "+",
        "help": f"folders of tables or of a stored graph, or '{DATABASE}'",
    },
    "StudyList": {"metavar": "FILE", "help": "text with one person id per line"},
    "Lines": {
        "metavar": "PATH",
        "help": "text files of (label,score) lines, one run each",
    },
    "Arrivals": {
        "metavar": "FOLDER",
        "help": "where files arrive, in a subfolder per table",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    master = options.pop("master")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carekin").setLevel(logging.INFO)
    try:
        run_job(start_session(job.__name__, master), job, options).show(
            num_rows, truncate=False
        )
    except (ValueError, FileNotFoundError) as error:
        print(f"carekin: error: {error}", file=sys.stderr)
        return 2
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carekin", description="Patient similarity jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job).replace("%", "%%")
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            _add_option(command, parameter)
        if "arrivals" in parameters:
            command.add_argument("--files-per-batch", type=int)
            command.add_argument(
                "--interval", help="keep running at this pace, such as '1 minute'"
            )
        if "output" not in parameters:
            command.add_argument(
                "--output", help="also store the result in this folder"
            )
        command.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set it"
        )
        command.add_argument(
            "--show", type=int, default=100, help="rows of the result to print"
        )
    return parser


def run_job(
    spark: SparkSession, job: Callable[..., DataFrame], options: dict
) -> DataFrame:
    if options.get("source") == [DATABASE]:
        options["source"] = DatabaseSource.from_settings(spark)
    if "arrivals" in options:
        trigger_args = options.pop("files_per_batch"), options.pop("interval")
        options["arrivals"] = Arrivals(options["arrivals"], *trigger_args)
    if "output" in inspect.signature(job).parameters:
        return job(spark, **options)
    output = options.pop("output")
    result = job(spark, **options)
    return Output(spark, output).save("result", result) if output else result


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, skipping unparseable types such as SparkSession."""
    kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation.removesuffix(" | None"))
    if kwargs is None:
        return
    if parameter.default is parameter.empty:
        kwargs = {**kwargs, "required": True}
    elif parameter.default is not None:
        kwargs = {
            "help": "default: %(default)s",
            **kwargs,
            "default": parameter.default,
        }
    command.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
