"""Command-line interface for the corpus jobs: ``python -m carekin.llm JOB --source FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from carekin.llm import queries
from carekin.session import start_session
from carekin.sources.outputs import Output

JOBS = {
    name.replace("_", "-"): job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m carekin.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--source", required=True, help="the folder of the corpus tables"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            command.add_argument(f"--{option}", help=f"the folder of the {option}")
        command.add_argument("--output", help="store the result in this folder")
        command.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set it"
        )
    options = vars(parser.parse_args(argv))
    name, source, output, master = map(
        options.pop, ["job", "source", "output", "master"]
    )
    spark = start_session(name, master)
    result = JOBS[name](spark, source, **options)
    (Output(spark, output).save("result", result) if output else result).show()


if __name__ == "__main__":
    main()
