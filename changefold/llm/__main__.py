"""Run one of the corpus jobs: ``python -m changefold.llm JOB CORPUS_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from changefold.llm import jobs
from changefold.scratch import cleanup_staged_tables
from changefold.session import open_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``report`` in the output directory, alongside any files the job writes."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if "corpus_dir" in inspect.signature(job).parameters
    }
    parser = argparse.ArgumentParser(
        prog="changefold.llm", description="Run a job on a text corpus with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "corpus_dir", help="the folder that holds the corpus's tables"
        )
        subparser.add_argument("output_dir", help="a new folder for the results")
    arguments = parser.parse_args(argv)

    job, spark = jobs_by_name[arguments.job], open_session(arguments.job)
    output_args = (
        [arguments.output_dir]
        if "output_dir" in inspect.signature(job).parameters
        else []
    )
    try:
        job(spark, arguments.corpus_dir, *output_args).write.parquet(
            f"{arguments.output_dir}/report"
        )
    finally:
        cleanup_staged_tables(spark)


if __name__ == "__main__":
    main()
