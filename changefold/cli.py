"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from changefold import plans
from changefold.model import ENTITIES
from changefold.operators.changes import AFTER_FIRST, BEFORE_FIRST, EVERY_IMAGE
from changefold.plans.portfolio.live import portfolio_state_job, portfolio_table_job
from changefold.scratch import cleanup_staged_tables
from changefold.session import open_session
from changefold.sources.broker import Kafka
from changefold.sources.tables import write_table
from changefold.streaming import Pace

Job = Callable[..., DataFrame]

# For each object-valued job parameter, maps its CLI choices to the corresponding objects.
_OPTION_CHOICES: Mapping[str, Mapping[str, object]] = {
    "entity": {entity.topic: entity for entity in ENTITIES},
    "reading": {
        "after-first": AFTER_FIRST,
        "before-first": BEFORE_FIRST,
        "every-image": EVERY_IMAGE,
    },
    "portfolio_job": {"table": portfolio_table_job, "state": portfolio_state_job},
}


def find_jobs() -> dict[str, Job]:
    """Find public functions in ``changefold.plans`` that take ``spark`` and ``source_dir`` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            takes_source = list(signature.parameters)[:2] == ["spark", "source_dir"]
            if (
                takes_source
                and signature.return_annotation == "DataFrame"
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def parse_command(
    argv: Sequence[str] | None,
) -> tuple[Job, dict[str, object], str | None]:
    """Return the selected job, its keyword arguments (excluding the session) and the optional output path."""
    parser = argparse.ArgumentParser(
        prog="changefold", description="Run a change-data-capture job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source_dir", help="the folder that holds the topics and exports"
        )
        subparser.add_argument(
            "--save-to",
            default=None,
            help="write the result to this new Parquet folder",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)

    arguments = vars(parser.parse_args(argv))
    if pace_options := {
        field.name: arguments.pop(field.name)
        for field in fields(Pace)
        if field.name in arguments
    }:
        arguments["pace"] = Pace(**pace_options)
    arguments.update(
        {
            name: choices[arguments[name]]
            for name, choices in _OPTION_CHOICES.items()
            if name in arguments
        }
    )
    return arguments.pop("job"), arguments, arguments.pop("save_to")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    job, arguments, output_path = parse_command(argv)
    spark = open_session(job.__name__)
    try:
        result_df = job(spark, **arguments)
        (write_table(result_df, output_path) if output_path else result_df).show()
    finally:
        cleanup_staged_tables(spark)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "pace":
        parser.add_argument(
            "--every",
            help="keep running, with a micro-batch this often, such as '30 seconds'",
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files per topic in one micro-batch"
        )
        parser.add_argument(
            "--max-lag",
            type=float,
            help="the seconds that a record waits for a topic that is behind",
        )
        parser.add_argument(
            "--min-batches",
            type=int,
            help="cut the waiting records into this many micro-batches",
        )
    elif name == "broker":
        parser.add_argument(
            flag,
            type=Kafka,
            help=f"Kafka bootstrap servers (default: {default.servers})",
        )
    elif name in _OPTION_CHOICES and default in _OPTION_CHOICES[name].values():
        parser.add_argument(flag, choices=_OPTION_CHOICES[name])
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, help=f"default: {default}"
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            help=f"default: {' '.join(map(str, default))}",
        )
    elif isinstance(default, (str, int, float)):
        parser.add_argument(flag, type=type(default), help=f"default: {default}")
