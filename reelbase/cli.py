"""Command-line interface: ``python -m reelbase JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame

from reelbase.operators.filters import Filters
from reelbase.registry import JOBS
from reelbase.session import build_session
from reelbase.sources.csv_files import write_csv
from reelbase.streaming.runner import TriggerConfig

# Dataclass job parameters, built from one CLI option per field.
_OPTION_GROUPS = {"filters": Filters, "pace": TriggerConfig}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either preview its result or write it to the output directory."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelbase").setLevel(logging.INFO)

    job = JOBS[options["job"]]
    spark = build_session(f"reelbase {options['job']}", options["master"])
    result_df = job(spark, options["data_dir"], **_build_job_kwargs(job, options))
    if not options["output"]:
        result_df.show(options["rows"], truncate=60)
    elif options["format"] == "csv":
        write_csv(result_df, options["output"])
    else:
        result_df.write.save(options["output"], format=options["format"])


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelbase", description="Film and award analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in _job_parameters(job):
            _add_options(subparser, parameter)
    return parser


def _job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "warehouse_dir":
        parser.add_argument(
            "--warehouse",
            dest="warehouse_dir",
            required=True,
            help="the folder of stored tables",
        )
    elif parameter.name == "filters":
        parser.add_argument(
            "--year-from", type=int, help="the first release year (2000)"
        )
        parser.add_argument(
            "--year-to", type=int, help="the last release year (no limit)"
        )
        parser.add_argument("--min-rating", type=float, help="the lowest rating (7.0)")
        parser.add_argument(
            "--genres", nargs="+", help="keep movies with any of these genres"
        )
        parser.add_argument(
            "--only-winners", action="store_true", help="keep winners only"
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="the size of a batch (1000)"
        )
        parser.add_argument(
            "--interval", help='keep running, with a batch every "1 minute", say'
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    else:
        required = parameter.default is inspect.Parameter.empty
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(flag, type=arg_type, required=required)


def _build_job_kwargs(job: Callable[..., DataFrame], options: dict) -> dict:
    """Build the job's keyword arguments, omitting unset options so that its defaults apply."""
    provided = {name: value for name, value in options.items() if value is not None}
    for name, group_cls in _OPTION_GROUPS.items():
        provided[name] = group_cls(
            **{
                f.name: provided[f.name]
                for f in fields(group_cls)
                if f.name in provided
            }
        )
    return {
        p.name: provided[p.name] for p in _job_parameters(job) if p.name in provided
    }
