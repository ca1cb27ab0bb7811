"""Command-line interface: ``python -m ledgerwatch JOB DATA_DIR [options]``. Job parameters become CLI arguments."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from ledgerwatch.errors import MonitoringError
from ledgerwatch.ml.training import Settings, settings_of
from ledgerwatch.plans.catalog import COMMANDS
from ledgerwatch.session import build_session


def _get_argument_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` kwargs for a type. Model settings use the JSON that a hyperparameter search saves."""
    if annotation in (Settings, *get_args(Settings)):
        return {
            "type": lambda text: (
                settings_of(json.loads(text))
                if annotation == Settings
                else annotation(**json.loads(text))
            )
        }
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return {**_get_argument_kwargs(get_args(annotation)[0]), "nargs": "*"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}


def _add_job_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    kwargs = _get_argument_kwargs(param.annotation)
    if param.default is param.empty:
        parser.add_argument(param.name, **kwargs)
    else:
        option = f"--{param.name.replace('_', '-')}"
        parser.add_argument(
            option, default=param.default, help="default: %(default)s", **kwargs
        )


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgerwatch", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="save the result as Parquet instead of showing its start",
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_argument(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run one job and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)
    try:
        args = vars(build_parser(jobs).parse_args(argv))
        job = jobs[args.pop("job")]
        result_path = args.pop("result")
        result_df = job(build_session(), **args)
    except MonitoringError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
    return 0
