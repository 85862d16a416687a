"""Command-line interface: one subcommand per job, with options derived from its keyword-only parameters."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from polltide.session import build_session
from polltide.sources.store import Table, publish
from polltide.sources.tables import SchemaError

Job = Callable[..., DataFrame]

JOB_MODULES = [
    "polltide.plans.deliverables",
    "polltide.plans.ingest",
    "polltide.plans.cleaning",
    "polltide.plans.quality",
    "polltide.plans.estimates",
    "polltide.plans.insights",
    "polltide.plans.reports",
    "polltide.plans.draws",
    "polltide.plans.capture",
    "polltide.plans.approval",
    "polltide.streaming.sheet",
    "polltide.streaming.capture",
    "polltide.streaming.draws",
]


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in the job modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(importlib.import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
        if inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="polltide", description="Run a poll aggregation job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output-dir", help="folder to publish to; without it nothing is kept"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="override a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                kwargs = _argparse_options(parameter.annotation)
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    n_preview_rows = options.pop("show")
    output_dir = options.pop("output_dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("polltide").setLevel(logging.INFO)
    spark = build_session(conf=dict(options.pop("conf")))
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, output_dir=output_dir, **options)
        elif output_dir:
            result = publish(
                spark, output_dir, result=Table(job(spark, **options))
            ).read("result")
        else:
            result = job(spark, **options)
    except SchemaError as error:
        raise SystemExit(str(error)) from error
    result.show(n_preview_rows, truncate=False)


def _argparse_options(annotation: type) -> dict:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    if isinstance(annotation, UnionType):
        return _argparse_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_options(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            annotation, annotation
        )
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
