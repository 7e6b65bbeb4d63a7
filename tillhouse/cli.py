"""Command-line interface: ``python -m tillhouse JOB DATA_DIR [options]``.

Options are generated from each job function's optional parameters. A ``View`` parameter expands to
one option per field.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from typing import get_args, get_origin

from tillhouse.jobs import all_jobs
from tillhouse.reporting.views import View
from tillhouse.session import start_session
from tillhouse.sources.store import Store


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    if annotation is View:
        for field in fields(View):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Sequence:
        kwargs = {"type": get_args(annotation)[0], "nargs": "*"}
    else:
        kwargs = {"type": (get_args(annotation) or [annotation])[0]}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--output-dir", help="store for the results; else nothing is kept"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, optionally write its results, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    job = all_jobs()[name]
    spark = start_session(f"tillhouse {name}")
    parameters = inspect.signature(job).parameters
    if "view" in parameters:
        options["view"] = View(
            **{field.name: options.pop(field.name) for field in fields(View)}
        )
    report_dir = None if "output_dir" in parameters else options.pop("output_dir")
    result = job(spark, **options)
    if report_dir:
        result = Store(spark, report_dir).publish(name, result)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
