"""Run one job on a folder of marketplace tables: buyerscope JOB INPUT_DIR OUTPUT_DIR [options]."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from buyerscope.catalog import JOBS
from buyerscope.session import build_session
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.tables import InputError

_NON_OPTION_PARAMS = ("spark", "input_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buyerscope").setLevel(logging.INFO)
    spark = build_session(f"buyerscope {options['job']}", dict(options.pop("conf", ())))
    try:
        run(spark, **options)
    except InputError as error:
        parser.exit(1, f"buyerscope: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="buyerscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("input_dir", help="the folder with the input tables")
        subparser.add_argument("output_dir", help=f"results go to its subfolder {name}")
        _add_options(subparser, job)
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            default=argparse.SUPPRESS,
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
    return parser


def run(
    spark: SparkSession, job: str, input_dir: str, output_dir: str, **options: object
) -> None:
    """Run a job with parsed options. If it takes no ``output_dir``, save its output as ``result``."""
    job_func = JOBS[job]
    kwargs = _collect_kwargs(job_func, options)
    if "output_dir" in inspect.signature(job_func).parameters:
        job_func(spark, input_dir, output_dir, **kwargs)
    else:
        result_df = job_func(spark, input_dir, **kwargs)
        JobOutput(spark, output_dir, job).write_table("result", result_df)


def _iter_keyword_params(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each configurable parameter of a job or dataclass."""
    type_hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name not in _NON_OPTION_PARAMS:
            yield name, type_hints[name], parameter.default


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per keyword argument, flattening dataclasses into one option per field."""
    for name, hint, default in _iter_keyword_params(target):
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(hint):
            _add_options(parser, hint)
        elif hint is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            # The first type argument is X for both Sequence[X] and X | None.
            value_type, *_ = typing.get_args(hint) or [hint]
            converter = datetime.fromisoformat if value_type is datetime else value_type
            nargs = "+" if typing.get_origin(hint) is Sequence else None
            help_text = f"default: {' '.join(map(str, default)) if nargs else default}"
            parser.add_argument(
                flag, type=converter, nargs=nargs, default=default, help=help_text
            )


def _collect_kwargs(target: Callable, options: dict[str, object]) -> dict[str, object]:
    """Build keyword arguments, reconstructing the dataclasses flattened by ``_add_options``."""
    return {
        name: (
            hint(**_collect_kwargs(hint, options))
            if dataclasses.is_dataclass(hint)
            else options[name]
        )
        for name, hint, _ in _iter_keyword_params(target)
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value
