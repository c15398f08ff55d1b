"""Command-line interface: ``python -m tillproof JOB ...``.

Each job is a subcommand whose options are derived from the job function's parameters.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from tillproof.errors import InputError
from tillproof.filesystem import scratch_space
from tillproof.jobs import JOBS
from tillproof.session import build_session

logger = logging.getLogger("tillproof")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return the exit code: 0 on success, 1 on invalid input."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    result_dir = args.pop("save_result")
    rows_to_show = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"tillproof {job.__name__}")
    with scratch_space(spark):
        try:
            result_df = job(spark, **args)
        except InputError as error:
            logger.error("%s stopped: %s", job.__name__, error)
            return 1
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show(rows_to_show, truncate=40)
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillproof", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="DIR",
            help="write the result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print N rows of it",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    elif is_dataclass(param_type):
        kwargs = {
            "type": _make_settings_loader(param_type),
            "help": f"a JSON file with the fields of {param_type.__name__}",
        }
    else:
        kwargs = {
            "type": (
                param_type.fromisoformat
                if param_type in (date, datetime)
                else param_type
            )
        }
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"} | kwargs
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _make_settings_loader(settings_class: type) -> Callable[[str], Any]:
    """Return a loader for a JSON settings file. Using a file keeps credentials out of the process list."""

    def settings_file(path: str) -> Any:
        try:
            return settings_class(**json.loads(Path(path).read_text(encoding="utf-8")))
        except OSError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return settings_file
