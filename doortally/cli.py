"""Command-line interface: ``python -m doortally JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from doortally.jobs import JOBS
from doortally.plans.service import ask
from doortally.schedule import STORE_HOURS, DayPart, Schedule
from doortally.session import build_session
from doortally.sources.sinks import Output
from doortally.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig

_CONVERTERS = {int: int, float: float, date: date.fromisoformat}
_OPTION_HELP = {
    "batches": "runs into which the backlog is split",
    "buckets": "parts by door into which a new table's dates are cut; 0 follows the size of the input",
    "built_in_doors": "use the doors north, south, east and west instead of a catalog",
    "clusters": "number of door types",
    "coverage": "share of days that a range should hold",
    "how": "'left' for all passages, 'semi' for those of known doors, 'anti' for the others",
    "json_lines": "the input folder holds JSON-lines files instead of tables",
    "min_score": "least score worth listing",
    "min_share": "least share of the requests worth listing",
    "min_slots": "shortest run worth listing",
    "minutes": "length of the window",
    "picks": "readings per store and kind",
    "places": "length of each ranking",
    "recall": "share of the choices that a pass must confirm for the search to end",
    "seed": "makes the random choices repeatable",
    "through": "last delivery date to load",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    job = ask if args.job == "ask" else JOBS[args.job]
    try:
        options = {
            option.name: _get_option_value(option.name, args)
            for option in _get_job_options(job)
        }
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    if job is ask:
        print(ask(spark, args.input, args.door, args.date, **options))
        return
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, args.output, **options)
    else:
        result = Output(spark, args.output).table(
            args.job, job(spark, args.input, **options)
        )
    if args.show:
        result.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, with its docstring as help text and flags for its keyword-only parameters."""
    parser = argparse.ArgumentParser(
        prog="doortally", description="Run a job on door-counter tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in {"ask": ask, **JOBS}.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not the configured one"
        )
        if job is ask:
            subparser.add_argument("door", help="name of the door")
            subparser.add_argument("date", help="ISO date, such as 2024-01-05")
        else:
            subparser.add_argument(
                "--output",
                required=True,
                help="folder in which the job keeps its tables",
            )
            subparser.add_argument(
                "--show", type=int, metavar="ROWS", help="print some rows of the result"
            )
        for option in _get_job_options(job):
            _add_flags(subparser, option)
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_flags(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.name == "schedule":
        parser.add_argument(
            "--opens", type=int, default=STORE_HOURS.opens, help="first opening hour"
        )
        parser.add_argument(
            "--closes",
            type=int,
            default=STORE_HOURS.closes,
            help="first hour after closing",
        )
        parser.add_argument(
            "--closed-weekdays",
            type=int,
            nargs="*",
            default=STORE_HOURS.closed_weekdays,
            help="0 is Monday",
        )
        parser.add_argument(
            "--day-parts",
            type=day_part,
            nargs="*",
            default=STORE_HOURS.day_parts,
            metavar="START-END:WEIGHT",
        )
    elif option.name == "pace":
        parser.add_argument(
            "--batches",
            type=int,
            default=CATCH_UP_TRIGGER.batches,
            help="batches for the backlog",
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    elif option.annotation is bool:
        parser.add_argument(flag, action="store_true", help=_OPTION_HELP[option.name])
    else:
        converter = _CONVERTERS.get(option.annotation, str)
        help_text = f"{_OPTION_HELP[option.name]} (default: %(default)s)"
        parser.add_argument(
            flag, type=converter, default=option.default, help=help_text
        )


def _get_option_value(name: str, args: argparse.Namespace) -> object:
    if name == "schedule":
        return Schedule(
            args.opens, args.closes, tuple(args.closed_weekdays), tuple(args.day_parts)
        )
    if name == "pace":
        return TriggerConfig(args.batches, args.every)
    return getattr(args, name)


def day_part(text: str) -> DayPart:
    hours, weight = text.split(":")
    start, end = hours.split("-")
    return DayPart(int(start), int(end), float(weight))
