"""Run any job from the command line: ``python -m ledgerlens JOB --input TABLES --output FOLDER``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from ledgerlens.jobs import JOBS
from ledgerlens.session import build_session
from ledgerlens.sources.editions import publish

# Job parameters that do not get an auto-generated CLI option.
_COMMON_PARAMS = ("spark", "data_dir", "out_dir")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job. If it does not write its own output, publish the result under the job name."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = build_session(args.master, dict(args.conf))
    job_kwargs = {
        setting.name: _get_option_value(setting, args)
        for setting in _get_job_parameters(job)
    }
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, args.output, **job_kwargs)
    else:
        result = publish(
            spark, args.output, args.job, job(spark, args.input, **job_kwargs)
        )
    if args.show:
        result.show(args.show)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerlens", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.partition("\n")[0], description=job.__doc__
        )
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument(
            "--master", help="Spark master URL, if not set by spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_key_value,
            help="Spark KEY=VALUE",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print part of the result",
        )
        for setting in _get_job_parameters(job):
            if dataclasses.is_dataclass(setting.default):
                for field in dataclasses.fields(setting.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, setting.name, setting.annotation, setting.default
                )
    return parser


def _parse_key_value(setting: str) -> tuple[str, str]:
    key, value = setting.split("=", 1)
    return key, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        setting
        for name, setting in inspect.signature(job).parameters.items()
        if name not in _COMMON_PARAMS
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    option_type = (typing.get_args(annotation) or [annotation])[0]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=(
            date.fromisoformat
            if option_type is date
            else getattr(option_type, "parse", option_type)
        ),
        nargs="*" if isinstance(default, tuple) else None,
        default=default,
        help="default: %(default)s",
    )


def _get_option_value(setting: inspect.Parameter, args: argparse.Namespace) -> object:
    if dataclasses.is_dataclass(setting.default):
        fields = dataclasses.fields(setting.default)
        return setting.annotation(
            **{field.name: getattr(args, field.name) for field in fields}
        )
    return getattr(args, setting.name)
