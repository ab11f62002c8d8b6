"""Command-line interface. Each job is a subcommand, and its keyword arguments are the subcommand's options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from kerbline.jobs import JOBS_BY_STAGE
from kerbline.session import build_session
from kerbline.streaming.feed import Feed

Stages = Mapping[str, Sequence[Callable]]


def build_parser(
    jobs_by_stage: Stages = JOBS_BY_STAGE, program: str = "kerbline"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run a job on Spark.",
        epilog=_format_job_list(jobs_by_stage),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for jobs in jobs_by_stage.values():
        for job in jobs:
            subparser = subparsers.add_parser(
                job.__name__,
                description=inspect.getdoc(job),
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments, run the selected job, and optionally save and display its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    if "feed" in inspect.signature(job).parameters:
        options["feed"] = Feed(
            **{
                field.name: options.pop(field.name)
                for field in dataclasses.fields(Feed)
            }
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    spark = build_session(master)
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path, mode="errorifexists")
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=40)


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    subparser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="the folder with the source tables",
    )
    if "out_dir" in parameters:
        subparser.add_argument(
            "--out",
            dest="out_dir",
            required=True,
            help="the folder for the job's tables",
        )
    for parameter in parameters.values():
        if parameter.annotation is Feed:
            group = subparser.add_argument_group("streaming", inspect.getdoc(Feed))
            for field in dataclasses.fields(Feed):
                group.add_argument(
                    _to_cli_flag(field.name),
                    **_argparse_kwargs(field.type, field.default),
                )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                _to_cli_flag(parameter.name),
                **_argparse_kwargs(parameter.annotation, parameter.default),
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="a new folder to write the result to as Parquet"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _argparse_kwargs(annotation: type, default: object) -> dict:
    """Return the ``add_argument`` kwargs for a boolean, scalar, optional or sequence type annotation."""
    kwargs = {"default": default, "help": "default: %(default)s"}
    if annotation is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    value_type = next(iter(typing.get_args(annotation)), annotation)
    return {
        **kwargs,
        "type": value_type,
        "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
    }


def _format_job_list(jobs_by_stage: Stages) -> str:
    lines = []
    for stage, jobs in jobs_by_stage.items():
        lines += [
            f"{stage}:",
            *(
                f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)
