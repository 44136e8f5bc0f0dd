"""Command-line interface: `python -m wardflow <job> <input folder> [options]`.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import os
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType

from pyspark.sql import DataFrame

from wardflow.errors import WardflowError, WithdrawalError
from wardflow.jobs import (
    audit,
    care,
    database,
    estimates,
    intake,
    listings,
    models,
    quality,
    remote,
    reports,
    staff,
    stock,
    streams,
    upkeep,
    visits,
    year_2024,
)
from wardflow.session import build_session
from wardflow.sources.jdbc import Connection

Job = Callable[..., DataFrame]

_FOLDER_MODULES = (
    database,
    reports,
    intake,
    stock,
    audit,
    staff,
    visits,
    care,
    quality,
    upkeep,
    streams,
    estimates,
    models,
    listings,
    year_2024,
)
# Read credentials from environment variables to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "WARDFLOW_JDBC_USER",
    "password": "WARDFLOW_JDBC_PASSWORD",
}
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_folder_jobs() -> dict[str, Job]:
    """Return all jobs that take a SparkSession and an input folder, keyed by name."""
    return {
        name: job
        for module in _FOLDER_MODULES
        for name, job in _find_module_jobs(module).items()
    }


def main(argv: Sequence[str] | None = None, only: ModuleType | None = None) -> int:
    """Run a job and print or save its result. Return exit code 1 if it raises `WardflowError`.

    If `only` is given, expose only the jobs defined in that module.
    """
    options = vars(_build_parser(only).parse_args(argv))
    job, source, output_path, num_rows = (
        options.pop(name) for name in ("job", "source", "output", "show")
    )
    spark = build_session(options.pop("master"))
    try:
        result_df = job(spark, source, **options)
    except WardflowError as error:
        sqlstate_suffix = (
            f" (SQLSTATE {error.sqlstate})"
            if isinstance(error, WithdrawalError)
            else ""
        )
        print(f"{error}{sqlstate_suffix}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0


def _find_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        if inspect.signature(member).return_annotation is DataFrame
    }


def _build_parser(only: ModuleType | None) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the configured one"
    )
    common_parser.add_argument(
        "--output", help="save the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="wardflow", description="Clinic records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    folder_kwargs = {
        "metavar": "data_dir",
        "help": "folder with the <table>.parquet inputs",
    }
    url_kwargs = {"metavar": "url", "help": "JDBC URL", "type": _connection}
    job_groups = [
        (discover_folder_jobs(), folder_kwargs),
        (_find_module_jobs(remote), url_kwargs),
    ]
    for jobs, source_kwargs in (
        [(_find_module_jobs(only), folder_kwargs)] if only else job_groups
    ):
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name,
                parents=[common_parser],
                help=description.splitlines()[0],
                description=description,
            )
            subparser.add_argument("source", **source_kwargs)
            subparser.set_defaults(job=job)
            for parameter in inspect.signature(job).parameters.values():
                if parameter.kind is parameter.KEYWORD_ONLY:
                    _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_types = typing.get_args(parameter.annotation) or (parameter.annotation,)

    def parse_value(text: str) -> object:
        if NoneType in param_types and text.lower() == "none":
            return None
        return _PARSERS.get(param_types[0], param_types[0])(text)

    parse_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if bool in param_types
        else {"type": parse_value}
    )
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **parse_kwargs
    )


def _connection(url: str) -> Connection:
    credentials = {
        name: os.environ.get(env_var) for name, env_var in _CREDENTIAL_ENV_VARS.items()
    }
    return Connection(
        url, {name: value for name, value in credentials.items() if value}
    )
