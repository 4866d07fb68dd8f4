"""Command-line interface with one subcommand per job and per long-running service."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pkgutil import resolve_name
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import warmjoin
from warmjoin.catalog import JOBS
from warmjoin.session import build_session
from warmjoin.sources.scratch import scratch_scope
from warmjoin.streaming.config import duration, read_log
from warmjoin.streaming.deployments import live_system
from warmjoin.streaming.feed import run_feed
from warmjoin.streaming.landing import TopicSchema
from warmjoin.streaming.service import compact_service, redrive_service, run_service
from warmjoin.streaming.worker import run_worker

_SERVICE_COMMANDS = {"feed": run_feed, "service": run_service, "worker": run_worker}
_BATCH_COMMANDS = {
    "show": read_log,
    "redrive": redrive_service,
    "compact": compact_service,
    **JOBS,
}
_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TopicSchema: TopicSchema.parse,
}


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a job parameter with this type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    if get_origin(annotation) is Callable:
        return {"type": resolve_name, "metavar": "MODULE:NAME"}
    if annotation is timedelta:
        return {"type": duration, "metavar": "N{s,m,h,d}"}
    return {"type": _TYPE_PARSERS.get(annotation, annotation)}


def _add_command(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    summary = docstring.splitlines()[0].replace("%", "%%")
    formatter = argparse.RawDescriptionHelpFormatter
    return subparsers.add_parser(
        name, help=summary, description=docstring, formatter_class=formatter
    )


def _add_config_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--config", dest="config_file", required=True, help="the TOML configuration"
    )


def _add_job_command(subparsers: Any, name: str, job: Callable) -> None:
    subparser = _add_command(subparsers, name, job)
    parameters = inspect.signature(job).parameters
    if "data_dir" in parameters:
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
    else:
        _add_config_option(subparser)
    if "out_dir" in parameters:
        subparser.add_argument(
            "--out", dest="out_dir", required=True, help="folder for the job's outputs"
        )
    subparser.add_argument(
        "--save",
        help="new folder for the result as Parquet; else its first rows are shown",
    )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_get_argument_options(parameter.annotation),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's options from its keyword-only parameters."""
    parser = argparse.ArgumentParser(prog="warmjoin", description=warmjoin.__doc__)
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log the row count of every stored output",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, service in {**_SERVICE_COMMANDS, "live": live_system}.items():
        subparser = _add_command(subparsers, name, service)
        _add_config_option(subparser)
        subparser.add_argument(
            "--interval",
            required=service is live_system,
            help='keep running, with a batch this often ("10 seconds"); else stop once all is read',
        )
    for name, job in _BATCH_COMMANDS.items():
        _add_job_command(subparsers, name, job)
    return parser


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], save: str | None, **options: Any
) -> None:
    with scratch_scope():
        result_df = job(spark, **options)
        if save:
            result_df.write.parquet(save)
        else:
            result_df.show(truncate=50)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if options.pop("verbose"):
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("warmjoin").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if command == "live":
        with live_system(spark, **options):
            spark.streams.awaitAnyTermination()
    elif command in _SERVICE_COMMANDS:
        _SERVICE_COMMANDS[command](spark, **options).awaitTermination()
    else:
        _run_job(spark, _BATCH_COMMANDS[command], **options)
