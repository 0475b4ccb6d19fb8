"""Command-line interface. Each job is a subcommand whose keyword arguments become options."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from threading import Event
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from jazida.errors import JazidaError
from jazida.governance.access import register_views
from jazida.jobs import GATES, JOBS, Job
from jazida.learning.snapshots import HORIZON_DAYS
from jazida.monitoring.maintenance import maintain_tables
from jazida.session import build_session
from jazida.sources.lakehouse import Lakehouse
from jazida.streaming.consumer import Consumer

log = logging.getLogger(__name__)

# Never exposed as CLI options. A secret on the command line would appear in the process list.
_INJECTED_PARAMS = ("spark", "secret", "shutdown")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {date: date.fromisoformat, datetime: _parse_timestamp}


def _get_cli_params(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.name not in _INJECTED_PARAMS]


def _add_options(
    parser: argparse.ArgumentParser, func: Callable, defaults: Mapping
) -> None:
    for param in _get_cli_params(func):
        annotation = param.annotation
        if annotation is Consumer:
            _add_options(parser, Consumer, defaults)
            continue
        default = defaults.get(param.name, param.default)
        option_kwargs = {"default": default, "help": "default: %(default)s"}
        if default is param.empty:
            option_kwargs = {"required": True}
        if annotation is bool:
            option_kwargs["action"] = argparse.BooleanOptionalAction
        else:
            value_type = next(iter(get_args(annotation)), annotation)
            option_kwargs["type"] = _PARSERS.get(value_type, value_type)
            option_kwargs["nargs"] = "*" if get_origin(annotation) is tuple else None
        parser.add_argument("--" + param.name.replace("_", "-"), **option_kwargs)


def _build_kwargs(func: Callable, args: argparse.Namespace, shutdown: Event) -> dict:
    def resolve_value(param: inspect.Parameter) -> object:
        if param.annotation is Consumer:
            return Consumer(
                **_build_kwargs(Consumer, args, shutdown), shutdown=shutdown
            )
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in _get_cli_params(func)}


def _get_current_defaults(now: datetime) -> dict[str, object]:
    """Return the defaults for a run as of ``now`` that replays no earlier batches."""
    today = now.date()
    return {
        "now": now,
        "run_date": today,
        "cutoff": today,
        "scoring_day": today - timedelta(days=HORIZON_DAYS),
        "batch_starts": (),
    }


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the parser. Unlike the Python API, dates default to ``now`` and gates fail the run."""
    parser = argparse.ArgumentParser(
        prog="jazida", description="Run a job of the lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print rows of the result"
    )
    output_parser.add_argument(
        "--result-dir", help="write the result as Parquet to this new folder"
    )

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[output_parser],
            help=description.splitlines()[0],
            description=description,
        )
        _add_options(
            subparser, job, _get_current_defaults(now) | {"fail_on_error": job in GATES}
        )

    sql = subparsers.add_parser(
        "sql", parents=[output_parser], help="Query the stored tables as a role."
    )
    sql.add_argument("statement")
    sql.add_argument("--role", default="BI_READER", help="default: %(default)s")
    maintain = subparsers.add_parser(
        "maintain", help="Compact all tables and list expired files."
    )
    for subparser in (sql, maintain):
        subparser.add_argument(
            "--output-dir", required=True, help="the root of the lakehouse"
        )
    return parser


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    shutdown = Event()
    if getattr(args, "follow", False):
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda *_: shutdown.set())
    return job(spark, **_build_kwargs(job, args, shutdown))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    """Write, show or count the result. Rows may contain PII, so printing them is opt-in."""
    if args.result_dir:
        result.write.parquet(args.result_dir)
    if args.show:
        result.show(args.show, truncate=False)
    if not (args.result_dir or args.show):
        log.info("%s gave %d rows", args.command, result.count())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a gate fails or the job cannot proceed."""
    args = build_parser(datetime.now(UTC)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jazida").setLevel(logging.INFO)
    spark = build_session(f"jazida {args.command}")
    try:
        if args.command == "maintain":
            for file in maintain_tables(Lakehouse(spark, args.output_dir)):
                print(file)
        elif args.command == "sql":
            register_views(Lakehouse(spark, args.output_dir), args.role)
            _output_result(spark.sql(args.statement), args)
        else:
            _output_result(_run_job(spark, JOBS[args.command], args), args)
    except JazidaError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
