"""Run the monitor, its supporting jobs and its reports.

A TOPIC is a Kafka topic name, or the path to a folder of Parquet files with the same columns.
Jobs that take a topic forward any unrecognized "--key value" pair, such as --bootstrap.servers or
--group.id, to the Kafka client.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from memtide import commands
from memtide.catalog import dataset_queries
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.session import build_session
from memtide.settings import ControlSettings
from memtide.streaming.probe import PAUSE_MS
from memtide.streaming.runner import run_with_restarts
from memtide.streaming.watchdog import ORDER_TIMEOUT_S

Parser = argparse.ArgumentParser

# Input and output location options, mapped to their metavar and help text.
_LOCATION_OPTIONS = {
    "topic": ("TOPIC", "the topic"),
    "topic.in": ("TOPIC", "the topic of raw metric messages"),
    "topic.out": ("TOPIC", "the topic to publish to"),
    "topic.orders": ("TOPIC", "the topic of published eviction orders"),
    "records": ("PATH", "a Parquet table of typed records"),
    "output": ("PATH", "the folder for the job's tables"),
}

# Jobs that only write tables use a longer trigger interval to avoid producing small files.
_TABLE_INTERVAL_MS = 60_000


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("memtide").setLevel(logging.INFO)
    app_name = f"memtide {args.job}"
    spark = SparkSession.getActiveSession() or build_session(
        app_name, conf=dict(args.conf)
    )
    run_with_restarts(
        lambda: args.command(commands.JobContext(spark, args)), args.restarts
    )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line, collecting Kafka client options in ``client_options``."""
    parser = _parser()
    args, unknown_args = parser.parse_known_args(argv)
    takes_topic = any(location.startswith("topic") for location in args.locations)
    args.client_options = {}
    tokens = iter(unknown_args)
    for token in tokens:
        key, separator, value = token.removeprefix("--").partition("=")
        value = value if separator else next(tokens, None)
        # Client options never contain hyphens, so a hyphenated key is a mistyped job option.
        is_client_option = takes_topic and token.startswith("--") and "-" not in key
        if not is_client_option or value is None or value.startswith("--"):
            parser.error(f"unrecognized argument: {token}")
        args.client_options[key] = value
    return args


def _parser() -> Parser:
    parser = Parser(prog="memtide", description=__doc__, allow_abbrev=False)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, command: Callable[[commands.JobContext], None], *locations: str
    ) -> Parser:
        job = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, allow_abbrev=False
        )
        job.set_defaults(command=command, locations=locations, restarts=0)
        for location in locations:
            metavar, help_text = _LOCATION_OPTIONS[location]
            job.add_argument(
                f"--{location}", required=True, metavar=metavar, help=help_text
            )
        job.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for Spark",
        )
        return job

    job = add_job("monitor", commands.monitor, "topic.in", "topic.out")
    _add_event_time_options(job)
    _add_controller_options(job)
    on_invalid = job.add_mutually_exclusive_group()
    on_invalid.add_argument(
        "--quarantine",
        metavar="PATH",
        help="for invalid messages; beside the checkpoint",
    )
    on_invalid.add_argument(
        "--strict", action="store_true", help="fail on an invalid message"
    )
    job.add_argument(
        "--max-ahead-s",
        type=int,
        help="reject records dated further after their arrival",
    )
    job.add_argument(
        "--store-mount", help="take file-system readings from this mount only"
    )

    job = add_job("probe", commands.probe, "topic")
    _add_resume_options(job)
    job.add_argument("--count", type=int, help="stop after this many messages")
    job.add_argument(
        "--pause-ms", type=int, default=PAUSE_MS, help="between two messages"
    )

    _add_stream_options(
        add_job("ingest", commands.ingest, "topic.in", "output"), _TABLE_INTERVAL_MS
    )
    _add_stream_options(
        add_job("latest-orders", commands.latest_orders, "topic", "output")
    )
    _add_event_time_options(add_job("alerts", commands.alerts, "records", "topic.out"))

    job = add_job(
        "watchdog", commands.watchdog, "topic.orders", "topic.in", "topic.out"
    )
    _add_event_time_options(job)
    _add_controller_options(job)
    job.add_argument(
        "--patience-s",
        type=int,
        default=ORDER_TIMEOUT_S,
        help="for a store to obey an order",
    )

    job = add_job("watch", commands.watch, "records", "output")
    _add_event_time_options(job, _TABLE_INTERVAL_MS)
    job.add_argument("view", choices=commands.VIEWS)

    job = add_job("backfill", commands.backfill_orders, "topic.in", "output")
    _add_controller_options(job)
    job.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="replace only it",
    )
    job.add_argument("--strict", action="store_true", help="fail on an invalid message")

    job = add_job("continue", commands.continue_orders, "topic.in", "output")
    _add_controller_options(job)
    job.add_argument(
        "--initial-sizes", metavar="PATH", help="saved sizes for the first run"
    )

    _add_controller_options(add_job("correct", commands.correct, "records", "output"))
    add_job("archive-import", commands.archive_import, "records", "output")
    add_job("archive-merge", commands.archive_merge, "topic.in", "output")
    add_job("write", commands.write, "records", "output").add_argument(
        "product", choices=commands.PRODUCTS
    )

    job = add_job("report", commands.report)
    job.add_argument(
        "name", choices=sorted(dataset_queries()), metavar="NAME", help="%(choices)s"
    )
    job.add_argument("--data", required=True, metavar="PATH", help="the dataset folder")
    job.add_argument("--output", metavar="PATH", help="a new folder for the result")
    return parser


def _add_resume_options(job: Parser) -> None:
    job.add_argument(
        "--checkpoint",
        metavar="PATH",
        help="by default a folder under spark.checkpoint.dir",
    )
    job.add_argument(
        "--restarts", type=int, default=4, help="how often to resume after a failure"
    )


def _add_stream_options(job: Parser, interval_ms: int = 1000) -> None:
    _add_resume_options(job)
    job.add_argument(
        "--interval-ms",
        type=int,
        default=interval_ms,
        help="how often to take up new input",
    )
    job.add_argument(
        "--drain", action="store_true", help="stop once the present input is done"
    )


def _add_event_time_options(job: Parser, interval_ms: int = 1000) -> None:
    _add_stream_options(job, interval_ms)
    job.add_argument(
        "--lateness-s",
        type=int,
        default=ALLOWED_LATENESS_S,
        help="before a second closes",
    )


def _add_controller_options(job: Parser) -> None:
    for setting in fields(ControlSettings):
        option = f"--{setting.name.replace('_', '-')}"
        job.add_argument(
            option,
            type=setting.type,
            default=setting.default,
            help="default: %(default)s",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
