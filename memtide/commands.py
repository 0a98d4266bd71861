"""Implementations of the CLI subcommands."""

import hashlib
import logging
from argparse import Namespace
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from memtide.catalog import dataset_queries
from memtide.operators.decode import decode
from memtide.plans.archive import Archive, export_lines, export_messages
from memtide.plans.batch_monitor import backfill, continue_monitor
from memtide.plans.capacity import write_size_history
from memtide.plans.corrections import correct_orders
from memtide.plans.memory import write_rollup
from memtide.session import get_shared_folder
from memtide.settings import ControlSettings
from memtide.sources.outputs import Quarantine
from memtide.sources.schemas import TABLE_SCHEMAS
from memtide.sources.topics import Topic, open_topic
from memtide.streaming.alerts import start_alerts
from memtide.streaming.ingest import records_table, start_ingest
from memtide.streaming.latest_orders import start_latest_orders
from memtide.streaming.monitor import IntakePolicy, start_monitor
from memtide.streaming.probe import run_probe
from memtide.streaming.runner import StreamOptions
from memtide.streaming.watchdog import check_order_compliance, start_watchdog
from memtide.streaming.windows import close_windows, detect_silences, slide_utilisation

logger = logging.getLogger(__name__)

VIEWS = {
    "seconds": close_windows,
    "utilisation": slide_utilisation,
    "silences": detect_silences,
}
PRODUCTS = {
    "lines": export_lines,
    "messages": export_messages,
    "rollup": write_rollup,
    "size-history": write_size_history,
}


@dataclass(frozen=True)
class JobContext:
    """The session and parsed arguments of a job run, with accessors for its inputs, outputs and settings."""

    spark: SparkSession
    arguments: Namespace

    @property
    def output(self) -> str:
        """The output folder for the job's tables."""
        return self.arguments.output

    def topic(self, option: str) -> Topic:
        """Open the topic specified by ``option``."""
        return open_topic(
            getattr(self.arguments, option), self.arguments.client_options
        )

    def records(self, as_stream: bool = False) -> DataFrame:
        """Read the typed records table as a batch or streaming DataFrame."""
        reader = self.spark.readStream if as_stream else self.spark.read
        schema = TABLE_SCHEMAS["metric_records"]
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.arguments.records)
        )

    def settings(self) -> ControlSettings:
        """Build the controller settings from the arguments."""
        return ControlSettings(
            *(getattr(self.arguments, field.name) for field in fields(ControlSettings))
        )

    @cached_property
    def checkpoint(self) -> str:
        """The configured checkpoint location, or a stable default derived from the inputs and outputs."""
        if self.arguments.checkpoint:
            return self.arguments.checkpoint.rstrip("/")
        locations = repr(
            [getattr(self.arguments, location) for location in self.arguments.locations]
        )
        digest = hashlib.sha256(locations.encode()).hexdigest()[:16]
        checkpoint = f"{get_shared_folder(self.spark, lasting=True)}/{self.arguments.job}-{digest}"
        logger.info("No --checkpoint was given; the job resumes from %s", checkpoint)
        return checkpoint

    def stream_options(self) -> StreamOptions:
        """Build the checkpoint and trigger options for a streaming job."""
        return StreamOptions(
            self.checkpoint, self.arguments.interval_ms, self.arguments.drain
        )


def monitor(run: JobContext) -> None:
    """Consume the metric topic and publish eviction orders."""
    quarantine = Quarantine(run.arguments.quarantine or f"{run.checkpoint}-quarantine")
    start_monitor(
        run.topic("topic.in").read_stream(run.spark),
        run.topic("topic.out"),
        run.stream_options(),
        None if run.arguments.strict else quarantine,
        run.settings(),
        IntakePolicy(
            run.arguments.lateness_s,
            run.arguments.max_ahead_s,
            run.arguments.store_mount,
        ),
    ).wait()


def probe(run: JobContext) -> None:
    """Publish numbered messages at a fixed interval."""
    run_probe(
        run.spark,
        run.topic("topic"),
        run.checkpoint,
        run.arguments.count,
        run.arguments.pause_ms,
    )


def ingest(run: JobContext) -> None:
    """Ingest the metric topic into a typed table partitioned by day."""
    start_ingest(
        run.topic("topic.in").read_stream(run.spark, in_portions=True),
        records_table(f"{run.output}/records"),
        Quarantine(f"{run.output}/quarantine"),
        run.stream_options(),
    ).wait()


def latest_orders(run: JobContext) -> None:
    """Consume the eviction topic and maintain the latest order for each host."""
    start_latest_orders(
        run.topic("topic").read_stream(run.spark, in_portions=True),
        f"{run.output}/table",
        Quarantine(f"{run.output}/quarantine"),
        run.stream_options(),
    ).wait()


def alerts(run: JobContext) -> None:
    """Stream typed records and publish memory pressure alerts."""
    records = run.records(as_stream=True)
    lateness_s = run.arguments.lateness_s
    start_alerts(
        records, run.topic("topic.out"), run.stream_options(), lateness_s=lateness_s
    ).wait()


def watchdog(run: JobContext) -> None:
    """Consume orders and metrics, and publish whether each store complied."""
    compliance_df = check_order_compliance(
        run.topic("topic.orders").read_stream(run.spark),
        decode(run.topic("topic.in").read_stream(run.spark)),
        run.settings(),
        run.arguments.patience_s,
        run.arguments.lateness_s,
    )
    start_watchdog(compliance_df, run.topic("topic.out"), run.stream_options()).wait()


def watch(run: JobContext) -> None:
    """Stream typed records and append closed windows to a table."""
    view = VIEWS[run.arguments.view](
        run.records(as_stream=True), lateness_s=run.arguments.lateness_s
    )
    run.stream_options().start(view, run.output).wait()


def backfill_orders(run: JobContext) -> None:
    """Recompute eviction orders from archived messages."""
    messages = run.topic("topic.in").read(run.spark)
    backfill(
        messages, run.output, run.arguments.day, run.arguments.strict, run.settings()
    )


def continue_orders(run: JobContext) -> None:
    """Resume the controller from the sizes saved by the last scheduled run."""
    initial_sizes = None
    if run.arguments.initial_sizes:
        initial_sizes = run.spark.read.schema(TABLE_SCHEMAS["saved_sizes"]).parquet(
            run.arguments.initial_sizes
        )
    continue_monitor(
        run.topic("topic.in").read(run.spark), run.output, initial_sizes, run.settings()
    )


def correct(run: JobContext) -> None:
    """Correct an orders table using all records, including late arrivals."""
    correct_orders(run.records(), run.output, run.settings())


def archive_import(run: JobContext) -> None:
    """Merge typed records into an archive."""
    Archive(run.output).import_records(run.records())


def archive_merge(run: JobContext) -> None:
    """Merge raw messages into an archive."""
    Archive(run.output).merge_messages(run.topic("topic.in").read(run.spark))


def write(run: JobContext) -> None:
    """Write text lines, raw messages, rollups or the size history from typed records."""
    PRODUCTS[run.arguments.product](run.records(), run.output)


def report(run: JobContext) -> None:
    """Run a named query over a dataset folder."""
    result = dataset_queries()[run.arguments.name](run.spark, run.arguments.data)
    if run.output:
        result.write.parquet(run.output)
    else:
        result.show(truncate=60)
