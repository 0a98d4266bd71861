"""Alerts for hosts that stay under memory pressure despite the controller."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    col,
    concat,
    lit,
    size,
    struct,
    transform,
    when,
)

from memtide.functions.arithmetic import int64
from memtide.operators.fold import run_state_machine
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.operators.readings import FREE_MEMORY_SQL, RECORDED_SECONDS_SQL
from memtide.session import new_work_folder
from memtide.settings import STANDARD
from memtide.sources.dataset import stream_table
from memtide.sources.topics import FolderTopic, Topic
from memtide.streaming.carry import HostStateMachine, start_routed_stream
from memtide.streaming.runner import StreamJob, StreamOptions
from memtide.streaming.seconds import aggregate_closed_free_memory

TRANSITION_SCHEMA = "host STRING, sec BIGINT, transition STRING, free_bytes BIGINT"


@dataclass(frozen=True)
class AlertRule:
    """Alert after ``streak`` consecutive readings under pressure; clear when free memory reaches ``relief_bytes``.

    The state counts consecutive readings under pressure and stays at ``streak`` while the alert is active.
    """

    streak: int = 10
    pressure_bytes: int = STANDARD.pressure_bytes
    relief_bytes: int = STANDARD.relief_bytes

    def __post_init__(self) -> None:
        if self.streak < 1 or self.pressure_bytes >= self.relief_bytes:
            raise ValueError(
                "streak must be positive, and pressure_bytes below relief_bytes"
            )

    def start(self) -> Column:
        """Return the initial state: no active alert and a streak of zero."""
        return int64(0)

    def advance(self, state: Column, row: Column) -> Column:
        """Return the state after one reading."""
        return (
            when(row["free_bytes"] >= self.relief_bytes, 0)
            .when(state >= self.streak, self.streak)
            .when(row["free_bytes"] <= self.pressure_bytes, state + 1)
            .otherwise(0)
        )

    def effect(self, rows: Column) -> Column:
        """Summarize the state transition over a chunk of ``rows``.

        An incoming streak only matters up to the first reading above ``pressure_bytes``.
        """
        above_threshold = transform(
            rows, lambda row: row["free_bytes"] > self.pressure_bytes
        )
        return struct(
            (array_position(array_append(above_threshold, True), True) - 1).alias(
                "leading"
            ),
            size(rows).alias("readings"),
            aggregate(rows, self.start(), self.advance).alias("from_quiet"),
            aggregate(rows, int64(self.streak), self.advance).alias("from_alert"),
        )

    def apply(self, state: Column, summary: Column) -> Column:
        """Return the state after applying a chunk ``summary`` produced by ``effect``."""
        streak_length = state + summary["leading"]
        return (
            when(streak_length >= self.streak, summary["from_alert"])
            .when(summary["leading"] == summary["readings"], streak_length)
            .otherwise(summary["from_quiet"])
        )

    def changes(self, readings_df: DataFrame, states_df: DataFrame) -> DataFrame:
        """Return readings that change a host's ``state``, with a ``message`` when an alert is raised or cleared."""
        was_active, is_active = (
            col(column) >= self.streak for column in ("state_before", "state_after")
        )
        transition = when(is_active & ~was_active, "raised").when(
            was_active & ~is_active, "cleared"
        )
        return (
            run_state_machine(readings_df, ["host"], self, states_df)
            .filter(col("state_after") != col("state_before"))
            .select(
                "host",
                "sec",
                transition.alias("transition"),
                "free_bytes",
                col("state_after").alias("state"),
                concat("host", lit("\t"), transition).alias("message"),
            )
        )


STANDARD_ALERT = AlertRule()


def start_alerts(
    records_df: DataFrame,
    alerts_topic: Topic,
    options: StreamOptions,
    rule: AlertRule = STANDARD_ALERT,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> StreamJob:
    """Start publishing alert transitions (raised or cleared) for a stream of typed records."""
    readings_df = aggregate_closed_free_memory(records_df, lateness_s).select(
        "host", "sec", "free_bytes"
    )
    state_machine = HostStateMachine(rule.changes, alerts_topic, options.checkpoint)
    return start_routed_stream(options, readings_df, {"sec": state_machine.advance})


def pressure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a host stays under pressure, and clear it when memory has recovered."""
    work_dir = new_work_folder(spark, "alerts")
    alerts_topic = FolderTopic(f"{work_dir}/alerts")
    options = StreamOptions(f"{work_dir}/checkpoint", drain=True)
    start_alerts(
        stream_table(spark, data_dir, "metric_records"), alerts_topic, options
    ).wait()
    return alerts_topic.published(spark, TRANSITION_SCHEMA).drop("message", "batch_id")


# DuckDB reference SQL, used by the tests to verify the Spark results.

PRESSURE_ALERTS_STREAM_SQL = f"""
WITH triggers AS (
    SELECT *, CASE
        WHEN free_bytes >= 7833729536 THEN 'cleared'
        WHEN count(*) FILTER (free_bytes <= 5686245888)
            OVER (PARTITION BY host ORDER BY sec ROWS 9 PRECEDING) = 10 THEN 'raised'
    END AS transition
    FROM ({FREE_MEMORY_SQL}) WHERE sec + 2 <= (SELECT max(sec) FROM ({RECORDED_SECONDS_SQL}))
)
SELECT host, sec, transition, free_bytes FROM triggers WHERE transition IS NOT NULL
QUALIFY transition != lag(transition, 1, 'cleared') OVER (PARTITION BY host ORDER BY sec)
"""
