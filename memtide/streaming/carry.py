"""Maintain a state machine per host across micro-batches."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from memtide.session import cached
from memtide.sources.host_state import HostState
from memtide.sources.topics import Topic
from memtide.streaming.late import LateRecordCounter
from memtide.streaming.runner import BatchSink, StreamJob, StreamOptions

# Takes newly closed one-second windows and each host's previous ``state``. Returns one row per
# state change, with ``host``, ``sec``, the new ``state`` and the ``message`` to publish, if any.
Step = Callable[[DataFrame, DataFrame], DataFrame]

_STATE_SCHEMA = "host STRING, sec BIGINT, state BIGINT"
_UNLIMITED_PARTITIONS = 2**31 - 1


class HostStateMachine:
    """Runs each micro-batch's closed one-second windows through a per-host state machine.

    Spark's keyed state would send a host's entire backlog to one Python worker. Instead, micro-batches
    use the same chunked operators as batch jobs, and state is stored in a table in the checkpoint
    directory, versioned by batch ID. A replayed batch starts from the same state as its first attempt.
    """

    def __init__(self, step: Step, topic: Topic, checkpoint: str):
        self._step = step
        self._topic = topic
        self._state_path = f"{checkpoint}/hosts"
        self._states: HostState | None = None

    def advance(self, windows_df: DataFrame, batch_id: int) -> None:
        """Process ``windows_df``, publish the resulting messages, then upsert the changed states."""
        if self._states is None:
            self._states = HostState(
                windows_df.sparkSession,
                self._state_path,
                _STATE_SCHEMA,
                ["sec"],
                batch_id,
            )
        with cached(self._step(windows_df, self._states.read())) as changes_df:
            change_count, message_count = changes_df.agg(
                count("*"), count("message")
            ).first()
            if message_count:
                self._topic.publish(
                    changes_df.filter(isnotnull("message")).drop("state"), batch_id
                )
            if change_count:
                self._states.upsert(changes_df, batch_id)


def start_routed_stream(
    options: StreamOptions,
    windows_df: DataFrame,
    routes: Mapping[str, BatchSink],
    late_counter: LateRecordCounter | None = None,
) -> StreamJob:
    """Start a stream of closed windows, sending each sink any rows where its routing column is non-null.

    Each micro-batch is cached, since every action on it would otherwise update the window state again.
    With ``late_counter``, the stream must also include each input record's event second as ``record_sec``.
    Of those rows, only the late ones are cached, so the cache does not grow with a backlog's record count.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        predicates = {column: isnotnull(column) for column in routes}
        if late_counter:
            predicates["late"] = col("record_sec") < late_counter.first_open_second(
                batch_id
            )
        with cached(batch_df.filter(reduce(or_, predicates.values()))) as df:
            # Counting reads every partition, which is required for the state store to commit.
            counts = df.agg(
                *(
                    count_if(predicate).alias(name)
                    for name, predicate in predicates.items()
                )
            ).first()
            if late_counter:
                late_counter.add(batch_id, counts["late"])
            for column, sink in routes.items():
                if counts[column]:
                    sink(df.filter(predicates[column]), batch_id)

    # This coalesce merges no partitions. It only drops the aggregation's output ordering, which
    # causes Spark 4.1 to fail to cache a micro-batch or to miss it on cache lookup.
    return options.start(windows_df.coalesce(_UNLIMITED_PARTITIONS), route_batch)
