"""Run a state machine over each key's rows in time order, distributing a single key across many tasks.

Each state depends on the previous one, which no window function can express. If the effect of a
sequence of rows can be summarized without knowing its initial state, the work splits into three steps:

1. Split each key's rows into time chunks and compute every chunk's effect, in parallel.
2. Scan a key's effects in order to find each chunk's entry state. This is the only per-key step, and
   it processes one small value per chunk: 7,700 for a year, regardless of the number of records.
3. Replay every chunk from its entry state, in parallel again.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from memtide.functions.arrays import scan_left
from memtide.functions.reuse import reused
from memtide.operators.ordered import CHUNK_SECONDS, chunk_index
from memtide.session import get_shuffle_partitions


class ChunkTransition(Protocol):
    """A state transition over whole chunks. Must be immutable, since its expressions are built once."""

    def start(self) -> Column:
        """Return the initial state for a key with no saved state."""

    def effect(self, rows: Column) -> Column:
        """Return a compact summary of how a sorted array of rows transforms any state."""

    def apply(self, state: Column, effect: Column) -> Column:
        """Return the state after the rows summarized by ``effect``."""


class StateMachine(ChunkTransition, Protocol):
    """A chunk transition that can also advance one row at a time."""

    def advance(self, state: Column, row: Column) -> Column:
        """Return the state after one row."""


def run_state_machine(
    df: DataFrame,
    keys: Sequence[str],
    machine: StateMachine,
    saved_states: DataFrame | None = None,
    span: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add ``state_before`` and ``state_after`` to ``df``, which must be unique per key and second.

    ``saved_states`` holds the key columns and ``state`` for keys that resume from an earlier run.
    """
    chunks = pack_chunks(df, keys, span)
    rows_with_state, state_after = _replay_chunk(machine)
    return (
        join_entry_states(
            chunks, entry_states(chunks, keys, machine, saved_states), keys
        )
        .select(*keys, rows_with_state)
        .select(*keys, "row.*", "state_before", state_after)
    )


def pack_chunks(
    df: DataFrame, keys: Sequence[str], span: int = CHUNK_SECONDS
) -> DataFrame:
    """Group by key and ``chunk``, collecting at most ``span`` seconds into a sorted ``rows`` array."""
    row = struct(
        "sec", *(column for column in df.columns if column not in {"sec", *keys})
    )
    # Chunks are small but compute-heavy, so set the partition count to stop AQE coalescing them by size.
    return (
        df.withColumn("chunk", chunk_index(col("sec"), span))
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "chunk")
        .groupBy(*keys, "chunk")
        .agg(sort_array(collect_list(row)).alias("rows"))
    )


def entry_states(
    chunks: DataFrame,
    keys: Sequence[str],
    rule: ChunkTransition,
    saved_states: DataFrame | None = None,
) -> DataFrame:
    """Compute ``entry_state``, the state before the first row, per key and ``chunk`` of ``pack_chunks``."""
    chunk_effects = chunks.select(*keys, _link(rule))
    effects_by_key = chunk_effects.groupBy(*keys).agg(
        sort_array(collect_list("link")).alias("links")
    )
    if saved_states is None:
        effects_by_key = effects_by_key.withColumn("state", lit(None))
    else:
        effects_by_key = effects_by_key.join(
            saved_states.select(*keys, "state"), list(keys), "left"
        )
    return effects_by_key.select(*keys, _propagate_entry_states(rule))


def join_entry_states(
    chunks: DataFrame, states: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join entry states to their chunks, reusing the chunks' partitioning to avoid reshuffling them."""
    return chunks.join(states.hint("shuffle_hash"), [*keys, "chunk"])


@reused
def _link(rule: ChunkTransition) -> Column:
    return struct("chunk", rule.effect(col("rows")).alias("effect")).alias("link")


@reused
def _propagate_entry_states(rule: ChunkTransition) -> Column:
    """Explode ``links`` into each ``chunk`` and its ``entry_state``, starting from the saved ``state``."""
    initial_state = coalesce("state", rule.start())
    states = scan_left(
        col("links"),
        initial_state,
        lambda state, link: rule.apply(state, link["effect"]),
    )
    return inline(arrays_zip("links.chunk", states)).alias("chunk", "entry_state")


@reused
def _replay_chunk(machine: StateMachine) -> tuple[Column, Column]:
    """Build a generator of a chunk's ``row`` and ``state_before`` pairs, and the ``state_after`` column."""
    states = scan_left(col("rows"), col("entry_state"), machine.advance)
    return (
        inline(arrays_zip("rows", states)).alias("row", "state_before"),
        machine.advance(col("state_before"), col("row")).alias("state_after"),
    )
