"""The memory controller: from per-second readings to store sizes and eviction orders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, col, get, struct, when

from memtide.functions.arithmetic import clamp, int64
from memtide.functions.arrays import let
from memtide.functions.control_law import ControlLaw
from memtide.functions.reuse import reused
from memtide.operators.fold import run_state_machine
from memtide.operators.ordered import CHUNK_SECONDS
from memtide.operators.readings import (
    LAST_READINGS_SQL,
    TIMED_RECORDS_SQL,
    get_controller_readings,
)
from memtide.settings import STANDARD, ControlSettings


def compose_clamped_moves(moves: Column, quota: Column) -> Column:
    """What an array of moves, each held within zero and ``quota``, does to any size in that range.

    Such a walk shifts every size alike, except that it cannot end below the walk from zero or above
    the walk from the quota. So three numbers describe it.
    """
    zero = int64(0)

    def held(size: Column, move: Column) -> Column:
        return clamp(size + move, zero, quota)

    def describe(walk: Column) -> Column:
        return struct(
            aggregate(walk, zero, lambda shift, move: shift + move).alias("shift"),
            aggregate(walk, zero, held).alias("lowest"),
            aggregate(walk, quota, held).alias("highest"),
        )

    return let(moves, describe)


def apply_composed_moves(size: Column, effect: Column) -> Column:
    """The size after the moves that a ``walk_effect`` stands for."""
    return clamp(size + effect["shift"], effect["lowest"], effect["highest"])


@dataclass(frozen=True)
class _StoreSizeMachine:
    """The store's size as a state machine over rows with a ``delta_bytes``, null while resting.

    Once a size is a whole number of blocks, a correction moves it by an amount that does not depend
    on it. A saved size may be anything, so a chunk's first correction is applied in full.
    """

    law: ControlLaw

    def start(self) -> Column:
        return self.law.quota_bytes

    def advance(self, state: Column, row: Column) -> Column:
        delta = row["delta_bytes"]
        return when(delta.isNull(), state).otherwise(self.law.next_size(state, delta))

    def effect(self, rows: Column) -> Column:
        later_moves = F.slice(array_compact(rows["move_bytes"]), 2, F.size(rows))
        return struct(
            get(array_compact(rows["delta_bytes"]), 0).alias("first_delta"),
            compose_clamped_moves(later_moves, self.law.quota_bytes).alias("walk"),
        )

    def apply(self, state: Column, effect: Column) -> Column:
        delta = effect["first_delta"]
        walked = apply_composed_moves(self.law.next_size(state, delta), effect["walk"])
        return when(delta.isNull(), state).otherwise(walked)


def trace_sizes(
    readings: DataFrame,
    law: ControlLaw,
    keys: Sequence[str] = ("host",),
    saved_sizes: DataFrame | None = None,
    span: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add the store's size before and after each second, and what an order would ask for.

    Args:
        readings: One row per key and ``sec``, with ``free_bytes`` and ``df_used_bytes``. Seconds in
            which the controller does not act may be among them; they leave the size as it is.
        law: The control law. Columns that it reads parameters from must be among the keys.
        keys: The columns that identify one store.
        saved_sizes: The keys and ``size_bytes`` of stores that do not start at their quota.
        span: The seconds of one store that one task handles.

    Returns:
        The readings with ``prev_bytes``, ``next_bytes`` and ``evict_bytes``.
    """
    delta, move, evict = _build_row_expressions(law)
    steps = readings.withColumn("delta_bytes", delta).withColumn("move_bytes", move)
    saved = (
        None
        if saved_sizes is None
        else saved_sizes.withColumnRenamed("size_bytes", "state")
    )
    return run_state_machine(steps, keys, _StoreSizeMachine(law), saved, span).select(
        *readings.columns,
        col("state_before").alias("prev_bytes"),
        col("state_after").alias("next_bytes"),
        evict.alias("evict_bytes"),
    )


def size_changed() -> Column:
    """Whether a row of ``trace_sizes`` changed the size, and so gave an order."""
    return col("next_bytes") != col("prev_bytes")


def size_shrank() -> Column:
    """Whether a row of ``trace_sizes`` made the store smaller."""
    return col("next_bytes") < col("prev_bytes")


def issue_orders(
    readings: DataFrame,
    law: ControlLaw,
    keys: Sequence[str] = ("host",),
    saved_sizes: DataFrame | None = None,
) -> DataFrame:
    """The rows of ``trace_sizes`` in which the size changes: one per eviction order."""
    return trace_sizes(readings.filter(law.acts()), law, keys, saved_sizes).filter(
        size_changed()
    )


def orders_from_records(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """The eviction orders for typed records, late ones included, with every host at its quota."""
    return issue_orders(get_controller_readings(records), ControlLaw.of(settings))


@reused
def _build_row_expressions(law: ControlLaw) -> tuple[Column, Column, Column]:
    """A second's correction, its move, and what an order asks for once the new size is known."""
    free = col("free_bytes")
    delta = col("delta_bytes")
    return (
        when(law.acts(), law.delta_bytes(free)),
        when(delta.isNotNull(), law.move_bytes(delta)),
        law.evict_bytes(col("state_after"), free, col("df_used_bytes")),
    )


# What follows states the same results in plain DuckDB SQL, for the tests to compare with.

STANDARD_PARAMETERS_SQL = """
0 AS run, 135199723520 AS total, 64424509440 AS quota, 64424509440 AS start_bytes, 0.5::DOUBLE AS gain,
0.95::DOUBLE AS target, 1073741824::BIGINT AS dead_band, 536870912::BIGINT AS block
"""

# Reads a relation named records, and gives each second the standard parameters.
STANDARD_INPUTS_SQL = f"SELECT *, {STANDARD_PARAMETERS_SQL} FROM ({LAST_READINGS_SQL})"

# Reads a relation named inputs, with the columns of STANDARD_INPUTS_SQL.
CORRECTIONS_SQL = """
SELECT *, (total - free_bytes)::FLOAT AS used, used / total::FLOAT AS ratio,
    trunc(gain::FLOAT * used * (ratio - target::FLOAT) / target::FLOAT)::BIGINT AS delta,
    ratio >= target::FLOAT AS under_pressure,
    abs(free_bytes - trunc((1::FLOAT - target::FLOAT) * total::FLOAT)::BIGINT) >= dead_band
        AS passes_gate
FROM inputs WHERE free_bytes != -1 AND df_used_bytes != -1
"""

# Reads a relation named inputs, and takes the controller's steps one after the other.
SEQUENTIAL_SIZES_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run, host ORDER BY sec) AS step
    FROM ({CORRECTIONS_SQL}) WHERE passes_gate
), sizes(run, host, step, prev_bytes, next_bytes) AS (
    SELECT run, host, 0::BIGINT, start_bytes, start_bytes FROM steps WHERE step = 1
    UNION ALL
    SELECT s.run, s.host, s.step, z.next_bytes,
        least(quota, greatest(0, (floor((z.next_bytes - delta) / block)::BIGINT + 1) * block))
    FROM sizes z JOIN steps s ON s.run = z.run AND s.host = z.host AND s.step = z.step + 1
)
SELECT run, host, sec, quota, df_used_bytes, prev_bytes, next_bytes,
    next_bytes != prev_bytes AS changed,
    quota - next_bytes + IF(under_pressure, quota - df_used_bytes, 0) AS evict_bytes
FROM steps JOIN sizes USING (run, host, step)
"""

# Reads a relation named records.
STANDARD_SIZES_SQL = (
    f"WITH inputs AS ({STANDARD_INPUTS_SQL}) SELECT * FROM ({SEQUENTIAL_SIZES_SQL})"
)

RECORDED_SIZES_SQL = (
    f"WITH records AS ({TIMED_RECORDS_SQL}) SELECT * FROM ({STANDARD_SIZES_SQL})"
)

RECORDED_ORDERS_SQL = f"SELECT * FROM ({RECORDED_SIZES_SQL}) WHERE changed"
