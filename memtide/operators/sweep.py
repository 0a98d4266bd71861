"""Run a parameter sweep that evaluates several controller settings at once.

Candidates that differ only in their dead band share a *formula*. Each per-second row has an array with
one step per formula, and each candidate selects its formula's steps from the rows outside its dead band.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from memtide.functions.arithmetic import clamp, int64
from memtide.functions.control_law import ControlLaw
from memtide.functions.records import is_complete
from memtide.functions.reuse import reused
from memtide.operators.controller import apply_composed_moves, compose_clamped_moves
from memtide.operators.fold import entry_states, join_entry_states, pack_chunks
from memtide.operators.ordered import CHUNK_SECONDS, PRECEDING_ROWS
from memtide.settings import ControlSettings

_MAX_READING = 2**63 - 1


@dataclass(frozen=True)
class _CandidateSizeTransition:
    """Per-chunk state transition of the store size for one candidate."""

    def start(self) -> Column:
        return col("run.quota_bytes")

    def effect(self, rows: Column) -> Column:
        return compose_clamped_moves(_candidate_steps(rows)["move"], self.start())

    def apply(self, state: Column, effect: Column) -> Column:
        return apply_composed_moves(state, effect)


def sweep_settings(
    readings: DataFrame,
    candidates: Mapping[int, ControlSettings],
    span: int = CHUNK_SECONDS,
) -> DataFrame:
    """Summarise the controller's behaviour for each host under each candidate setting.

    The readings are shuffled once for all candidates, and each chunk is then aggregated locally
    to one summary per candidate.

    Returns:
        One row per ``candidate`` and host with a complete second: ``complete_seconds``,
        ``counting_seconds``, ``signals``, ``reversals``, ``min_size_bytes``, ``final_size_bytes``
        and ``max_evict_bytes``.
    """
    formulas = list(dict.fromkeys(map(_without_dead_band, candidates.values())))
    steps = array(*map(_step, formulas)).alias("steps")
    complete_readings = readings.filter(is_complete()).select(
        "host", "sec", "free_bytes", steps
    )
    chunks = pack_chunks(complete_readings, ["host"], span)
    candidate_chunks = chunks.withColumn(
        "run", explode(_build_candidates_array(candidates, formulas))
    )
    chunk_summaries = (
        join_entry_states(
            chunks,
            entry_states(candidate_chunks, ["host", "run"], _CandidateSizeTransition()),
            ["host"],
        )
        .withColumn("steps", _candidate_steps(col("rows")))
        .select(
            col("run.id").alias("candidate"),
            "host",
            "chunk",
            F.size("rows").alias("complete_seconds"),
            F.size("steps").alias("counting_seconds"),
            _summarise_chunk_orders().alias("tally"),
        )
    )
    preceding_window = (
        Window.partitionBy("host", "candidate")
        .orderBy("chunk")
        .rowsBetween(*PRECEDING_ROWS)
    )
    previous_is_shrink = last("tally.last_shrinks", ignorenulls=True).over(
        preceding_window
    )
    return (
        chunk_summaries.withColumn(
            "turns_at_edge", col("tally.first_shrinks") != previous_is_shrink
        )
        .groupBy("candidate", "host")
        .agg(
            F.sum("complete_seconds").alias("complete_seconds"),
            F.sum("counting_seconds").alias("counting_seconds"),
            F.sum("tally.signals").alias("signals"),
            (F.sum("tally.reversals") + count_if("turns_at_edge")).alias("reversals"),
            F.min("tally.min_size").alias("min_size_bytes"),
            max_by("tally.size", "chunk").alias("final_size_bytes"),
            F.max("tally.max_evict").alias("max_evict_bytes"),
        )
    )


def _without_dead_band(settings: ControlSettings) -> ControlSettings:
    return replace(settings, dead_band_bytes=0)


@reused
def _step(formula: ControlSettings) -> Column:
    """Return a second's size change (``move``) and the bytes to evict at size zero (``evict_all``)."""
    law = ControlLaw.of(formula)
    free_bytes = col("free_bytes")
    return struct(
        law.move_bytes(law.delta_bytes(free_bytes)).alias("move"),
        law.evict_bytes(int64(0), free_bytes, col("df_used_bytes")).alias("evict_all"),
    )


def _build_candidates_array(
    candidates: Mapping[int, ControlSettings], formulas: Sequence[ControlSettings]
) -> Column:
    """Build a constant array with one struct of integer parameters per candidate."""
    candidate_params = [
        {
            "id": candidate_id,
            "formula": formulas.index(_without_dead_band(settings)),
            "quota_bytes": settings.quota_bytes,
            "pressure_bytes": settings.pressure_bytes,
            "relief_bytes": min(settings.relief_bytes, _MAX_READING),
        }
        for candidate_id, settings in candidates.items()
    ]
    schema = StructType([StructField(name, LongType()) for name in candidate_params[0]])
    return from_json(lit(json.dumps(candidate_params)), ArrayType(schema))


def _candidate_steps(rows: Column) -> Column:
    """Return the steps of the candidate in ``run`` for the ``rows`` outside its dead band."""
    lower = col("run.pressure_bytes")
    upper = col("run.relief_bytes")
    outside_dead_band = F.filter(
        rows, lambda row: (row["free_bytes"] <= lower) | (row["free_bytes"] >= upper)
    )
    return transform(outside_dead_band, lambda row: row["steps"][col("run.formula")])


@reused
def _summarise_chunk_orders() -> Column:
    """Fold a chunk's ``steps``, starting from its ``entry_state``, into statistics on its resize orders."""
    quota = col("run.quota_bytes")
    no_direction = lit(None).cast("boolean")
    initial_acc = struct(
        col("entry_state").alias("size"),
        quota.alias("min_size"),
        lit(0).alias("signals"),
        lit(0).alias("reversals"),
        no_direction.alias("first_shrinks"),
        no_direction.alias("last_shrinks"),
        int64(None).alias("max_evict"),
    )

    def apply_step(acc: Column, step: Column) -> Column:
        size = clamp(acc["size"] + step["move"], 0, quota)
        is_shrink = step["move"] < 0
        is_reversal = acc["last_shrinks"].eqNullSafe(~is_shrink)
        updated_acc = struct(
            size.alias("size"),
            least(acc["min_size"], size).alias("min_size"),
            (acc["signals"] + 1).alias("signals"),
            (acc["reversals"] + is_reversal.cast("int")).alias("reversals"),
            coalesce(acc["first_shrinks"], is_shrink).alias("first_shrinks"),
            is_shrink.alias("last_shrinks"),
            greatest(acc["max_evict"], step["evict_all"] - size).alias("max_evict"),
        )
        return when(size == acc["size"], acc).otherwise(updated_acc)

    return aggregate("steps", initial_acc, apply_step)
