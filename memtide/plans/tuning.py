"""Tune the controller by replaying recorded readings under alternative settings."""

import logging
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from memtide.operators.controller import SEQUENTIAL_SIZES_SQL, STANDARD_INPUTS_SQL
from memtide.operators.readings import TIMED_RECORDS_SQL, get_controller_readings
from memtide.operators.sweep import sweep_settings
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_records, read_table

logger = logging.getLogger(__name__)

# Maximum number of candidates evaluated in one pass over the readings. More candidates take more passes.
SETTINGS_PER_PASS = 16

DEAD_BANDS = tuple(step * 2**28 for step in range(17))

# A host counts as settled with at most one reversal per this many complete seconds.
SECONDS_PER_REVERSAL = 30

_TUNABLE_FIELDS = ("gain", "target_ratio", "dead_band_bytes", "block_bytes")


def iter_valid_settings(
    candidates: DataFrame, base: ControlSettings = STANDARD
) -> Iterator[tuple[int, ControlSettings]]:
    """Yield ``(setting_id, settings)`` from a manually maintained table. Log and skip invalid rows."""
    for row in candidates.toLocalIterator():
        try:
            yield row.setting_id, replace(
                base, **{name: row[name] for name in _TUNABLE_FIELDS}
            )
        except ValueError as error:
            logger.warning(
                "Setting %d (%s) is unusable: %s",
                row.setting_id,
                row.setting_name,
                error,
            )


def backtest_settings(
    records: DataFrame, candidates: DataFrame, base: ControlSettings = STANDARD
) -> DataFrame:
    """Summarise the simulated controller behaviour per valid candidate and host."""
    readings = get_controller_readings(records)
    batches = batched(iter_valid_settings(candidates, base), SETTINGS_PER_PASS)
    batch_results = [sweep_settings(readings, dict(batch)) for batch in batches]
    results = reduce(
        DataFrame.union, batch_results or [sweep_settings(readings, {0: base}).limit(0)]
    )
    return results.filter(col("counting_seconds") > 0).select(
        col("candidate").alias("setting_id"),
        "host",
        "counting_seconds",
        "signals",
        "min_size_bytes",
        "final_size_bytes",
        "max_evict_bytes",
    )


def tune_dead_bands(records: DataFrame, base: ControlSettings = STANDARD) -> DataFrame:
    """Select the narrowest of ``DEAD_BANDS`` at which each host settles, falling back to the widest."""
    candidates = {band: replace(base, dead_band_bytes=band) for band in DEAD_BANDS}
    result_struct = struct(
        "complete_seconds", "dead_band_bytes", "settled", "signals", "reversals"
    )
    return (
        sweep_settings(get_controller_readings(records), candidates)
        .withColumnRenamed("candidate", "dead_band_bytes")
        .withColumn(
            "settled",
            SECONDS_PER_REVERSAL * col("reversals") <= col("complete_seconds"),
        )
        .filter(col("settled") | (col("dead_band_bytes") == max(DEAD_BANDS)))
        .groupBy("host")
        .agg(min_by(result_struct, "dead_band_bytes").alias("choice"))
        .select("host", "choice.*")
    )


def control_settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded readings under each candidate setting and compare the outcomes."""
    candidates = read_table(spark, data_dir, "control_settings")
    return backtest_settings(read_records(spark, data_dir), candidates)


def dead_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the narrowest dead band per host that keeps the controller from oscillating."""
    return tune_dead_bands(read_records(spark, data_dir))


# Equivalent DuckDB queries, used as reference implementations in the tests.

CONTROL_SETTINGS_BACKTEST_SQL = f"""
WITH records AS ({TIMED_RECORDS_SQL}), usable AS (
    SELECT list(c) AS settings FROM control_settings c
    WHERE gain > 0 AND gain <= 10 AND target_ratio >= 0.01 AND target_ratio < 1
        AND dead_band_bytes >= 0 AND 64424509440 % IF(block_bytes > 0, block_bytes, NULL) = 0
), inputs AS (
    SELECT * REPLACE (c.setting_id AS run, c.gain AS gain, c.target_ratio AS target,
        c.dead_band_bytes AS dead_band, c.block_bytes AS block)
    FROM (SELECT *, unnest((SELECT settings FROM usable)) AS c FROM ({STANDARD_INPUTS_SQL}))
)
SELECT run AS setting_id, host, count(*) AS counting_seconds, count(*) FILTER (changed) AS signals,
    min(next_bytes) AS min_size_bytes, arg_max(next_bytes, sec) AS final_size_bytes,
    max(evict_bytes) FILTER (changed) AS max_evict_bytes
FROM ({SEQUENTIAL_SIZES_SQL}) GROUP BY run, host
"""

DEAD_BAND_TUNING_SQL = f"""
WITH records AS ({TIMED_RECORDS_SQL}), inputs AS (
    SELECT * REPLACE (k AS run, k * 268435456 AS dead_band)
    FROM (SELECT *, unnest(range(17)) AS k FROM ({STANDARD_INPUTS_SQL}))
    WHERE free_bytes != -1 AND df_used_bytes != -1
), changes AS (
    SELECT run, host, (next_bytes < prev_bytes)
        != lag(next_bytes < prev_bytes) OVER (PARTITION BY run, host ORDER BY sec) AS turns
    FROM ({SEQUENTIAL_SIZES_SQL}) WHERE changed
), outcomes AS (
    SELECT run, host, complete_seconds, coalesce(n, 0) AS signals, coalesce(turned, 0) AS reversals
    FROM (SELECT run, host, count(*) AS complete_seconds FROM inputs GROUP BY ALL)
    LEFT JOIN (
        SELECT run, host, count(*) AS n, count(*) FILTER (turns) AS turned FROM changes GROUP BY ALL
    ) USING (run, host)
)
SELECT host, complete_seconds, run * 268435456 AS dead_band_bytes,
    30 * reversals <= complete_seconds AS settled, signals, reversals
FROM outcomes WHERE settled OR run = 16
QUALIFY row_number() OVER (PARTITION BY host ORDER BY run) = 1
"""
