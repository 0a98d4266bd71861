"""Shared columns and expressions for metric records: position, arrival order, series and reading types."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from memtide.functions.reuse import reused

# Unique key of a message within its topic. Rows with the same key are duplicates.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Sort key that orders messages by arrival at the broker.
ARRIVAL_COLUMNS = ("msg_time", *POSITION_COLUMNS)

# Identifies a time series: one metric on one host.
SERIES_COLUMNS = ("host", "plugin", "plugin_instance", "metric_type", "type_instance")

# Sentinel value that an agent reports for a failed reading.
FAILED_READING = -1

# The readings tracked by the monitor, mapped to their source plugin and type instance.
READING_SOURCES = {
    "free_bytes": ("memory", "free"),
    "cached_bytes": ("memory", "cached"),
    "df_free_bytes": ("df", "free"),
    "df_used_bytes": ("df", "used"),
}
ALL_READINGS = tuple(READING_SOURCES)
CONTROLLER_READINGS = ("free_bytes", "df_used_bytes")

# Fields needed to compute per-second readings, in addition to the arrival columns.
READING_FIELDS = ("time_ms", "host", "plugin", "type_instance", "metric_value")

# Default values for readings missing from a published window.
_MISSING_READING_DEFAULTS = {
    "free_bytes": -1,
    "cached_bytes": -1,
    "df_free_bytes": 0,
    "df_used_bytes": -1,
}

# The mount that holds the in-memory store.
STORE_MOUNT = "ramdisk"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def latest_by_arrival(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the latest message by broker arrival order."""
    return max_by(value, struct(*ARRIVAL_COLUMNS))


@reused
def supplies(*readings: str) -> Column:
    """Return whether a record is the source of any of the given readings."""
    sources = (READING_SOURCES[reading] for reading in readings)
    matches = (
        (col("plugin") == plugin) & (col("type_instance") == instance)
        for plugin, instance in sources
    )
    return reduce(operator.or_, matches)


def latest_readings(readings: Iterable[str]) -> list[Column]:
    """Return one aggregate per reading: the value of the latest matching record, or null if none match."""
    arrival = struct(*ARRIVAL_COLUMNS)
    return [
        max_by("metric_value", when(supplies(name), arrival)).alias(name)
        for name in readings
    ]


def or_absent(reading: str) -> Column:
    """Fill nulls in the ``reading`` column with its missing-value default."""
    return coalesce(reading, lit(_MISSING_READING_DEFAULTS[reading])).alias(reading)


@reused
def is_usable(reading: str) -> Column:
    """Return whether a reading is present and did not fail. Never null."""
    return isnotnull(reading) & (col(reading) != FAILED_READING)


def is_complete() -> Column:
    """Return whether a one-second window has both readings the controller needs. Never null."""
    return is_usable("free_bytes") & is_usable("df_used_bytes")


def is_store_metric(mount: str = STORE_MOUNT) -> Column:
    """Return whether a record is a byte count for memory or for the store's mount.

    Percentages, inode counts and other mounts share the same plugin and type instance.
    """
    is_memory = (col("plugin") == "memory") & (col("metric_type") == "memory")
    is_file_system = (col("plugin") == "df") & (col("metric_type") == "df_complex")
    return is_memory | (is_file_system & (col("plugin_instance") == mount))


def memory_utilisation(total_bytes: int) -> Column:
    """Return the fraction of memory in use as a double, without clamping to [0, 1]."""
    return (float(total_bytes) - col("free_bytes")) / total_bytes
