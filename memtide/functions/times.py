"""Time expressions in integer epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    lit,
    struct,
    unix_seconds,
)

from memtide.functions.arithmetic import Operand, floor_div, floor_to
from memtide.functions.reuse import reused

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Rollup granularities and their lengths in seconds.
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


@reused
def event_second() -> Column:
    """Return a record's event time (host clock) in epoch seconds."""
    return floor_div(col("time_ms"), 1000)


def arrival_second() -> Column:
    """Return a message's broker arrival time in epoch seconds."""
    return unix_seconds("msg_time")


def period_start(second_col: str, length_s: Operand) -> Column:
    """Truncate ``second_col`` to the start of its UTC minute, hour or day."""
    return floor_to(col(second_col), length_s)


def explode_periods(second_col: str) -> Column:
    """Generate one row of ``grain`` and ``start_sec`` for each entry in ``GRAINS``."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(second_col, length_s).alias("start_sec"),
        )
        for grain, length_s in GRAINS.items()
    ]
    return inline(array(*periods))


def utc_date(epoch_second: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_second, DAY).try_cast("int"))
