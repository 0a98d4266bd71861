"""The proportional control law that sizes a host's in-memory store."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    raise_error,
    try_add,
    try_subtract,
    when,
)

from memtide.functions.arithmetic import clamp, float32, floor_div, floor_to, int64
from memtide.functions.records import is_complete
from memtide.functions.reuse import reused
from memtide.settings import ControlSettings

# Extreme free-memory readings and their corrections saturate at these values to avoid 64-bit overflow.
# The resulting sizes are unaffected, since much smaller corrections already empty the store.
MIN_READING = -(2**62)
_MAX_DELTA = 9e18


@dataclass(frozen=True, eq=False)
class ControlLaw:
    """The controller's formulas. Each parameter is a column, so it can vary by host.

    The correction is defined in 32-bit floats, evaluated left to right. This affects the result:
    near a block boundary, double precision produces a different size.
    """

    total_bytes: Column
    quota_bytes: Column
    gain: Column
    target_ratio: Column
    dead_band_bytes: Column
    block_bytes: Column

    @classmethod
    @reused
    def of(cls, settings: ControlSettings) -> "ControlLaw":
        """Build a control law with literal parameters from ``settings``."""
        return cls(
            total_bytes=int64(settings.total_bytes),
            quota_bytes=int64(settings.quota_bytes),
            gain=float32(settings.gain),
            target_ratio=float32(settings.target_ratio),
            dead_band_bytes=int64(settings.dead_band_bytes),
            block_bytes=int64(settings.block_bytes),
        )

    def passes_gate(self, free_bytes: Column) -> Column:
        """Return whether free memory is outside the dead band."""
        setpoint = int64((float32(1) - self.target_ratio) * float32(self.total_bytes))
        return F.abs(_clamp_reading(free_bytes) - setpoint) >= self.dead_band_bytes

    @reused
    def acts(self) -> Column:
        """Return whether the controller acts on a window: readings are complete and outside the dead band."""
        return is_complete() & self.passes_gate(col("free_bytes"))

    def utilisation(self, free_bytes: Column) -> Column:
        """Return the fraction of memory in use as a 32-bit float."""
        return (self._used(free_bytes) / float32(self.total_bytes)).cast("float")

    def under_pressure(self, free_bytes: Column) -> Column:
        """Return whether utilisation is at or above the target."""
        return self.utilisation(free_bytes) >= self.target_ratio

    def delta_bytes(self, free_bytes: Column) -> Column:
        """Return the correction: the bytes the store should release, negative if it may grow."""
        error = self.utilisation(free_bytes) - self.target_ratio
        correction = (
            self.gain * self._used(free_bytes) * error / self.target_ratio
        ).cast("float")
        return int64(clamp(correction, -_MAX_DELTA, _MAX_DELTA))

    def step_blocks(self, delta: Column) -> Column:
        """Return the size change in blocks. A correction of zero still adds one block."""
        return floor_div(-delta, self.block_bytes) + 1

    def move_bytes(self, delta: Column) -> Column:
        """Return the size change in bytes, clamped to the quota since no size can change by more."""
        return clamp(self._block_above(-delta), -self.quota_bytes, self.quota_bytes)

    def next_size(self, size: Column, delta: Column) -> Column:
        """Return the next block boundary above the corrected size, clamped between zero and the quota."""
        return clamp(self._block_above(size - delta), 0, self.quota_bytes)

    def evict_bytes(self, size: Column, free_bytes: Column, stored: Column) -> Column:
        """Return the bytes to evict: the quota minus ``size``, plus the unused quota if under pressure.

        Fails the job if a reading is so negative that the result would overflow 64 bits.
        """
        unused = when(
            self.under_pressure(free_bytes), try_subtract(self.quota_bytes, stored)
        ).otherwise(0)
        error = raise_error(
            format_string("No order can follow from a store of %d bytes", stored)
        )
        return coalesce(
            try_add(self.quota_bytes - size, unused), when(stored.isNotNull(), error)
        )

    def _used(self, free_bytes: Column) -> Column:
        return float32(self.total_bytes - _clamp_reading(free_bytes))

    def _block_above(self, size: Column) -> Column:
        return floor_to(size, self.block_bytes) + self.block_bytes


def _clamp_reading(free_bytes: Column) -> Column:
    """Clamp a non-null reading so that subtraction with other sizes cannot overflow in either order."""
    return greatest(free_bytes, lit(MIN_READING))
