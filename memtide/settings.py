"""The parameters of the memory controller."""

from dataclasses import dataclass, fields

import numpy as np

MAX_GAIN = 10


@dataclass(frozen=True)
class ControlSettings:
    """Settings for sizing a host's in-memory store. The defaults describe the standard host.

    Attributes:
        total_bytes: The host's total memory.
        quota_bytes: The maximum store size, and the initial size before the first order.
        gain: The proportional gain applied to the deviation from the target.
        target_ratio: The target memory utilisation.
        dead_band_bytes: No adjustment is made while free memory deviates from its target by less than this.
        block_bytes: The granularity of size changes.

    Raises:
        ValueError: If a value is missing or invalid.
    """

    total_bytes: int = 135_199_723_520
    quota_bytes: int = 64_424_509_440
    gain: float = 0.5
    target_ratio: float = 0.95
    dead_band_bytes: int = 2**30
    block_bytes: int = 2**29

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name) is None:
                raise ValueError(f"{field.name} is missing")
        if self.total_bytes <= 0 or self.quota_bytes <= 0:
            raise ValueError("total_bytes and quota_bytes must be positive")
        if not 0 < self.gain <= MAX_GAIN:
            raise ValueError(f"gain must be above 0 and at most {MAX_GAIN}")
        if not 0.01 <= self.target_ratio < 1:
            raise ValueError("target_ratio must be at least 0.01 and below 1")
        if self.dead_band_bytes < 0:
            raise ValueError("dead_band_bytes must not be negative")
        if self.block_bytes <= 0 or self.quota_bytes % self.block_bytes:
            raise ValueError("block_bytes must be a positive divisor of quota_bytes")

    @property
    def target_free_bytes(self) -> int:
        """The centre of the dead band, computed in float32 to match the controller."""
        return int(
            (np.float32(1) - np.float32(self.target_ratio))
            * np.float32(self.total_bytes)
        )

    @property
    def pressure_bytes(self) -> int:
        """The dead band's lower bound: a host with at most this much free memory is under pressure."""
        return self.target_free_bytes - self.dead_band_bytes

    @property
    def relief_bytes(self) -> int:
        """The dead band's upper bound: a host with at least this much free memory has recovered."""
        return self.target_free_bytes + self.dead_band_bytes


STANDARD = ControlSettings()
