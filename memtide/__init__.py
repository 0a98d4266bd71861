"""Spark jobs that compute eviction orders for each host's in-memory store from host metrics."""

from memtide.settings import STANDARD, ControlSettings

__all__ = ["STANDARD", "ControlSettings"]
