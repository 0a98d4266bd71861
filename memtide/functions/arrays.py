"""Array expressions that complement Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

# Appending to an array copies it, so long arrays are built in slices of this length.
_SLICE = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(F.array(value), body)[0]


def scan_left(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive scan of a non-empty array, returning the accumulator before each element."""

    def last_element(array: Column) -> Column:
        return element_at(array, -1)

    def append_state(states: Column, item: Column) -> Column:
        return concat(states, F.array(merge(last_element(states), item)))

    def append_slice(slices: Column, start: Column) -> Column:
        states = aggregate(
            F.slice(items, start, _SLICE),
            F.array(last_element(last_element(slices))),
            append_state,
        )
        return concat(slices, F.array(F.slice(states, 2, _SLICE)))

    starts = sequence(lit(1), size(items), lit(_SLICE))
    return F.slice(
        flatten(aggregate(starts, F.array(F.array(initial)), append_slice)),
        1,
        size(items),
    )
