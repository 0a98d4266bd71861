"""Bitsets that encode nearby integers as 64-bit masks.

Grouping by ``word_index(x)`` and aggregating with ``bitmask_agg(x)`` gives the exact distinct values of ``x``.
For consecutive values such as offsets and seconds, this shuffles up to 64 times fewer rows than ``distinct``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
)

from memtide.functions.arithmetic import int64

_WORD_BITS = 6
WORD_SIZE = 2**_WORD_BITS


def word_index(value_col: str) -> Column:
    """Return the index of the 64-bit word that contains the integer in ``value_col``."""
    return shiftright(value_col, _WORD_BITS)


def bitmask_agg(value_col: str) -> Column:
    """Aggregate a group of values with the same ``word_index`` into a bitmask."""
    bit = col(value_col).bitwiseAND(WORD_SIZE - 1).cast("int")
    return bit_or(call_function("shiftleft", int64(1), bit))


def bitmask_values(word_col: str, mask_col: str) -> Column:
    """Decode a bitmask into an array of its values in ascending order."""
    set_bits = F.filter(
        sequence(lit(0), lit(WORD_SIZE - 1)), lambda bit: getbit(mask_col, bit) == 1
    )
    return transform(set_bits, lambda bit: shiftleft(word_col, _WORD_BITS) + bit)
