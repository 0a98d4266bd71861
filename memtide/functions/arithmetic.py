"""Integer and floating-point arithmetic with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, least, lit, pmod, when

Operand = Column | int | float


def int64(value: Operand | None) -> Column:
    """Cast ``value`` to a 64-bit integer, regardless of its magnitude."""
    return lit(value).cast("bigint")


def float32(value: Operand) -> Column:
    """Cast ``value`` to the nearest 32-bit float.

    The optimizer removes a direct integer-to-float cast when a division widens the result again,
    which skips the intended rounding. Casting through double prevents that.
    """
    return lit(value).cast("double").cast("float")


def floor_div(dividend: Column, divisor: Operand) -> Column:
    """Divide integers exactly, rounding toward negative infinity. The divisor must be positive."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def floor_to(value: Column, unit: Operand) -> Column:
    """Round ``value`` down to a multiple of ``unit``."""
    return value - pmod(value, lit(unit))


def clamp(value: Column, lower: Operand, upper: Operand) -> Column:
    """Clamp a non-null ``value`` to the inclusive range ``[lower, upper]``."""
    return least(lit(upper), greatest(lit(lower), value))


def positive_or(value: Column, default: int) -> Column:
    """Return ``value`` if it is non-null and positive, otherwise ``default``."""
    return when(value > 0, value).otherwise(default)
