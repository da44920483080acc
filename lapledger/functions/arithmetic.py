"""Null-safe sums, exact integer division and hash-based bit masks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers without converting to double."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return floor_div(dividend + divisor - 1, divisor)


def single_bit_mask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the hash's lowest six bits."""
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
