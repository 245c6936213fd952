"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def fits_int32(x: Column) -> Column:
    return x.between(INT32_MIN, INT32_MAX)


def wrap_int32(x: Column) -> Column:
    """The signed 32-bit two's-complement value congruent to ``x`` mod 2^32,
    i.e. what a 32-bit integer sum would have stored."""
    low = F.pmod(x, F.lit(2 ** 32))
    return F.when(low >= 2 ** 31, low - F.lit(2 ** 32)).otherwise(low).cast("int")


def relative_close(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    return F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
