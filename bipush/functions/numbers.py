"""Column expressions for serializing and parsing numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, when

# Nine significant digits are enough to round-trip any 32-bit float.
_FLOAT_DIGITS = 9


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def widen_float(value: Column) -> Column:
    """Cast a float to double via its shortest decimal representation, so that 0.1 stays 0.1.

    Before version 19, Java can print extra digits for floats in scientific notation. For those,
    the precision is increased until the string round-trips to the same float.
    """
    text = value.cast("string")
    candidates = [
        format_string(f"%.{precision}e", value) for precision in range(_FLOAT_DIGITS)
    ]
    shortest = coalesce(*(when(c.cast("float") == value, c) for c in candidates))
    return when(text.contains("E"), shortest).otherwise(text).cast("double")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, or return null. Unlike a cast, this rejects surrounding whitespace."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
