"""Numeric helpers built from Spark SQL expressions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round to two places, half to even on the scaled double.

    Gives 0.125 -> 0.12, 0.545 -> 0.55 and 1.015 -> 1.01, which neither
    ``round`` nor ``bround`` reproduces on binary doubles.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def sum_columns(cols: list[Column]) -> Column:
    """Sum of several columns of one row."""
    return reduce(add, cols)


def sum_or_zero(c: Column) -> Column:
    """Sum that skips nulls and is 0, not null, when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def longest_repr(text: Column) -> Column:
    """At least the length of a double's shortest text that reads back to the same value
    ('2.0', '0.25', '1e+16', '1.5e-05'), and mostly just that, from the JVM's own text of it.

    That text has the same digits, or a few more than needed.
    """
    sign = F.when(F.startswith(text, F.lit("-")), 1).otherwise(0)
    mantissa = F.substring_index(text, "E", 1)
    digits = F.length(mantissa) - sign - F.when(mantissa.endswith(".0"), 2).otherwise(1)
    power = F.substring_index(text, "E", -1).try_cast("int")
    scientific = digits + F.when(digits > 1, 1).otherwise(0) + 2 + F.greatest(F.length(F.abs(power).cast("string")), F.lit(2))
    plain = F.when(power < 0, digits + 1 - power).otherwise(F.greatest(digits + 1, power + 3))
    return (F.when(text.isNull() | (text == "NaN"), 3).when(text.endswith("Infinity"), 3 + sign)
            .when(~F.contains(text, F.lit("E")), F.length(text))
            .when((power >= -4) & (power < 16), plain + sign).otherwise(scientific + sign))
