"""Column expressions for texts, in Spark's own functions only."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used.

    A plain column would be repeated by the optimizer in every place, also inside a
    function that runs for each element of an array.
    """
    return F.transform(F.array(value), then)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z; every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_between(text: Column, separators: str) -> Column:
    """The runs of characters outside a class of separators (as in a regular expression)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


#: White space that separates words: the blank and characters 9 to 13.
SPACES = "\\x20\\x09-\\x0D"
#: ASCII signs, white space and upper case: what cannot be in a normalised word.
SIGNS = "\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F"
