"""Strict integer parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only (no spaces inside, no decimals, exponents,
# hex or non-ASCII digits); ``\z`` so that a trailing line break cannot slip through.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_int32(text: Column | str) -> Column:
    """The 32-bit integer written in ``text`` after trimming ASCII spaces, else null.

    Leading zeros and ``-0`` are accepted; values outside -2147483648..2147483647 and
    every other form give null (never an error).
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
