"""Strict text-to-number parsing as column expressions.

Numbers are accepted only in plain ASCII forms: an optional '-', digits with
an optional fraction, and an optional exponent (``2.7e+02``). Anything else,
including NaN, infinities, a Unicode minus or a leading '+', is rejected
(null), so a malformed field can never turn into a plausible value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def strip_blanks(c: Column) -> Column:
    """Trim spaces and tabs (only those) from both ends."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def _try_cast(c: Column, t: str) -> Column:
    return c.try_cast(t)


def parse_integer(c: Column, t: str = "bigint") -> Column:
    """Strict integer of type ``t``; null when malformed or out of range."""
    return F.when(c.rlike(INTEGER_PATTERN), _try_cast(c, t))


def parse_decimal(c: Column) -> Column:
    """Strict decimal or exponent number as a double; null when malformed."""
    return F.when(c.rlike(DECIMAL_PATTERN), _try_cast(c, "double"))
