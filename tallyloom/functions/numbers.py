"""Strict number parsing: text that is not exactly a number gives null.

Spark's casts accept padding and fractions such as "12.0"; the feeds demand
plain integers, so the text is validated by pattern first and the range
checked by ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(s) -> Column:
    """A 32-bit integer written as optional sign and digits, else null."""
    s = _col(s)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def parse_long(s) -> Column:
    """A 64-bit integer written as optional sign and digits, else null."""
    s = _col(s)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def parse_decimal(s) -> Column:
    """A decimal number (sign, fraction and exponent optional) as double, else null."""
    s = _col(s)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))
