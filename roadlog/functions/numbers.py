"""Lenient parsing of coordinate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one decimal point,
# optional exponent; or the words NaN and Infinity.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^([+-]?Infinity|NaN)$"
_EDGE_WS = r"(?U)^\s+|\s+$"


def _clean(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_WS, "")


def coordinate_is_readable(c: Column) -> Column:
    """True when the text, trimmed, is a number the coordinate parser accepts.
    Null gives false."""
    t = _clean(c)
    return F.coalesce(t.rlike(_NUMBER) | t.rlike(_SPECIAL), F.lit(False))


def parse_coordinate_double(c: Column) -> Column:
    """The coordinate text as a 64-bit double, or null when unreadable."""
    return F.when(coordinate_is_readable(c), _clean(c).try_cast("double"))


def parse_coordinate(c: Column) -> Column:
    """The coordinate text rounded to the nearest 32-bit float.

    Unreadable text, the empty string and null give 0; NaN stays NaN and
    out-of-range values such as 999 are kept. The fill value is a float so
    the column keeps its 32-bit type.
    """
    parsed = F.when(coordinate_is_readable(c), _clean(c).try_cast("float"))
    return F.coalesce(parsed, F.lit(0.0).cast("float"))
