"""Strict text-to-number parsing that never fails a job.

Spark's own cast accepts forms such as ``NaN``, ``Infinity`` and ``1.5d``.
Transaction text only counts as a number when it is a plain decimal or
scientific literal, so a pattern check guards each cast.
"""

from pyspark.sql import Column, functions as F

# A decimal or scientific number with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _strip(col: Column) -> Column:
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def parse_double(col: Column) -> Column:
    """Text to double; anything but a decimal or scientific literal, and numbers too large for a double, are null."""
    text = _strip(col)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_int(col: Column) -> Column:
    """Text to int; other text and out-of-range values are null."""
    text = _strip(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(col: Column) -> Column:
    """Text to bigint; other text and out-of-range values are null."""
    text = _strip(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
