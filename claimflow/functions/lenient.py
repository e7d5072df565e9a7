"""Lenient parsing of numbers held as text.

The source files carry every value as text, and some of it is malformed
(``'1,234'``, ``'n/a'``, ``' 7 '``).  Spark runs with ANSI mode on, where a
plain ``CAST`` of such text fails the whole job, so every conversion here
validates the text with a regular expression first and then uses
``try_cast``.  All expressions are built-in Spark functions, so they run in
generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import col_of, stripped

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.  No thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An integer with an optional fraction; group 1 is the integer part.
INTEGER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def lenient_double(c: Column | str) -> Column:
    """Trimmed plain decimal text as a double, NULL for anything else."""
    t = stripped(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def lenient_integer_text(c: Column | str) -> Column:
    """The integer part of trimmed ``[sign]digits[.fraction]`` text, else NULL."""
    t = stripped(c)
    return F.when(t.rlike(INTEGER_PATTERN), F.regexp_extract(t, INTEGER_PATTERN, 1))


def lenient_bigint(c: Column | str) -> Column:
    """Integer part as bigint: ``'00100'`` -> 100, ``'12.5'`` -> 12, ``'J1100'`` -> NULL.

    Values outside the 64-bit range become NULL.
    """
    return lenient_integer_text(c).try_cast("bigint")


def lenient_int(c: Column | str) -> Column:
    """Integer part as a 32-bit int, NULL when malformed or out of range."""
    return lenient_integer_text(c).try_cast("int")


def is_missing(c: Column | str, data_type: str = "string") -> Column:
    """True when a value is NULL, or reads as the number NaN.

    Text counts as NaN when Spark's own number parsing gives NaN
    (``'NaN'``, ``'nan'``); empty text and ``'NA'`` are not missing.  Floating
    columns are tested with ``isnan`` directly; other types can only be NULL.
    """
    column = col_of(c)
    if data_type == "string":
        return column.isNull() | F.coalesce(F.isnan(column.try_cast("double")), F.lit(False))
    if data_type in ("double", "float"):
        return column.isNull() | F.isnan(column)
    return column.isNull()
