"""Small text, date and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    """A column from a name or a column; names are quoted so dots stay literal."""
    if isinstance(c, Column):
        return c
    return F.col(quote(c))


def quote(name: str) -> str:
    """Back-quote a column name so punctuation in it is not parsed."""
    return "`" + name.replace("`", "``") + "`"


def zip5(c: Column | str) -> Column:
    """First five characters of a ZIP or ZIP+4 code, kept as text."""
    return F.substring(col_of(c), 1, 5)


def percent_of(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` as a double; NULL when the total is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * col_of(part).cast("double"), col_of(total).cast("double"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def stripped(c: Column | str) -> Column:
    """Text without the white space around it: blanks, tabs, line breaks and form feeds."""
    return F.btrim(col_of(c), F.lit(" \t\n\r\v\f"))
