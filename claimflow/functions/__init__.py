"""Column expressions used throughout the pipeline."""

from claimflow.functions.lenient import (
    is_missing,
    lenient_bigint,
    lenient_double,
    lenient_int,
    lenient_integer_text,
)
from claimflow.functions.text import percent_of, utc_date, zip5

__all__ = [
    "is_missing",
    "lenient_bigint",
    "lenient_double",
    "lenient_int",
    "lenient_integer_text",
    "percent_of",
    "utc_date",
    "zip5",
]
