"""Resolving differently spelled directory addresses to one place.

Two directory rows denote the same place when their addresses agree after
normalisation: upper case, trimmed, inner white space collapsed, punctuation
dropped, common street words abbreviated the postal way, and the ZIP code cut
to five digits.  Normalisation is a per-row expression (no pairwise
comparison), so resolution is one projection and one aggregation however
many rows share a city or ZIP code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import zip5
from claimflow.plans.schema import PROVIDER_ATTRIBUTES

# Street words and their postal abbreviations (USPS Publication 28 style).
STREET_WORDS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "BOULEVARD": "BLVD",
    "LANE": "LN",
    "PLACE": "PL",
    "COURT": "CT",
    "PARKWAY": "PKWY",
    "HIGHWAY": "HWY",
    "SUITE": "STE",
    "NORTH": "N",
    "SOUTH": "S",
    "EAST": "E",
    "WEST": "W",
}


def normal_text(c: Column) -> Column:
    """Upper case, punctuation dropped, white space collapsed and trimmed."""
    cleaned = F.regexp_replace(F.upper(c), r"[.,#]", " ")
    return F.trim(F.regexp_replace(cleaned, r"\s+", " "))


def normal_street(c: Column) -> Column:
    out = normal_text(c)
    for word, short in STREET_WORDS.items():
        out = F.regexp_replace(out, rf"\b{word}\b", short)
    return out


def resolved_address(df: DataFrame) -> DataFrame:
    """Add the resolved address columns (``resolved_*``)."""
    return df.select(
        "*",
        normal_street(F.col("line_1_street_address")).alias("resolved_street"),
        normal_text(F.col("city")).alias("resolved_city"),
        normal_text(F.col("state")).alias("resolved_state"),
        zip5(F.trim(F.col("zip_code"))).alias("resolved_zip"),
    )


def collapse_on_resolved(providers: DataFrame) -> DataFrame:
    """Directory rows merged per clinician, practice and resolved address.

    Each attribute is the largest non-NULL value of the merged rows;
    ``spellings`` counts the distinct raw address spellings merged and
    ``source_rows`` the directory rows.
    """
    keys = ["npi", "group_practice_pac_id", "resolved_street", "resolved_city", "resolved_state", "resolved_zip"]
    raw = F.struct("line_1_street_address", "city", "state", "zip_code")
    return (
        resolved_address(providers)
        .groupBy(*keys)
        .agg(
            F.count_distinct(raw).cast("bigint").alias("spellings"),
            F.count(F.lit(1)).cast("bigint").alias("source_rows"),
            *[F.max(c).alias(c) for c in PROVIDER_ATTRIBUTES],
        )
    )
