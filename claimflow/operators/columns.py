"""Column-level operators: header clean-up, renames, defaults, tags, unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import quote


def standard_name(name: str) -> str:
    """Lower-case a header and turn each space into ``_``; nothing else changes."""
    return name.lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name in one projection.

    Raises ``ValueError`` when two headers map to the same name, since the
    later one would otherwise shadow the first.
    """
    names = [standard_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both standardise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs (and NaN in floating columns) with per-column defaults."""
    return df.fillna(dict(defaults))


def tag_rows(df: DataFrame, name: str, tag: str) -> DataFrame:
    """Add a constant text column."""
    return df.withColumn(name, F.lit(tag))


def union_by_name(frames: Sequence[DataFrame], as_text: bool = True) -> DataFrame:
    """Stack tables by column name, keeping duplicates.

    With ``as_text`` every column is cast to string first, so that a count in
    one table and a text value in another never force a failing cast.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one table")
    prepared = [
        f.select([F.col(quote(c)).cast("string").alias(c) for c in f.columns]) if as_text else f
        for f in frames
    ]
    out = prepared[0]
    for f in prepared[1:]:
        out = out.unionByName(f)
    return out
