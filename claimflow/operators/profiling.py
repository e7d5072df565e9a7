"""Data-quality operators: key checks, duplicate measures, missing values and profiles.

Every operator returns a small DataFrame computed by one or two aggregations
over the input; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.lenient import is_missing
from claimflow.functions.text import col_of, percent_of, quote

ROW_COUNT = "row_count"


def _atomic_type(dtype: str) -> bool:
    return not dtype.startswith(("array", "map", "struct"))


def count_by_key(df: DataFrame, keys: Sequence[str], count_name: str = ROW_COUNT) -> DataFrame:
    """Rows per distinct key tuple; NULL is an ordinary key value."""
    if count_name in keys:
        raise ValueError(f"count column {count_name!r} clashes with a key")
    return df.groupBy(*[col_of(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_report(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row: total_rows, distinct_keys, non_unique_rows, percent_non_unique, is_unique.

    ``non_unique_rows`` counts every row of a repeated key, not only the
    surplus.  ``keys=None`` uses every column, which tests whether the table
    has any key at all.  An empty table is unique with a NULL percentage.
    """
    key_cols = list(keys) if keys is not None else list(df.columns)
    counts = count_by_key(df, key_cols, "_n")
    totals = counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("non_unique_rows"),
    )
    return totals.select(
        "total_rows",
        "distinct_keys",
        "non_unique_rows",
        percent_of("non_unique_rows", F.nullif(F.col("total_rows"), F.lit(0))).alias("percent_non_unique"),
        (F.col("distinct_keys") == F.col("total_rows")).alias("is_unique"),
    )


def key_is_unique(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row with ``is_unique``: distinct key tuples equal the row count."""
    return duplicate_report(df, keys).select("is_unique")


def top_duplicates(df: DataFrame, keys: Sequence[str], k: int = 20, count_name: str = ROW_COUNT) -> DataFrame:
    """The ``k`` most repeated key tuples (count above one) with a 1-based ``rank``.

    Ties are broken by the keys ascending, NULL first, so the cut is
    deterministic.  The global ordering runs on the aggregated keys only, and
    Spark plans ``orderBy + limit`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition.
    """
    counts = count_by_key(df, keys, count_name).where(F.col(count_name) > 1)
    order = [F.col(count_name).desc()] + [col_of(c).asc_nulls_first() for c in keys]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[quote(c) for c in keys], count_name)


def count_missing(df: DataFrame) -> DataFrame:
    """One row: per column, the rows that are NULL or read as the number NaN."""
    aggs = [
        F.count_if(is_missing(c, t)).cast("bigint").alias(c)
        for c, t in df.dtypes
        if _atomic_type(t)
    ]
    return df.agg(*aggs)


def missing_ranked(df: DataFrame) -> DataFrame:
    """One row per column, ordered by missing values, most first, with ``rank``."""
    wide = count_missing(df)
    stacked = wide.unpivot([], [quote(c) for c in wide.columns], "column_name", "missing_count")
    # One row per column of the input: the window orders a tiny table.
    order = Window.orderBy(F.col("missing_count").desc(), F.col("column_name"))
    return stacked.select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-NULL count, min and max as text, in one aggregation."""
    names = [c for c, t in df.dtypes if _atomic_type(t) and (columns is None or c in columns)]
    aggs = []
    for i, c in enumerate(names):
        aggs += [
            F.count(col_of(c)).alias(f"n{i}"),
            F.min(col_of(c)).cast("string").alias(f"lo{i}"),
            F.max(col_of(c)).cast("string").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("non_null_count"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


def count_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: exact number of distinct non-NULL values."""
    names = [c for c, t in df.dtypes if _atomic_type(t) and (columns is None or c in columns)]
    wide = df.agg(*[F.count_distinct(col_of(c)).alias(f"d{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("distinct_count"))
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-NULL values.

    A fixed-size sketch per column is merged across partitions, so the cost
    is one pass with no shuffle of the data itself.
    """
    names = [c for c, t in df.dtypes if _atomic_type(t) and (columns is None or c in columns)]
    wide = df.agg(*[F.approx_count_distinct(col_of(c), rsd).alias(f"d{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


PROFILE_ROWS = ("count", "min", "max", "count_distinct", "missing_cnt")


def dataset_profile(df: DataFrame, columns: Sequence[str] | None = None, label: str = "summary") -> DataFrame:
    """Five labelled rows (count, min, max, count_distinct, missing_cnt), one text column per input column.

    All statistics come from a single aggregation.  Every atomic column is
    covered; the NaN test applies only where NaN can occur.
    """
    typed = [(c, t) for c, t in df.dtypes if _atomic_type(t) and (columns is None or c in columns)]
    if label in [c for c, _ in typed]:
        raise ValueError(f"label column {label!r} clashes with an input column")
    aggs = []
    for i, (c, t) in enumerate(typed):
        aggs += [
            F.count(col_of(c)).cast("string").alias(f"count{i}"),
            F.min(col_of(c)).cast("string").alias(f"min{i}"),
            F.max(col_of(c)).cast("string").alias(f"max{i}"),
            F.count_distinct(col_of(c)).cast("string").alias(f"count_distinct{i}"),
            F.count_if(is_missing(c, t)).cast("string").alias(f"missing_cnt{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(stat).alias(label),
                *[F.col(f"{stat}{i}").alias(c) for i, (c, _) in enumerate(typed)],
            )
            for stat in PROFILE_ROWS
        ]
    )
    return wide.select(F.inline(rows))
