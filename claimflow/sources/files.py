"""File sources and sinks: headed CSV read as text, and Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.text import quote


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with its stored schema (partition folders included)."""
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    replace: bool = True,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``replace`` the dataset at ``path`` is replaced, removing what an
    earlier (possibly interrupted) run left behind, so a rerun never appends;
    without it an existing ``path`` is an error.  ``partition_by`` writes one
    folder per value, letting readers that filter on those columns skip files.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists").option("compression", compression)
    if partition_by:
        # Static overwrite: the whole folder is replaced, whatever the session default.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False, **options: str) -> DataFrame:
    """Read headed CSV files with every column as a nullable string.

    No type inference: codes and ZIP codes keep their leading zeros.  Empty
    fields become NULL.  Quotes inside quoted fields are doubled, as most
    spreadsheet exports write them, so ``escape`` is set to ``"``.  Files are
    split across tasks; ``multi_line=True`` allows line breaks inside quoted
    fields, at the price of reading each file in a single task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def title_header(name: str) -> str:
    """``zip_code`` -> ``Zip Code``: the header style of the public source files."""
    return " ".join(part[:1].upper() + part[1:] for part in name.split("_"))


def write_csv_text(df: DataFrame, path: str, header_names: Sequence[str] | None = None, **options: str) -> None:
    """Write ``df`` as headed CSV, every value as text, replacing ``path``.

    Fields holding commas or quotes are quoted, quotes doubled, and NULL is an
    empty field.  Empty text is written as ``""`` so it stays distinct from NULL.
    """
    names = list(header_names) if header_names is not None else [title_header(c) for c in df.columns]
    out = df.select([F.col(quote(c)).cast("string").alias(n) for c, n in zip(df.columns, names)])
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**options)
        .csv(path)
    )
