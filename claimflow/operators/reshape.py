"""Grain-changing operators: merge duplicates, roll up, dedupe, expand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_double
from claimflow.functions.text import col_of, quote
from claimflow.sources.files import write_parquet
from claimflow.sources.repeated import reachable, write_repeated

# Services per line above this are expanded in bounded chunks (see expand_by_count).
EXPAND_CHUNK = 10_000
# Rows that a task makes when the number of tasks follows the output.
ROWS_PER_TASK = 2_000_000


def collapse_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key tuple, each other column its largest non-NULL value.

    Columns are reduced independently, so the result may combine values of
    different input rows (a phone from one, a suite from another).  Text
    compares in binary order.  NULL keys form their own group.  The
    aggregation is partial on the map side, so repeated keys shrink before
    the shuffle.
    """
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    return df.groupBy(*[col_of(k) for k in keys]).agg(*[F.max(col_of(c)).alias(c) for c in rest])


def rollup_measures(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys``, summing lenient numbers of ``sums`` and keeping the max of ``attributes``.

    Unreadable text in a summed column is skipped; a sum with nothing readable
    is NULL.
    """
    aggs = [F.max(col_of(a)).alias(a) for a in attributes]
    aggs += [F.sum(lenient_double(s)).alias(s) for s in sums]
    out = df.groupBy(*[col_of(k) for k in keys]).agg(*aggs)
    return out.select(*[quote(k) for k in keys], *[quote(a) for a in attributes], *[quote(s) for s in sums])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per key.

    Without ``prefer`` the surviving row is any one of the key's rows (fine
    when they are exact copies).  With ``prefer`` the row with the largest
    ``prefer`` tuple wins and remaining ties go to the largest whole row, so
    the choice is deterministic.  Both forms are aggregations that combine
    partially before the shuffle, so a very frequent key does not gather all
    its rows in one task.
    """
    key_cols = list(keys)
    if prefer is None:
        return df.dropDuplicates(key_cols)
    others = [c for c in df.columns if c not in key_cols]
    order = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)], *[col_of(c).alias(c) for c in others])
    best = df.groupBy(*[col_of(k) for k in key_cols]).agg(F.max(order).alias("_best"))
    return best.select(*[quote(k) for k in key_cols], *[F.col("_best").getField(c).alias(c) for c in others]).select(
        *[quote(c) for c in df.columns]
    )


def positive_count(value: Column) -> Column:
    """True for counts that expand to at least one row: above zero, finite, not NaN."""
    return (value > 0) & ~F.isnan(value) & (value < F.lit(float("inf")))


def expand_by_count(
    df: DataFrame,
    count: Column | str,
    serial: str = "serial_no",
    keep_empty: bool = False,
    chunk: int = EXPAND_CHUNK,
    partitions: int | None = None,
    near: Sequence[str] = (),
) -> DataFrame:
    """Repeat each row ``ceil(n)`` times, numbering the copies 0..ceil(n)-1.

    ``count`` is a numeric column (or the name of one); text is read
    leniently.  NULL, NaN, zero, negative and infinite counts give no rows,
    or one row with a NULL serial when ``keep_empty`` is set.

    Each row is first cut into chunks of at most ``chunk`` copies (one chunk
    for almost every row).  The chunk rows, still one per chunk and so far
    fewer than the output, are dealt evenly over the tasks, copies of
    one row too; each task then expands its chunks with a native
    ``Generate``.  No array and no task grows with one very large count, and
    output volume per task is balanced however skewed the counts are.

    ``partitions`` sets the number of expansion tasks (default: the session's
    shuffle partitions); ``expansion_tasks`` sizes it to the output.  ``near``
    names columns whose equal values go to as few tasks as that number allows,
    so that the output needs no shuffle of its own to bring them together.
    """
    cols = [quote(c) for c in df.columns]
    chunks = _chunks(df, count, keep_empty, chunk, partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), near)
    copies = F.when(F.col("_end").isNotNull(), F.sequence(F.col("_first"), F.col("_end") - 1))
    return chunks.select(*cols, (F.explode_outer if keep_empty else F.explode)(copies).alias(serial))


def _chunks(df: DataFrame, count: Column | str, keep_empty: bool, chunk: int, partitions: int | None, near: Sequence[str]) -> DataFrame:
    """A row for each chunk of copies, which have the numbers from ``_first`` to before ``_end``. Without ``partitions``, it stays in the task that has the row."""
    value = col_of(count)
    if isinstance(count, str) and dict(df.dtypes).get(count) == "string":
        value = lenient_double(count)
    cols = [quote(c) for c in df.columns]
    n = F.when(positive_count(value), F.ceil(value).cast("bigint"))
    chunks = F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(chunk)).cast("bigint") - 1)
    explode = F.explode_outer if keep_empty else F.explode
    chunked = df.select(*cols, n.alias("_n"), explode(F.when(n.isNotNull(), chunks)).alias("_chunk"))
    # An explicit partition count: adaptive execution would otherwise merge
    # these partitions by their size before expansion, which hides the growth.
    if near:
        spread = chunked.repartitionByRange(partitions, *map(col_of, near), F.xxhash64(*cols), F.col("_chunk"))
    else:
        spread = chunked.repartition(partitions) if partitions else chunked
    first = F.col("_chunk") * F.lit(chunk)
    return spread.select(*cols, first.alias("_first"), F.least(first + F.lit(chunk), F.col("_n")).alias("_end"))


def write_expanded(df: DataFrame, count: Column | str, folder: str, serial: str = "serial_no", partitions: int | None = None, replace: bool = False) -> None:
    """Store the rows that ``expand_by_count`` makes as Parquet files in ``folder``.

    The copies of a row are made where they are written, which costs far less
    than writing rows that Spark has made.  Stores that only Spark can open get
    the latter.  With ``partitions``, copies are dealt to that many tasks first;
    without, no row is shuffled.  ``replace`` replaces what ``folder`` holds;
    without it, an existing folder is an error.
    """
    copies = expand_by_count(df, count, serial, partitions=partitions)
    if not reachable(folder):
        write_parquet(copies, folder, replace=replace)
        return
    # Readers find the columns even if there is no copy.
    write_parquet(df.sparkSession.createDataFrame([], copies.schema), folder, replace=replace)
    chunks = _chunks(df, count, False, EXPAND_CHUNK, partitions, ())
    write_repeated(chunks.withColumnsRenamed({"_first": "first", "_end": "end"}), folder, serial)


def weighted_count(count: Column) -> Column:
    """Number of rows ``expand_by_count`` makes from one row with this count."""
    return F.when(positive_count(count), F.ceil(count).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def expansion_tasks(df: DataFrame, total: int) -> int:
    """Tasks that expand rows of ``df`` to ``total`` rows: the session's shuffle partitions, or more for a large output."""
    return max(-(-total // ROWS_PER_TASK), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def expanded_rows(df: DataFrame, count: Column) -> int:
    """The number of rows that ``expand_by_count`` makes."""
    return df.agg(F.sum(weighted_count(count))).first()[0] or 0
