"""Per-group ranking and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.text import col_of, percent_of
from claimflow.sources.workspace import checkpoint_root


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, with a 1-based rank.

    ``order`` must be a total order within a group so the cut is
    deterministic.  Spark plans ``row_number() <= k`` with a group limit
    before the shuffle (``WindowGroupLimit``), so each task forwards at most
    ``k`` rows per group.
    """
    w = Window.partitionBy(*[col_of(g) for g in groups]).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_name) <= k)


def share_within(df: DataFrame, groups: Sequence[str], value: str, share_name: str) -> DataFrame:
    """Add ``100 * value / sum(value) over the group``.

    Meant for tables already aggregated to one row per group and item (a
    scope and a procedure code, say), so a group holds at most one row per
    distinct item and the window over it stays bounded however large the
    underlying data is.  The window reuses the partitioning of a preceding
    aggregation on the same group keys.
    """
    w = Window.partitionBy(*[col_of(g) for g in groups])
    return df.withColumn(share_name, percent_of(col_of(value), F.sum(col_of(value)).over(w)))


def rank_in_large_groups(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    rank_name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Row number within ``group`` under ``order``, without one task per group.

    ``Window.partitionBy(group)`` puts every row of a group into one task,
    which fails when one group holds a large share of the data.  Here rows
    are range-partitioned on ``(group, *order)`` so that a large group is
    split across many partitions, each partition is sorted, and the rank is
    the position inside the partition plus the number of rows of the same
    group in earlier partitions.  The per-partition counts form a table of at
    most (partitions + groups) rows, which is broadcast back.  The sorted rows
    are checkpointed, so that both steps see the same partitions.

    ``order`` must be a total order within the group (end it with a unique
    column) so the ranks are deterministic.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    blocks = ordered.groupBy("_pid", group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group) pair: bounded by partitions + groups.
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).select(
        "_pid", group, "_first", "_offset"
    )
    ranked = ordered.join(F.broadcast(offsets), ["_pid", group], "inner")
    return ranked.withColumn(
        rank_name, (F.col("_pos") - F.col("_first") + 1 + F.col("_offset")).cast("int")
    ).drop("_pid", "_pos", "_first", "_offset")


def value_positions(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Where each distinct ``value`` of a group stands among the group's rows, without one task per group.

    A row for each group and value: ``below`` (rows with a smaller value),
    ``equal``, ``total`` and the group's exact ``median``.  Rows are first counted per
    distinct value.  The counts are dealt by ranges of group and value and
    added up within each range; what earlier ranges of the group hold is
    added afterwards.  NULL values don't count.
    """
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("equal"))
    # Checkpointed, so that both steps see the same ranges.
    ranged = counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = F.sum("equal").over(Window.partitionBy(*groups, "_range").orderBy(value))
    # At most a row for each group and for each range.
    ranges = ranged.groupBy(*groups, "_range").agg(F.sum("equal").alias("_rows"))
    by_group = Window.partitionBy(*groups)
    earlier = F.sum("_rows").over(by_group.orderBy("_range")) - F.col("_rows")
    known = ranges.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_range").alias("_of"), earlier.alias("_earlier"), F.sum("_rows").over(by_group).alias("total"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups] + [F.col("_range") == F.col("_of")]
    placed = ranged.withColumn("_within", within).join(known, same).select(*groups, value, (F.col("_earlier") + F.col("_within") - F.col("equal")).alias("below"), "equal", "total")

    def half_if_at(position: Column) -> Column:
        return F.when((F.col("below") < position) & (position <= F.col("below") + F.col("equal")), F.col(value) / 2).otherwise(0.0)

    middle = half_if_at(F.floor((F.col("total") + 1) / 2)) + half_if_at(F.floor(F.col("total") / 2) + 1)
    medians = placed.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.sum(middle).alias("median"))
    return placed.join(medians, same[:-1]).select(*groups, value, "below", "equal", "total", "median")
