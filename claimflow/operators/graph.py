"""Connected components of large graphs.

The edges are rewritten in rounds until every node points straight at the
smallest node of its component.  A round hangs each node's larger neighbours
on the smallest node next to it, then hangs the node and its smaller
neighbours on the smallest of them.  Both steps halve long paths, so even a
chain of thousands of nodes needs few rounds, and there is no round limit.

Minima are combined before their shuffle, and the joins back to the edges are
plain equi-joins, in which adaptive execution splits a node with very many
edges.  Every round is checkpointed to the shared folder: the plan doesn't
grow with the rounds, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another one.

    ``component`` is the smallest node reachable from ``node``, itself
    included.  Direction, repeated edges, loops and NULLs don't matter.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (
        edges.select(F.greatest(left, right).alias("big"), F.least(left, right).alias("small"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("big") != F.col("small")))
        .distinct()
        .checkpoint()
    )
    before, after = None, _state(pairs)
    while before != after:
        pairs = _hang_smaller(_hang_larger(pairs)).distinct().checkpoint()
        before, after = after, _state(pairs)
    roots = pairs.select(F.col("small").alias("node")).distinct()
    return pairs.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small"))).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at the smallest of the node and its neighbours."""
    lowest = pairs.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("lowest"))
    return pairs.join(lowest, pairs["small"] == lowest["node"], "left").select(
        "big", F.coalesce("lowest", "small").alias("small")
    )


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of them."""
    lowest = pairs.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("lowest"))
    moved = pairs.join(lowest, pairs["big"] == lowest["node"]).select(F.col("small").alias("big"), F.col("lowest").alias("small"))
    return moved.where(F.col("big") != F.col("small")).unionByName(
        lowest.select(F.col("node").alias("big"), F.col("lowest").alias("small"))
    )


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``(node, component)``: component is the smallest node value connected to it.

    Two nodes are linked when some ``via`` value has edges to both.  ``edges``
    holds one row per (via, node) link; NULLs are ignored.
    """
    links = edges.select(F.col(via).alias("_v"), F.col(node).alias("_n")).dropna()
    lowest = links.groupBy("_v").agg(F.min("_n").alias("_m"))
    found = connected_components(links.join(lowest, "_v"), "_n", "_m")
    nodes = links.select("_n").distinct()
    return nodes.join(found, nodes["_n"] == found["node"], "left").select(
        F.col("_n").alias(node), F.coalesce("component", "_n").alias("component")
    )
