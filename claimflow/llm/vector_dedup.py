"""Near-duplicate vectors by spherical k-means cells and cosine products within them.

Equal vectors are first joined to one.  Each vector is at home in the cell of
its nearest centre and visits the cells whose centres are hardly farther.
In every cell, the vectors at home are multiplied with all others, in blocks
of bounded size.  A pair is found if one visits the other's home.

The number of cells grows with the root of the number of vectors.  The
centres are fitted to a bounded sample; every vector is assigned and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.operators.graph import connected_components

THRESHOLD = 0.93
#: The centres are fitted to so many vectors, and there are at most so many.
SAMPLE, MOST_CELLS = 20_000, 2_000
#: A vector visits the cells whose cosine with it is at most this much less than that of its home.
MARGIN = 0.12
#: Vectors of a cell that are compared at once.
BLOCK = 4_000


def links(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """A row for each row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two rows link when their groups are equal and the cosine is ``threshold`` or
    more.  ``component_id`` is the smallest key reachable by links, itself
    included, and its row is ``kept``.  Rows link with nothing if the key, the
    group or the vector is null, or if the vector is zero, empty, or holds a
    null or a number that isn't finite.  Vectors of different lengths don't link.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = F.coalesce(finite, F.lit(False)) & F.col(group).isNotNull() & F.col(key).isNotNull()
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.col(group)).alias("group"), F.when(usable, numbers).alias("vector"))
    classes = stored(rows.where("vector is not null").groupBy("group", "vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")
    found = stored(_compared(classes, threshold), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    known = classes.join(counts, "id", "left").join(components, "id", "left")
    return rows.join(known, ["group", "vector"], "left").select(
        F.col("key").alias(key),
        (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component", "id", "key"), F.lit(True)).alias("kept"),
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of length 1 that the sample's unit vectors are near to."""
    found = sample[np.random.default_rng(0).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), found)
    return found


def _compared(classes: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``links`` and ``root`` for what has links in some cell: the rows it links with, and the least id of its part of the cell."""
    cells = int(np.clip(round(classes.count() ** 0.5), 1, MOST_CELLS))
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toPandas()["vector"]
    by_length = {n: centres(_unit(np.stack(own)), cells) for n, own in sample.groupby(sample.str.len())}
    placed = stored(classes.withColumn("cells", _visited(F.col("vector"), by_length)), "vector-cells")
    visits = placed.withColumn("cell", F.explode("cells"))
    # A row for each cell, of which there are MOST_CELLS for each length of vectors at most.
    blocks = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    split = visits.join(F.broadcast(blocks), "cell").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    at_home = F.when(F.col("cells")[0] == F.col("cell"), F.transform(every, lambda x: F.struct(F.col("own").alias("home"), x.alias("other"))))
    as_other = F.transform(every, lambda x: F.struct(x.alias("home"), F.col("own").alias("other")))
    dealt = split.withColumn("pair", F.explode(F.array_union(F.coalesce(at_home, F.array().cast("array<struct<home:int,other:int>>")), as_other)))
    kind = classes.schema["id"].dataType.simpleString()
    return dealt.groupBy("cell", "pair").applyInPandas(lambda rows: _linked(rows, threshold), f"id {kind}, links long, root {kind}")


def _visited(vector: Column, by_length: dict[int, np.ndarray]) -> Column:
    """The cells that a vector belongs to, its home first. Vectors of a length that the sample lacks share a cell."""

    @F.pandas_udf("array<long>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [[]] * len(batch)
            for n, own in batch.reset_index(drop=True).groupby(batch.str.len().to_numpy()):
                near = _unit(np.stack(own)) @ by_length[n].T if n in by_length else np.ones((len(own), 1))
                for at, row in zip(own.index, near, strict=True):
                    visited = np.flatnonzero(row >= row.max() - MARGIN)
                    out[at] = (n * MOST_CELLS + visited[np.argsort(-row[visited], kind="stable")]).tolist()
            yield pd.Series(out, dtype=object)

    return cells(vector)


def _linked(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compares the vectors at home in a block of a cell with those of another block."""
    cell, pair = rows["cell"].iloc[0], rows["pair"].iloc[0]
    units, ids, n = _unit(np.stack(rows["vector"])), rows["id"].to_numpy(), rows["n"].to_numpy()
    groups = pd.factorize(rows["group"])[0]
    homes = rows["cells"].str[0].to_numpy()
    home = np.flatnonzero((homes == cell) & (rows["own"] == pair["home"]))
    other = np.flatnonzero(rows["own"] == pair["other"])
    one, two = np.nonzero((units[home] @ units[other].T >= threshold) & (groups[home][:, None] == groups[other]))
    one, two = home[one], other[two]
    one, two = one[one != two], two[one != two]
    links = np.bincount(one, n[two], len(rows))
    # Where the other's home isn't visited in return, the link is counted for both here.
    visits = {at: set(rows["cells"].iloc[at]) for at in np.unique(one)}
    alone = np.array([homes[b] != cell and homes[b] not in visits[a] for a, b in zip(one, two, strict=True)], bool)
    links += np.bincount(two[alone], n[one[alone]], len(rows))
    root = np.argsort(np.argsort(ids))
    before = None
    while before is None or (before != root).any():
        before = root.copy()
        np.minimum.at(root, one, before[two])
        np.minimum.at(root, two, before[one])
    met = np.union1d(one, two)
    return pd.DataFrame({"id": ids[met], "links": links[met].astype("int64"), "root": np.sort(ids)[root[met]]})
