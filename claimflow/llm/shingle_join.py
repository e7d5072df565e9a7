"""Joins documents whose sets of word shingles have a high Jaccard similarity.

No linked pair is missed, whatever the corpus looks like:

1. *Tiles.*  Documents are banded by the size of their sets, and a set is cut
   into slices by the hashes of its shingles.  Two linked sets differ in so few
   shingles that at least one slice is equal in both.  Documents with an equal
   slice share a tile; chains through the tiles join them to candidate groups.
   A passage that many documents share rarely fills a slice alone, so it
   doesn't draw them together.
2. *Bitmaps.*  In each candidate group, hashed bitmaps of the sets bound the
   overlap of two sets from above by bit counts.  Where the bound reaches the
   similarity, the two stay in a group.  Only bitmaps are shuffled for this.
3. *Comparison.*  In the groups that are left, the sorted arrays are intersected
   wherever the bitmaps allow a link.  Sets that are linked already, through
   others, aren't compared.

Large groups are compared in blocks of sets of like size, so no task holds more
than two blocks.

Equal sets are joined first and take part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.operators.graph import connected_components

#: Words in a shingle, and the least similarity in hundredths.
WORDS, PERCENT = 5, 80
#: Shingles of the sets that a task holds of one part of a candidate group.
BLOCK = 1 << 21
#: Tiles that a task gathers before it passes them on.
_TILES = 1 << 18
#: Sets that are compared with another one at first. Mostly, these link it with the others, too.
_NEAREST = 64
#: Bits of the bitmaps, in words of 64.
_BITMAP_WORDS = 32
#: Each band of set sizes ends at this multiple of its start; at most the reciprocal of the least similarity would do, too.
_BAND = 1.5
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingles:
    """Texts to sorted arrays of distinct 64-bit shingle hashes.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle has the whole sequence as one.
    """

    def __init__(self, words: int):
        self.words = words

    def __call__(self, text: str | None) -> np.ndarray:
        found = (text or "").encode().lower().split()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        taken = min(self.words, len(found))
        if not taken:
            return hashes
        count = len(found) - taken + 1
        mixed = np.full(count, taken, np.uint64)
        for i in range(taken):
            mixed += hashes[i : i + count]
            mixed *= _FACTORS[i % len(_FACTORS)]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def components(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """A row for each row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when 100 times the intersection of their sets is at least
    ``percent`` (67 to 100) times the union.  ``component_id`` is the smallest
    key reachable by links, itself included.  Whole texts count.  Null texts
    and texts without words have an empty set and link with nothing.  ``key``
    should be unique and not null: rows without a key link with nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = stored(rows.select("key", _described(F.col("text"), words).alias("set")).select("key", "set.*"), "shingle-sets")
    filled = sets.where("n > 0 and key is not null")
    same = filled.groupBy("low", "high").agg(F.min("key").alias("id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"))
    classes = stored(same, "shingle-classes")
    tiles = rows.where("key is not null").select("text").mapInPandas(lambda batches: _tiles(batches, words, percent), "tile long, low long")
    before = F.lag("low").over(Window.partitionBy("tile").orderBy("low"))
    chains = tiles.withColumn("before", before).where("before != low").select("before", "low").distinct()
    candidates = connected_components(chains, "before", "low").withColumnRenamed("node", "low")
    kind = f"id {docs.schema[key].dataType.simpleString()}, root {docs.schema[key].dataType.simpleString()}"
    members = stored(classes.join(candidates, "low").select("id", "n", F.col("component").alias("group"), "bitmap"), "shingle-candidates")
    near = _dealt(members, percent).mapInPandas(lambda batches: _linked(batches, None, percent), kind)
    closer = connected_components(stored(near, "shingle-bitmaps"), "id", "root").withColumnRenamed("node", "id")
    left = stored(members.join(closer, "id").select("id", "n", F.col("component").alias("group")), "shingle-near")
    # As many as there are copies, so neither side is broadcast.
    with_text = left.hint("merge").join(rows.withColumnRenamed("key", "id"), "id")
    linked = _dealt(with_text, percent).mapInPandas(lambda batches: _linked(batches, words, percent), kind)
    found = connected_components(linked, "id", "root").withColumnRenamed("node", "id")
    known = classes.join(found, "id", "left").select("low", "high", F.coalesce("component", "id").alias("component_id"))
    whole = sets.join(known, ["low", "high"], "left")
    own = F.when(F.col("key").isNotNull() & (F.col("n") > 0), F.col("component_id")).otherwise(F.col("key"))
    return whole.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def _described(text: Column, words: int) -> Column:
    """The size of a text's set, a 128-bit hash of it in two halves, and its bitmap."""

    @F.pandas_udf("n long, low long, high long, bitmap binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for batch in batches:
            # One set at a time: those of a batch can take more memory than its texts.
            rows = [(len(own), *map(int, _hash(own)), _bitmap(own).tobytes()) for own in map(shingles, batch)]
            yield pd.DataFrame(rows, columns=["n", "low", "high", "bitmap"])

    return described(text)


def _hash(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)


def _slices(band: int, percent: int) -> tuple[int, int]:
    """For pairs whose smaller set lies in this band: the most shingles in which they can differ, and the slices, which are more.

    The lower the similarity, the shorter are the slices.  Then more are spared,
    because short slices can be empty.
    """
    largest = math.ceil(_BAND ** (band + 1)) - 1
    differ = largest * (100 - percent) // percent
    return differ, differ + differ * (100 - percent) ** 2 // 1600 + 1 + (differ > 0)


def _tiles(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """A row for each slice of each distinct set: the tile that it shares with equal slices, and the set's hash."""
    shingles, seen = Shingles(words), set()
    for batch in batches:
        tiles, owners, made = [], [], 0
        for text in batch["text"]:
            own = shingles(text)
            low, high = map(int, _hash(own))
            if not len(own) or (low, high) in seen:
                continue
            seen.add((low, high))
            band = _band(len(own))
            least = -(-len(own) * percent // 100)  # the smallest set that can link with this one
            for at in range(_band(least), band + 1):
                found = _sliced(own, at, percent)
                tiles.append(found)
                owners.append(np.full(len(found), low))
                made += len(found)
            if made >= _TILES:
                yield pd.DataFrame({"tile": np.concatenate(tiles), "low": np.concatenate(owners)})
                tiles, owners, made = [], [], 0
        if made:
            yield pd.DataFrame({"tile": np.concatenate(tiles), "low": np.concatenate(owners)})


def _band(size: int) -> int:
    band = int(math.log(size, _BAND))
    while _BAND ** (band + 1) <= size:
        band += 1
    while _BAND**band > size:
        band -= 1
    return band


def _sliced(own: np.ndarray, band: int, percent: int) -> np.ndarray:
    """The tiles of a set's slices in a band.

    Empty slices count only if so few others are filled that all of them
    could differ from a linked set.
    """
    differ, slices = _slices(band, percent)
    width = (1 << 64) // slices + 1
    ends = np.searchsorted(own, np.arange(1, slices, dtype=np.uint64) * np.uint64(width)) if slices > 1 else np.empty(0, np.int64)
    bounds = np.concatenate([[0], ends, [len(own)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own, dtype=np.uint64)])
    content = sums[bounds[1:]] - sums[bounds[:-1]]
    tiles = content * _FACTORS[0] + np.arange(slices, dtype=np.uint64) * _FACTORS[1] + _FACTORS[2:3] * np.uint64(band)
    tiles = (tiles ^ tiles >> np.uint64(31)) * _FACTORS[3]
    filled = np.diff(bounds) > 0
    return (tiles if filled.sum() <= differ else tiles[filled]).view(np.int64)


def _dealt(members: DataFrame, percent: int) -> DataFrame:
    """The sets of each block together, with all that is known of them."""
    blocks = _blocks(members.select("id", "n", "group"), percent).hint("merge")
    return blocks.join(members.drop("n", "group"), "id").repartition("block").sortWithinPartitions("block", "id")


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deals candidate groups into blocks to compare: ``block``, ``id``, ``side`` and the set's size ``n``.

    A group of up to ``BLOCK`` shingles is a block, all of ``side`` 0.  In a larger
    one, sets are banded by size, so that linked ones lie in the same band or
    in neighbouring ones, and the bands are cut into parts of about ``BLOCK``.
    Each two parts of such bands make a block of sides 1 and 2, and each part is
    one of its own.
    """
    band = F.floor(F.log("n") / math.log(100 / min(percent, 99)) + 1e-9).cast("int")
    banded = members.withColumn("band", band)
    counts = banded.groupBy("group", "band").agg(F.sum("n").alias("count"))
    sizes = counts.groupBy("group").agg(
        F.sum("count").alias("size"), F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("count") / BLOCK).cast("int")))).alias("parts")
    )
    placed = banded.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")[F.col("band")]).cast("int"))
    own, part = F.col("band"), F.col("part")

    def pair(a: Column, b: Column, c: Column, d: Column, side: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), c.alias("c"), d.alias("d"), side.cast("int").alias("side"))

    def parts_of(other: Column) -> Column:
        count = F.coalesce(F.try_element_at("parts", other), F.lit(0))
        return F.filter(F.sequence(F.lit(0), count), lambda x: x < count)

    dealt = F.when(F.col("size") <= BLOCK, F.array(pair(*[F.lit(-1)] * 4, F.lit(0)))).otherwise(
        F.concat(
            F.transform(parts_of(own), lambda x: pair(own, F.least(part, x), own, F.greatest(part, x), F.when(x == part, 0).when(part < x, 1).otherwise(2))),
            F.transform(parts_of(own + 1), lambda x: pair(own, part, own + 1, x, F.lit(1))),
            F.transform(parts_of(own - 1), lambda x: pair(own - 1, x, own, part, F.lit(2))),
        )
    )
    return placed.select("id", "n", "group", F.explode(dealt).alias("to")).select(
        F.struct("group", "to.a", "to.b", "to.c", "to.d").alias("block"), "id", "to.side", "n"
    )


def _linked(batches: Iterator[pd.DataFrame], words: int | None, percent: int) -> Iterator[pd.DataFrame]:
    """For each set that links with another in its block, the smallest id that it is joined to there.

    Without ``words``, there are only bitmaps, and every link that they allow counts.
    """
    shingles = Shingles(words) if words else None
    block, held = None, []
    for batch in batches:
        found = []
        known = map(shingles, batch["text"]) if shingles else batch["bitmap"]
        for key, *row in zip(map(_as_tuple, batch["block"]), batch["id"], batch["side"], batch["n"], known, strict=True):
            if key != block:
                found += _compare(held, percent, words is not None)
                block, held = key, []
            held.append(row)
        yield pd.DataFrame(found, columns=["id", "root"])
    yield pd.DataFrame(_compare(held, percent, words is not None), columns=["id", "root"])


def _as_tuple(block) -> tuple:
    return tuple(block.values()) if isinstance(block, dict) else tuple(block)


def _compare(members: list[list], percent: int, exact: bool) -> list[tuple]:
    """Joins the linked sets of a block. Sets of one side other than 0 have been compared in another block."""
    if len(members) < 2:
        return []
    ids, sides, sizes, sets = zip(*sorted(members, key=lambda member: member[2]), strict=True)
    sides, sizes = np.array(sides), np.array(sizes)
    bits = np.stack([_bitmap(x) if exact else np.frombuffer(x, np.uint64) for x in sets])
    roots = np.arange(len(sets))
    for at in range(1, len(sets)):
        first = np.searchsorted(sizes, -(-int(sizes[at]) * percent // 100))
        before = np.arange(first, at)
        before = before[(sides[before] != sides[at]) | (sides[at] == 0)]
        count = _NEAREST
        while len(before := before[roots[before] != roots[at]]):
            # The nearest in size first. What they link with needs no comparison.
            near, before, count = before[-count:], before[:-count], 2 * count
            # Every bit that is set in one signature only stands for a shingle that the other set lacks.
            most = np.minimum(
                sizes[near] - np.bitwise_count(bits[near] & ~bits[at]).sum(1, dtype=np.int64), sizes[at] - np.bitwise_count(bits[at] & ~bits[near]).sum(1, dtype=np.int64)
            )
            for other in near[_similar(most, sizes[near] + sizes[at], percent)][::-1]:
                if roots[other] != roots[at]:
                    if not exact or _similar(len(np.intersect1d(sets[other], sets[at], assume_unique=True)), sizes[other] + sizes[at], percent):
                        roots[roots == roots[at]] = roots[other]
    least = {}
    for root, own in zip(roots, ids, strict=True):
        least[root] = min(own, least.get(root, own))
    return [(own, least[root]) for root, own in zip(roots, ids, strict=True) if own != least[root]]


def _similar(shared: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether the intersection is ``percent`` of the union or more; ``total`` is the sum of both sizes."""
    return 100 * shared >= percent * (total - shared)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * _BITMAP_WORDS, np.uint8)
    bits[(shingles % np.uint64(64 * _BITMAP_WORDS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)
