"""Compressing vectors to short codes: one byte for each part of a vector.

Components become integers.  Vectors are cut into equal parts, and each part
position has a codebook of entries; a part's code is the number of the nearest
entry.  The codebooks are fitted to all vectors.

Components repeat, so distances are looked up instead of computed: in each
batch of vectors, every dimension has a dictionary of its distinct integers,
and their squared differences to all entries are tabulated.  A part's
distances are then the sums of a few rows of these tables.  All sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import stored

#: Parts of a vector, entries of a codebook (at most 256), rounds of fitting, and what a component of 1 becomes.
PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Integers beyond this are cut to it, so that squared distances fit in 64 bits.
_LARGEST = 1 << 24


def compress(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable ``vectors``, and the codebooks that give them back (see ``restore``).

    The rows have ``key``, ``code`` (a byte for each part), ``error`` (the squared
    distance between the integers and those of the code) and ``group_error`` (its
    sum over the rows of equal ``group``; null is a group, too).

    A component x becomes ``floor(scale * x)``.  The codebooks start as the parts
    of the vectors with the smallest keys, are moved to the means of the parts
    nearest to their entries (rounded down) in each round, and ties go to the
    earlier entry.  An entry that is nearest to nothing stays.

    Rows are left out if the vector is null or empty, holds a null or a number
    that isn't finite, or has another length than most.  That length must be
    a multiple of ``parts``.  Every row of a repeated key is encoded.  An empty
    table has no codes and empty codebooks.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    integers = F.transform(numbers, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(_LARGEST)), F.lit(-_LARGEST))).cast("int"))
    usable = vectors.where(finite & (F.size(numbers) > 0))
    lengths = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = stored(usable.where(F.size(numbers) == length).select(F.col(key).alias("key"), F.col(group).alias("group"), integers.alias("vector")), "integer-vectors")
    books = _learn(rows, parts, length // parts, entries, rounds)
    encoded = rows.mapInArrow(lambda batches: _encoded(batches, books), f"{_type(rows, 'key')}, {_type(rows, 'group')}, code binary, error long")
    coded = stored(encoded, "vector-codes")
    errors = coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("group_error"))
    known = coded.join(errors, F.col("group").eqNullSafe(F.col("of")), "left")
    return known.select(F.col("key").alias(key), "code", "error", "group_error"), books


def restore(code: bytes, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for: each component the middle of the numbers that become its integer."""
    return (books[np.arange(len(books)), np.frombuffer(code, np.uint8)].ravel() + 0.5) / scale


def digest(books: np.ndarray) -> str:
    """The SHA-256 of all integers of the codebooks in order, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _type(rows: DataFrame, column: str) -> str:
    return f"{column} {rows.schema[column].dataType.simpleString()}"


def _learn(rows: DataFrame, parts: int, width: int, entries: int, rounds: int) -> np.ndarray:
    """The codebooks, by part, entry and component. All that reaches the driver is of their size."""
    first = [row["vector"] for row in rows.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        partial = rows.select("vector").mapInArrow(lambda batches, books=books: _sums(batches, books), "at long, total long, n long")
        found = partial.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        moved = books.ravel().copy()
        moved[found["at"]] = found["total"] // found["n"]
        books = moved.reshape(books.shape)
    return books


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(np.int64)


def nearest(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``values``, the nearest entry of each part, and the squared distances to them."""
    parts, entries, width = books.shape
    codes, errors = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
    for part in range(parts):
        distances = np.zeros((len(values), entries), np.int64)
        for at in range(width):
            dictionary, numbers = np.unique(values[:, part * width + at], return_inverse=True)
            table = (dictionary[:, None] - books[part, :, at]) ** 2
            distances += table[numbers]
        codes[:, part] = distances.argmin(1)
        errors += distances.min(1)
    return codes, errors


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each component of each entry: the sum of the parts that are nearest to the entry, and their number."""
    parts, entries, width = books.shape
    totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
    for batch in batches:
        if len(batch):
            values = _matrix(batch)
            codes, _ = nearest(values, books)
            for part in range(parts):
                np.add.at(totals[part], codes[:, part], values[:, part * width : (part + 1) * width])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
    each = np.repeat(counts.ravel(), width)
    used = np.flatnonzero(each)
    yield pa.RecordBatch.from_pydict({"at": used, "total": totals.ravel()[used], "n": each[used]})


def _encoded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            codes, errors = nearest(_matrix(batch), books)
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["group"], code, pa.array(errors)], ["key", "group", "code", "error"])
