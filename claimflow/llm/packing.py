"""Packing documents into training sequences, similar documents next to each other.

Each document's bag of token ids is hashed to a vector and projected to a few
dimensions.  The documents are range-sorted by their place on a Hilbert curve
through these dimensions, and joined along it, so that neighbours in a
sequence resemble each other.

Each range of the curve is packed by one task.  Documents are cut where a
sequence is full; the end of a range is cut into sequences whose lengths are
powers of two.  So nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType

from claimflow.llm import token_ids
from claimflow.llm.storage import stored

SEQUENCE = 1024
#: Hashed vectors have this many components; the curve runs through so many dimensions of so many bits.
HASHED, DIMENSIONS, BITS = 512, 3, 12


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 0, length: int = SEQUENCE) -> DataFrame:
    """A row for each piece of a document: ``key``, ``start`` (its document's ids before it), ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``length``, the most ids in a sequence, is a power of two.  ``ids`` are
    little-endian unsigned 32-bit integers.  Every whole text is encoded and
    has ``end_id`` after it; a null text counts as empty.  Each id lies in
    one piece.  Rows that share a key or have none are packed each on its own.
    """
    kind = token_ids.load(tokenizer_file).kind
    encoded = docs.select(F.col(key).alias("key"), token_ids.with_end(F.col(text), tokenizer_file, end_id).alias("ids"))
    placed = stored(encoded.withColumn("at", _projected(F.col("ids"), kind)), "packing")
    ends = [F.percentile_approx(F.col("at")[i], [0.01, 0.99]) for i in range(DIMENSIONS)]
    bounds = [x or [0.0, 0.0] for x in placed.agg(*ends).first()]
    along = placed.select("key", "ids", _on_curve(F.col("at"), np.array(bounds)).alias("place"))
    sorted_docs = along.repartitionByRange("place", "key").sortWithinPartitions("place", "key").withColumn("part", F.spark_partition_id())
    schema = f"key {docs.schema[key].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return sorted_docs.select("key", "ids", "part").mapInPandas(lambda batches: _packed(batches, kind, length), schema).withColumnRenamed("key", key)


def _projected(ids: Column, kind: np.dtype) -> Column:
    """Where the hashed vector of a document's ids lies in the few dimensions."""

    @F.pandas_udf(ArrayType(FloatType()))
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        directions = np.random.default_rng(0).standard_normal((HASHED, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            places = []
            for document in batch:
                components = np.frombuffer(document, kind).astype(np.uint32) * np.uint32(2654435761) >> np.uint32(23)
                vector = np.bincount(components, minlength=HASHED).astype(np.float32)
                places.append(vector @ directions / np.linalg.norm(vector))
            yield pd.Series(places, dtype=object)

    return projected(ids)


def _on_curve(at: Column, bounds: np.ndarray) -> Column:
    @F.pandas_udf(LongType())
    def place(batch: pd.Series) -> pd.Series:
        low, high = bounds.T
        scaled = (np.stack(batch) - low) / np.maximum(high - low, 1e-9)
        return pd.Series(hilbert(np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)))

    return place(at)


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The places on the Hilbert curve of points with coordinates of ``bits`` bits, one row for each point."""
    x = points.T.copy()
    n = len(x)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):  # undo the turns of the larger cubes
        for i in range(n):
            turned = x[i] & bit != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | x[i] >> b & 1
    return place


def _packed(batches: Iterator[pd.DataFrame], kind: np.dtype, length: int) -> Iterator[pd.DataFrame]:
    """Cuts a range's ids into sequences. Only pieces of the sequence that isn't full yet are held back."""
    columns = ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    held: list[tuple] = []
    used = part = sequence = 0
    for batch in batches:
        full: list[tuple] = []
        for key, data, part in zip(batch["key"], batch["ids"], batch["part"], strict=True):
            ids = np.frombuffer(data, kind).astype("<u4")
            at = 0
            while at < len(ids):
                taken = min(length - used, len(ids) - at)
                held.append((key, at, ids[at : at + taken].tobytes(), len(ids), _number(part, sequence), used))
                at, used = at + taken, used + taken
                if used == length:
                    full += held
                    held, used, sequence = [], 0, sequence + 1
        yield pd.DataFrame(full, columns=columns)
    yield pd.DataFrame(_tail(held, part, sequence), columns=columns)


def _number(part: int, sequence: int) -> int:
    """Sequences are numbered by range: each has room for 2^40."""
    return part << 40 | sequence


def _tail(held: list[tuple], part: int, sequence: int) -> list[tuple]:
    """The pieces of a sequence that isn't full, cut so that they fill sequences whose lengths are powers of two."""
    out, left = [], sum(len(piece[2]) // 4 for piece in held)
    size = used = 0
    for key, start, ids, tokens, _, _ in held:
        while ids:
            if used == size:
                sequence, used, size = sequence + bool(size), 0, 1 << left.bit_length() - 1
                left -= size
            taken = min(size - used, len(ids) // 4)
            out.append((key, start, ids[: 4 * taken], tokens, _number(part, sequence), used))
            start, ids, used = start + taken, ids[4 * taken :], used + taken
    return out
