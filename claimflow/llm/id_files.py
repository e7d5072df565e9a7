"""Token ids of a corpus in compact files, in ascending order of the documents.

The format, a folder with two Parquet tables, so that any store that Spark
reaches can hold it:

* ``code``: ``id``, ``bits``.  The length of each id's Huffman code.  The codes
  are canonical, so the lengths determine them.
* ``blocks``: ``part`` and ``first`` put the blocks in order (``first``: the ids
  before the block in its part).  A block holds whole documents: ``keys``,
  ``sizes`` (ids of each), ``starts`` (first byte of each), ``checkpoints`` (the
  bit of every 256th id of each document, counted from its start) and ``coded``.

Each block can be decoded without the others, and from each checkpoint on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm import token_ids
from claimflow.llm.huffman import RUN, Code, code_lengths
from claimflow.llm.storage import stored

#: Ids after which a block is closed.
BLOCK_IDS = 1 << 18
_BLOCKS = "part int, first long, keys array<long>, sizes array<long>, starts array<long>, checkpoints binary, coded binary"


def write(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode every whole text of ``docs``, put ``end_id`` after it, and write all to ``folder``, which must be new.

    ``key`` is an integer column.  Rows without a key come first; rows of one
    key lie together, the order among them left open.  A null text counts as
    empty and has the end id alone.
    """
    ids = stored(docs.select(F.col(key).cast("long").alias("key"), token_ids.with_end(F.col(text), tokenizer_file, end_id).alias("ids")), "token-ids")
    kind = token_ids.load(tokenizer_file).kind
    found = ids.select("ids").mapInPandas(lambda batches: _counts(batches, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max() + 1) if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    lengths = code_lengths(counts)
    spark = docs.sparkSession
    rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(rows, "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast(lengths)
    coded = ids.mapInPandas(lambda batches: _coded(batches, kind, shared.value), "key long, size long, checkpoints binary, coded binary")
    blocks = coded.repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
    blocks.mapInPandas(_blocks, _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def _counts(batches: Iterator[pd.DataFrame], kind: np.dtype) -> Iterator[pd.DataFrame]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=len(counts))
        more[: len(counts)] += counts
        counts = more
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"id": found, "n": counts[found]})


def _coded(batches: Iterator[pd.DataFrame], kind: np.dtype, lengths: np.ndarray) -> Iterator[pd.DataFrame]:
    code = Code(lengths)
    for whole in batches:
        for _, batch in whole.groupby(whole["ids"].str.len().cumsum() // (BLOCK_IDS * kind.itemsize)):
            sizes = batch["ids"].str.len().to_numpy(np.int64) // kind.itemsize
            coded, checkpoints = zip(*code.encode(np.frombuffer(b"".join(batch["ids"]), kind), sizes), strict=True)
            yield pd.DataFrame({"key": batch["key"].astype("Int64"), "size": sizes, "checkpoints": checkpoints, "coded": coded})


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins a partition's documents to blocks of about ``BLOCK_IDS`` ids."""
    held: list[tuple] = []
    part = first = size = 0

    def closed() -> pd.DataFrame:
        keys, sizes, marks, coded = zip(*held, strict=True)
        starts = np.cumsum([0, *map(len, coded[:-1])])
        return pd.DataFrame({"part": [part], "first": [first], "keys": [list(keys)], "sizes": [list(sizes)], "starts": [starts.tolist()], "checkpoints": [b"".join(marks)], "coded": [b"".join(coded)]})

    for batch in batches:
        for key, n, marks, coded, part in zip(batch["key"], batch["size"], batch["checkpoints"], batch["coded"], batch["part"], strict=True):
            held.append((None if pd.isna(key) else int(key), n, marks, coded))
            size += n
            if size >= BLOCK_IDS:
                yield closed()
                first, size, held = first + size, 0, []
    if held:
        yield closed()


def read(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """A row for each document of ``folder``: ``key``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max() + 1) if len(code) else 1, np.uint8)
    lengths[code["id"]] = code["bits"]
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each part: as many as files.
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(before, "part").withColumn("first", F.col("first") + F.col("before"))
    columns = ["first", "keys", "sizes", "starts", "checkpoints", "coded"]
    return placed.select(columns).mapInPandas(lambda batches: _decoded(batches, shared.value), "key long, start long, ids binary").withColumnRenamed("key", key)


def _decoded(batches: Iterator[pd.DataFrame], lengths: np.ndarray) -> Iterator[pd.DataFrame]:
    code = Code(lengths)
    for batch in batches:
        for row in batch.itertuples():
            sizes = np.asarray(row.sizes)
            runs = -(-sizes // RUN)
            nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            checkpoints = np.frombuffer(row.checkpoints, "<u8").astype(np.int64) + 8 * np.repeat(row.starts, runs)
            ids = code.decode(np.frombuffer(row.coded, np.uint8), checkpoints, np.minimum(np.repeat(sizes, runs) - nth * RUN, RUN))
            ends = np.cumsum(sizes)
            each = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
            yield pd.DataFrame({"key": pd.array(row.keys, "Int64"), "start": row.first + ends - sizes, "ids": each})
