"""Aligning the tokens of two tokenizers, and counting which ids stand for the same text.

Both tokenizers cut a document's bytes into ranges.  Overlapping tokens belong
together: the smallest spans of text at whose ends both have a token's end are
the groups.  To find them, every token of a batch points to the token that
overlaps it and reaches farthest right; replacing each pointer by that of its
target doubles the way in each step, until all tokens of a group point to its
last one.

A pair of ids is linked where their tokens overlap.  How many documents link a
pair tells how well one id translates to the other.  Documents are counted in
blocks, so that only the distinct pairs of a block are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimflow.llm import token_ids
from claimflow.llm.storage import stored

#: Distinct pairs of its documents after which a block is closed, and bytes of text that are aligned at once.
BLOCK, BATCH = 1 << 20, 1 << 20
_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Aligner:
    """Cuts texts by a file of the tokenizers library (A) and a sentencepiece model (B), and finds groups and links."""

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = token_ids.load(a_file), SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode() for i, piece in enumerate(pieces)]
        self.bytes = token_ids.token_bytes(a_file), b_bytes
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in self.bytes]
        # Each id's digits with what follows it: a comma or, at the end of a group's ids, a bar (A) or a semicolon (B).
        self.digits = [f"{i}{mark}" for tokens, marks in zip(self.bytes, (",|", ",;"), strict=True) for mark in marks for i in range(len(tokens))]
        self.pair_type = np.dtype("<u4" if len(self.bytes[0]) * len(self.bytes[1]) <= 1 << 32 else "<u8")

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both tokenizers' ids for a space and each text; none if the text is empty or one of them doesn't keep its bytes."""
        whole = [f" {text}" for text in texts]
        for text, a, b in zip(whole, self.a.encode(whole), self.b.encode(texts, num_threads=1), strict=True):
            both = np.frombuffer(a, self.a.kind).tolist(), b
            kept = text != " " and all(b"".join(map(known.__getitem__, ids)) == text.encode() for known, ids in zip(self.bytes, both, strict=True))
            yield both if kept else ([], [])

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the groups' text, its distinct pairs, and how often it links each."""
        cut = list(self.tokens(texts))
        counts = np.array([[len(ids) for ids in both] for both in cut]).reshape(-1, 2)
        if not counts.any():
            return [(0, 0, 0, 0, "", b"", b"") for _ in texts]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in zip(*cut, strict=True))
        # Documents stand behind each other, so no token overlaps one of another document.
        a_last, b_last = np.cumsum(self.sizes[0][a]) - 1, np.cumsum(self.sizes[1][b]) - 1
        a_at, b_at = _token_at(a_last), _token_at(b_last)
        a_group, b_group = _groups(a_last, b_last, a_at, b_at)
        met = np.zeros(a_last[-1] + 1, bool)
        met[a_last] = met[b_last] = True
        met = np.flatnonzero(met)  # each of these bytes is the last that some two tokens share
        pairs = a[a_at[met]] * len(self.bytes[1]) + b[b_at[met]]
        a_ends, b_ends = counts.cumsum(0).T
        document = np.repeat(np.arange(len(texts)), counts[:, 0])[a_at[met]]
        n_links = np.bincount(document, minlength=len(texts))
        n_groups = np.diff(np.concatenate([[0], np.where(b_ends, b_group[b_ends - 1] + 1, 0)]))
        written = self._written(a, b, a_group, b_group)
        order = np.lexsort((pairs, document))
        pairs, document = pairs[order], document[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(pairs) != 0) | (np.diff(document) != 0)]))
        times = np.diff(np.concatenate([first, [len(pairs)]])).astype("<u4")
        distinct = pairs[first].astype(self.pair_type)
        ends = np.searchsorted(document[first], np.arange(len(texts)), "right")
        out, start, token = [], 0, 0
        for i, end in enumerate(ends.tolist()):
            until = int(a_ends[i] + b_ends[i])
            groups = "".join(map(self.digits.__getitem__, written[token:until].tolist()))[:-1]
            out.append((*counts[i].tolist(), int(n_groups[i]), int(n_links[i]), groups, distinct[start:end].tobytes(), times[start:end].tobytes()))
            start, token = end, until
        return out

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> np.ndarray:
        """The tokens in the order in which groups are written, as indexes to ``digits``."""
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        written = np.empty(len(a) + len(b), np.int64)
        a_ends, b_ends = (np.append(group[1:] != group[:-1], True) for group in (a_group, b_group))
        written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + len(self.bytes[0]) * a_ends
        written[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b + len(self.bytes[1]) * b_ends + 2 * len(self.bytes[0])
        return written


def _token_at(last: np.ndarray) -> np.ndarray:
    """Which token each byte lies in, by the tokens' last bytes."""
    begins = np.zeros(last[-1] + 1, np.int32)
    begins[last[:-1] + 1] = 1
    return np.cumsum(begins)


def _groups(a_last: np.ndarray, b_last: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token."""
    n = len(a_last)
    beyond = a_at[b_last]
    # Of two tokens that reach equally far, that of B is the farther one, so each group ends in a token that points to itself.
    target = np.concatenate([n + b_at[a_last], np.where(a_last[beyond] > b_last, beyond, n + np.arange(len(b_last)))])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            break
        target = farther
    ends = np.zeros(len(target), np.int64)
    ends[target] = 1
    number = (np.cumsum(ends) - 1)[target]
    return number[:n], number[n:]


@lru_cache(maxsize=1)
def load(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def groups(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``groups`` of each document: ids as ``a1,a2|b1;a3|b2,b3``, or empty (see ``translations``)."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _aligned(batches, load(a_file, b_file)):
            yield pa.RecordBatch.from_pydict({"key": rows["key"], "groups": rows["groups"]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(written, f"key {rows.schema['key'].dataType.simpleString()}, groups string").withColumnRenamed("key", key)


def translations(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two tokenizers' tokens match in each document of ``docs``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    overlapping pairs of tokens.  ``groups_sha256`` is the digest of what
    ``groups`` gives, or empty.  The count of a pair of ids is the number of
    documents that link it.  ``n_best`` counts the links whose pair has the
    highest count of all pairs with its id of A, and ``count_sum`` adds up the
    counts of all links.

    Special tokens in texts are ordinary text.  Null and empty texts, and those of
    which a tokenizer doesn't keep all bytes, have no tokens.  Rows that share a
    key or have none are documents of their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = f"key {rows.schema['key'].dataType.simpleString()}"
    known = stored(rows.mapInArrow(lambda batches: _measured(batches, load(a_file, b_file)), f"{kind}, {_MEASURES}, block long, pairs binary, times binary"), "token-links")
    aligner = load(a_file, b_file)
    width, pair_type = len(aligner.bytes[1]), aligner.pair_type
    by_block = known.select("block", "pairs").mapInArrow(lambda batches: _distinct(batches, pair_type), "block long, pair long, n long")
    counts = by_block.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.expr(f"pair div {width}"))
    # A row for each id of A at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    rated = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    asked = by_block.select("block", "pair").join(rated.hint("merge"), "pair")

    def summed(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        return _summed(documents, pairs, pair_type)

    found = known.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(summed, f"{kind}, {_MEASURES}, n_best long, count_sum long")
    return found.withColumnRenamed("key", key)


def _aligned(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[dict[str, list]]:
    """The columns of ``key`` and of what ``align`` returns, for about ``BATCH`` bytes of text at once."""
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    for batch in batches:
        texts = batch["text"].to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= BATCH or i == len(texts) - 1:
                found = aligner.align([text or "" for text in texts[start : i + 1]])
                yield {"key": batch["key"].slice(start, i + 1 - start)} | dict(zip(names, map(list, zip(*found, strict=True)), strict=True))
                start, size = i + 1, 0


def _measured(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Puts the documents of a partition in blocks, whose numbers begin with the partition's."""
    block, pairs = TaskContext.get().partitionId() << 32, 0
    for rows in _aligned(batches, aligner):
        written = rows.pop("groups")
        rows["groups_sha256"] = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in written]
        rows["block"] = [block] * len(written)
        pairs += sum(map(len, rows["times"])) // 4
        if pairs >= BLOCK:
            block, pairs = block + 1, 0
        yield pa.RecordBatch.from_pydict({name: rows[name] for name in ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "pairs", "times"]})


def _distinct(batches: Iterator[pa.RecordBatch], pair_type: np.dtype) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of the documents of each block in a batch, and how many of these documents link them."""
    for batch in batches:
        blocks, pairs = batch["block"].to_numpy(), batch["pairs"].to_pylist()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(blocks)], strict=True):
            distinct, n = np.unique(np.frombuffer(b"".join(pairs[start:end]), pair_type), return_counts=True)
            yield pa.RecordBatch.from_pydict({"block": np.full(len(n), blocks[start]), "pair": distinct.astype(np.int64), "n": n})


def _summed(documents: pa.Table, pairs: pa.Table, pair_type: np.dtype) -> pa.Table:
    """Looks up the pairs of a block's documents and adds up what is known of them."""
    known = pairs["pair"].to_numpy()
    order = np.argsort(known)
    own, times = ([x or b"" for x in documents[name].to_pylist()] for name in ("pairs", "times"))
    at = order[np.searchsorted(known, np.frombuffer(b"".join(own), pair_type).astype(np.int64), sorter=order)]
    times_each = np.frombuffer(b"".join(times), "<u4").astype(np.int64)
    ends = np.cumsum([0, *(len(x) // 4 for x in times)])
    sums = {}
    for name, values in (("n_best", pairs["best"].to_numpy()), ("count_sum", pairs["count"].to_numpy())):
        sums[name] = np.diff(np.concatenate([[0], np.cumsum(values[at] * times_each)])[ends])
    kept = documents.select(["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return kept.append_column("n_best", pa.array(sums["n_best"])).append_column("count_sum", pa.array(sums["count_sum"]))
