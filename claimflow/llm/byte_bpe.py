"""Byte-level BPE by a rank file: texts to token ids and back.

A text is cut by the split pattern, and each piece is merged on its own.  For a
piece that is no token itself, a segment tree over its byte positions holds
the rank of the pair that starts at each position; the root is the leftmost
pair of the lowest rank.  A merge changes three positions, each updated on
its way to the root, so a piece of n bytes takes O(n log n) steps however
long it is.

Pieces of a batch are merged side by side: each has a row in the arrays that
hold the trees, and every step makes one merge in each row.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from claimflow.llm.known_words import ByWord

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of pieces that are merged at once.
_CELLS = 1 << 17


class ByteBpe:
    """``encode`` gives texts' ids as little-endian unsigned 32-bit integers; ``decode`` gives back their bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs = PairRanks(ranks)
        self.split = _splitter()
        self.encode = ByWord(self._encode)

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [[piece.encode() for piece in self.split(text)] for text in texts]
        known = self.merge({piece for pieces in cut for piece in pieces})
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece. Pieces whose trees have the same size are merged side by side, ``_CELLS`` bytes at once."""
        found, by_size = {}, defaultdict(list)
        for piece in pieces:
            whole = self.ranks.get(piece)
            if whole is None:
                by_size[(len(piece) - 1).bit_length()].append(piece)
            else:
                found[piece] = whole.to_bytes(4, "little")
        for bits, own in by_size.items():
            rows = max(_CELLS >> bits, 1)
            for at in range(0, len(own), rows):
                found.update(zip(own[at : at + rows], self._merged(own[at : at + rows], 1 << bits), strict=True))
        return found

    def _merged(self, pieces: list[bytes], size: int) -> list[bytes]:
        count, lengths = len(pieces), np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8).reshape(count, size)
        # Positions from -1 to ``size`` + 1 are kept one further on, so that both ends have neighbours, which pair with nothing.
        ids = np.full((count, size + 3), -1)
        ids[:, 1:-2] = np.where(np.arange(size) < lengths[:, None], self.single[data], -1)
        after, before = np.tile(np.arange(1, size + 4), (count, 1)), np.tile(np.arange(-1, size + 2), (count, 1))
        none = len(self.tokens) * size
        # A leaf holds rank * size + position, so that of equal ranks the leftmost is the least.
        tree = np.empty((count, 2 * size), np.int64)
        tree[:, size:] = self._leaves(ids[:, 1:-2], ids[:, 2:-1], np.arange(size), size)
        for level in (size >> i for i in range(1, size.bit_length())):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], size)
            at += 1
            gone = after[rows, at]
            end, start = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at], before[rows, end] = end, at
            # The part that is gone, the pair that starts with the merged one, and the pair that ends with it.
            for place, left, right in ((gone, -1, -1), (at, rank, ids[rows, end]), (start, ids[rows, start], rank)):
                inside = np.flatnonzero(place > 0) if place is start else slice(None)
                here, node = rows[inside], place[inside] - 1 + size
                pair = [x[inside] if isinstance(x, np.ndarray) else np.full(len(here), x) for x in (left, right)]
                tree[here, node] = self._leaves(*pair, place[inside] - 1, size)
                while size > 1 and len(node) and node[0] > 1:
                    node = node >> 1
                    tree[here, node] = np.minimum(tree[here, 2 * node], tree[here, 2 * node + 1])
            rows = rows[tree[rows, 1] < none]
        left = ids >= 0
        out, ends = ids[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(1))
        return [out[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        rank = self.pairs(left, right)
        return np.where(rank < 0, len(self.tokens) * size, rank * size + at)


class PairRanks:
    """The rank of what two tokens make together, or -1, from a table with open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        halves = ((ranks.get(token[:at]), ranks.get(token[at:]), rank) for token, rank in ranks.items() for at in range(1, len(token)))
        left, right, rank = np.array([x for x in halves if None not in x[:2]] or [(0, 0, -1)]).T
        self.bits = int(2 * len(rank)).bit_length()
        self.keys, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, -1, np.int32)
        keys = left << 32 | right
        slots, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slots[rest]] < 0]
            self.keys[slots[free]], self.ranks[slots[free]] = keys[free], rank[free]
            rest = rest[self.keys[slots[rest]] != keys[rest]]
            slots[rest] = slots[rest] + 1 & len(self.keys) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        slots = self._slot(keys)
        out = self.ranks[slots].astype(np.int64)
        wrong = np.nonzero(self.keys[slots] != keys)
        while len(wrong[0]):
            slots[wrong] = slots[wrong] + 1 & len(self.keys) - 1
            found = self.keys[slots[wrong]]
            out[wrong] = np.where(found == keys[wrong], self.ranks[slots[wrong]], -1)
            more = (found != keys[wrong]) & (found >= 0)
            wrong = tuple(x[more] for x in wrong)
        out[keys < 0] = -1
        return out


@lru_cache(maxsize=1)
def _splitter() -> Callable[[str], list[str]]:
    r"""Splits as the tiktoken library does, whose version of Unicode has other letters and digits than ``regex``.

    Only texts with characters on which they differ take the longer pattern.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    exact, differing = PATTERN, set()
    for name in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        theirs = set(bytes(library.encode_ordinary(every)).decode())
        ours = set(regex.findall(name, every))
        differing |= theirs ^ ours
        exact = exact.replace(name, f"[{name}{_ranges(theirs - ours)}--[{_ranges(ours - theirs)}\\n]]")
    plain, exact = regex.compile(PATTERN).findall, regex.compile(exact, regex.V1).findall
    return lambda text: plain(text) if differing.isdisjoint(text) else exact(text)


def _ranges(characters: set[str]) -> str:
    """The characters as ranges of a character class."""
    out: list[list[int]] = []
    for code in sorted(map(ord, characters)):
        if out and out[-1][1] == code - 1:
            out[-1][1] = code
        else:
            out.append([code, code])
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in out)


@lru_cache(maxsize=2)
def load(rank_file: str) -> ByteBpe:
    """The encoder of a rank file: lines of a base64 token and its rank."""
    with open(rank_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(text: Column, rank_file: str) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers in a binary value; none for null and empty texts."""

    @F.pandas_udf(BinaryType())
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load(rank_file)
        for batch in texts:
            yield pd.Series(list(encoder.encode(batch.tolist())), dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that ``encode`` was given; null for null."""

    @F.pandas_udf(BinaryType())
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load(rank_file)
        for batch in batches:
            yield pd.Series([None if x is None else encoder.decode(x) for x in batch], dtype=object)

    return decoded(ids)


def round_trip(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and the ``decoded`` bytes, which replace columns of these names.

    Every text is encoded whole.  A null text counts as empty.
    """
    encoded = docs.withColumn("token_ids", encode(F.col(text), rank_file))
    return encoded.withColumn("decoded", decode(F.col("token_ids"), rank_file))
