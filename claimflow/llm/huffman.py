"""Canonical Huffman codes of bounded length for token ids, on numpy arrays.

Documents are coded one after another, each from a full byte on, with a
checkpoint before every ``RUN`` ids: the bit at which they begin.  Decoding
looks up one id after another in a table, in all runs side by side.
"""

from __future__ import annotations

import numpy as np

#: The longest code in bits, more where the vocabulary needs it, and the ids between two checkpoints.
MAX_BITS, RUN = 18, 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The optimal code lengths up to ``max_bits`` for ids of these counts, by package-merge; 0 for a count of 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, (len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[used].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, equal ones by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = 1 << (self.bits - self.lengths[ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (self.bits - self.lengths[ids])
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[: spans.sum()] = np.repeat(ids, spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, bytes]]:
        """For each document, of which the first has the first ``sizes[0]`` of ``ids``: its coded ids and its checkpoints.

        Checkpoints are little-endian unsigned 64-bit integers, counted from the document's first bit.
        """
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        firsts = np.cumsum(sizes) - sizes
        bits = ends[firsts + sizes] - ends[firsts]
        starts = np.concatenate([[0], np.cumsum((bits + 7) // 8)])
        at = ends[:-1] + np.repeat(8 * starts[:-1] - ends[firsts], sizes)
        value = self.codes[ids] << (64 - lengths - at % 32).astype(np.uint64)
        # Codes don't overlap, so the sum of their bits is their union; doubles hold 32 bits exactly.
        words = np.bincount(at // 32, (value >> np.uint64(32)).astype(float), starts[-1] // 4 + 2)
        words[1:] += np.bincount(at // 32, (value & np.uint64(0xFFFFFFFF)).astype(float), len(words) - 1)[: len(words) - 1]
        coded = words.astype(">u4").tobytes()
        runs = [at[a : a + n : RUN] - 8 * start for a, n, start in zip(firsts, sizes, starts, strict=False)]
        return [(coded[a:b], run.astype("<u8").tobytes()) for a, b, run in zip(starts, starts[1:], runs, strict=False)]

    def decode(self, coded: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of runs that begin at these bits of ``coded`` and have ``counts`` ids, at most ``RUN`` each."""
        padded = np.concatenate([coded, np.zeros(8, np.uint8)]).astype(np.uint32)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        out = np.empty((int(counts.max(initial=0)), len(counts)), np.uint32)
        at, last, mask = checkpoints.astype(np.int64), 8 * len(coded), np.uint32((1 << self.bits) - 1)
        for step in out:
            window = windows[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32)
            step[:] = self.table[window & mask]
            at = np.minimum(at + self.lengths[step], last)
        return out.T[np.arange(len(out)) < counts[:, None]]
