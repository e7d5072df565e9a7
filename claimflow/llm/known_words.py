"""Bounded memories of the words met before."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

#: Words that a memory holds, the longest that it remembers, and characters of text that are encoded at once.
KNOWN_LIMIT, KNOWN_LENGTH, BATCH = 150_000, 64, 1 << 20
_RUN = re.compile(r" \s").search
_BEFORE_WORD = re.compile(r" (?=\S)").split


class Known(dict):
    """Remembers what ``find`` returned for a word.

    When full, it forgets the later half: frequent words were met early.
    """

    def __init__(self, find: Callable[[str], Any]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> Any:
        found = self.find(key)
        if len(self) >= KNOWN_LIMIT:
            for late in list(islice(reversed(self), KNOWN_LIMIT // 2)):
                del self[late]
        if len(key) <= KNOWN_LENGTH:
            self[key] = found
        return found


class ByWord:
    """Encodes texts by the pieces that the patterns of byte-level BPE cut them into.

    These patterns cut before each blank that precedes a word, whatever
    surrounds it.  So what lies between two such blanks is encoded together with
    the first of them, once for all texts that are encoded at once.
    ``encode_all`` encodes a list of texts.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]]):
        self.encode_all = encode_all
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= BATCH or i == len(texts):
                yield from self._encoded(texts[start:i])
                start, size = i, 0

    def _encoded(self, texts: list[str]) -> list[bytes]:
        words = [_BEFORE_WORD(text) if _RUN(text) else text.split(" ") for text in texts]
        heads = [own.pop(0) for own in words]
        new = [word for word in set().union(*words) if word not in self.known]
        codes = self.encode_all([f" {word}" for word in new] + heads)
        self.known.update(zip(new, codes))
        out = [head + b"".join(map(self.known.__getitem__, own)) for head, own in zip(codes[len(new) :], words, strict=True)]
        for long in (word for word in new if len(word) > KNOWN_LENGTH):
            del self.known[long]
        if len(self.known) > KNOWN_LIMIT:
            self.known = dict(islice(self.known.items(), KNOWN_LIMIT // 2))
        return out
