"""Token ids of whole texts, by a tokenizer file of the tokenizers library.

Ids are kept as little-endian unsigned integers of the fewest bytes that hold
the vocabulary: 2 up to 65,536 ids, else 4.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimflow.llm.known_words import KNOWN_LENGTH, KNOWN_LIMIT, ByWord


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def crc32(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


#: The characters that stand for bytes in a byte-level vocabulary: those that aren't printable in Latin-1 are written as the characters from U+0100 on, in their order.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = "".join(chr(256 + _UNPRINTABLE.index(b)) if b in _UNPRINTABLE else chr(b) for b in range(256))

#: Common characters that are letters, or neither letters, digits nor white space, in every version of Unicode.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u0527\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
_SIGNS = r"!-/:-@\[-`{-~\u2010-\u2027\u3001-\u3003\uff0c"
_COMMON = re.compile(rf"[{_LETTERS}{_SIGNS}0-9 \t\n\r]*").fullmatch
#: The pattern by which byte-level BPE cuts text, for common characters.
_PIECES = re.compile(rf"'(?:[sdmt]|ll|ve|re)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|[ \t\n\r]+(?![^ \t\n\r])|[ \t\n\r]+").findall
#: Pieces that the library encodes as one text.
_TOGETHER = 100


class ByPiece:
    """Encodes words by the library's model, frequent pieces once.

    The library spends most of its time on cutting a text and on an object for
    each.  So common characters are cut here, others by the library's own
    ``ByteLevel``, and many pieces are encoded as one text that is cut already.
    """

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self.tokenizer, self.kind, self.cut = tokenizer, kind, tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        tokenizer.pre_tokenizer = None
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        if _COMMON(text):
            return _PIECES(text)
        return [text[start:end] for _, (start, end) in self.cut.pre_tokenize_str(text)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self.pieces(text) for text in texts]
        codes = self.known
        codes.update(self.encoded([piece for piece in set().union(*cut) if piece not in codes]))
        out = [codes[own[0]] if len(own) == 1 else b"".join([codes[piece] for piece in own]) for own in cut]
        if len(codes) > KNOWN_LIMIT:  # frequent pieces were met early
            self.known = {piece: code for piece, code in islice(codes.items(), KNOWN_LIMIT // 2) if len(piece) <= KNOWN_LENGTH}
        return out

    def encoded(self, pieces: list[str]) -> dict[str, bytes]:
        if not pieces:
            return {}
        # 0xFF is in no text in UTF-8, and a line break stands for no byte.
        whole = b"\xff".join([piece.encode() for piece in pieces])
        written = codecs.charmap_decode(whole, "strict", BYTE_CHARACTERS[:255] + "\n")[0].split("\n")
        together = [written[i : i + _TOGETHER] for i in range(0, len(written), _TOGETHER)]
        found = self.tokenizer.encode_batch_fast(together, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(one.ids, self.kind) for one in found])
        # A piece ends with the token that ends at its last byte.
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(piece) for piece in written])) + 1
        ends = (ends * self.kind.itemsize).tolist()
        data = ids.tobytes()
        return {piece: data[start:end] for piece, start, end in zip(pieces, [0, *ends], ends)}


class TextIds:
    """Encodes texts to ids of ``kind``, exactly those that the library gives without special tokens.

    A text's strings that look like special tokens are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        self.kind = id_type(tokenizer.get_vocab_size())
        cut = tokenizer.pre_tokenizer
        if isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and tokenizer.normalizer is None:
            self.encode = ByWord(ByPiece(tokenizer, self.kind))
            return
        code = {2: "H", 4: "I"}[self.kind.itemsize]
        self.encode = ByWord(lambda texts: [array(code, found.ids).tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of text that each id stands for."""
    byte_of = {chr(b): b for b in range(256)} | {character: b for b, character in enumerate(BYTE_CHARACTERS)}
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of[character] for character in token)
    return tokens


@lru_cache(maxsize=2)
def load(tokenizer_file: str) -> TextIds:
    return TextIds(tokenizer_file)


def with_end(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """The ids of a whole text and ``end_id`` after them; a null text counts as empty."""

    @F.pandas_udf(BinaryType())
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = load(tokenizer_file)
        end = np.array([end_id], known.kind).tobytes()
        for batch in texts:
            yield pd.Series([found + end for found in known.encode(batch.tolist())], dtype=object)

    return ids(F.coalesce(text, F.lit("")))
