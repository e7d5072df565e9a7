"""Language identification by compression.

For each language a zstandard compressor gets a raw dictionary of excerpts in
that language.  A text is most likely in the language whose dictionary makes
it smallest.  The score is the share of bytes saved against the second best;
where it is narrow, the language is left open.

Whole texts are compressed, in blocks, so that the dictionary counts
throughout a long text and not only at its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Excerpts in a dictionary, and the characters of each.
EXCERPTS, EXCERPT = 64, 1024
#: A score below this is too narrow for a decision.
MIN_SCORE = 0.002
_LEVEL, _BLOCK = 6, 4096
_LOWER = bytes(range(256)).lower()
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and b not in b" \n")
#: Compresses to a few bytes.  Without it, blocks that hardly shrink are stored as they are, and short texts tie.
_PADDING = b" " * 512


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id") -> dict[str, bytes]:
    """The dictionary of each language, of up to ``EXCERPTS`` documents that are labelled with it.

    The choice follows a hash of ``order``, and so does the place of the excerpt in a
    text: beginnings are often headers that many texts share.  Rows without text
    or language don't count.
    """
    place = F.pmod(F.xxhash64(F.lit("place"), F.col(order)), F.greatest(F.length(text) - EXCERPT, F.lit(0)) + 1).cast("int")
    excerpts = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.substring(text, place + 1, F.lit(EXCERPT)).alias("excerpt"), F.xxhash64(F.col(order)).alias("at")
    )
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("at", "excerpt"))
    found = excerpts.withColumn("nth", nth).where(F.col("nth") <= EXCERPTS).orderBy("lang", "nth").toPandas()
    return {lang: b"\n".join(map(_plain, rows["excerpt"])) for lang, rows in found.groupby("lang")}


def _plain(text: str) -> bytes:
    return text.encode().translate(_LOWER, _NO_LETTERS)


def predict(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1).

    ``lang`` is ``UNKNOWN`` for texts that are null or have no letter.  With one
    language alone, it is certain.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, data in dictionaries.items():
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=_LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(level=_LEVEL, dict_data=known).compress
        for texts in batches:
            yield pd.DataFrame([_smallest(text, compressors) for text in texts], columns=["lang", "score"])

    has_letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return predicted(F.when(has_letters, text))


def _smallest(text: str | None, compressors: dict) -> tuple[str, float]:
    if text is None or not compressors:
        return UNKNOWN, 0.0
    plain = _plain(text)
    blocks = [plain[at : at + _BLOCK] + _PADDING for at in range(0, len(plain), _BLOCK)]
    sizes = sorted((sum(len(compress(block)) for block in blocks), lang) for lang, compress in compressors.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / max(sizes[1][0], 1)


def decided(prediction: Column, min_score: float = MIN_SCORE) -> Column:
    """Whether a prediction names a language clearly enough."""
    return (prediction["lang"] != UNKNOWN) & (prediction["score"] >= min_score)
