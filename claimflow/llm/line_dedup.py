"""Deletes runs of lines that stand earlier in the corpus.

Every ``RUN`` consecutive lines of a document have a hash.  Of each ``WINDOW``
consecutive hashes the least is a fingerprint.  Two equal runs of
``RUN + WINDOW - 1`` lines or more have the same windows, and so share a
fingerprint at the same place.  A line of ``LONG`` words or more is a
fingerprint of its own, so every repeated passage of whole lines with twice as
many words is found, however few lines it has.  Short lines that many
documents share are left alone.

Each fingerprint is joined to its first position in the corpus, and the match
is extended both ways, by up to ``WINDOW - 1`` lines that the fingerprint
carries along: beyond these, a longer run has its next fingerprint.  Where other
lines stand next to the first position, the fingerprint is joined again together
with its own neighbours, to the first position that has the same ones.  First
positions are found by minima that are combined before the shuffle, so a
passage in a third of all documents isn't gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import stored

RUN, WINDOW = 2, 2
#: Words of a line that is deleted even if only this line repeats.
LONG = 25


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = RUN, window: int = WINDOW, long: int = LONG) -> DataFrame:
    """A row for each row of ``docs``: ``key``, ``text`` without the repeated runs, ``n_lines`` before and the ``deleted`` line numbers from 0.

    Documents are taken in the order of ``key``, which should be unique.  The
    first place of a run stays, also within a document.  Null texts stay
    null and empty ones empty; a text that repeats wholly becomes empty.
    """
    split = F.split(text, "\n", -1)
    lines = docs.select(
        F.col(key).alias("key"),
        F.transform(split, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(split, lambda line: F.regexp_count(line, F.lit(r"\S+")) >= long).alias("long"),
    )
    marks = stored(fingerprints(lines.where(F.size("lines") > 0), run, window), "line-marks")
    first = marks.groupBy("mark").agg(F.min(F.struct("key", "at", "before", "after")).alias("first"))
    back, ahead = (_equal(F.col(side), F.col(f"first.{side}")) for side in ("before", "after"))
    later = marks.join(first, "mark").where(F.struct("key", "at") > F.struct("first.key", "first.at"))
    later = stored(later.select(*marks.columns, back.alias("back"), ahead.alias("ahead")), "line-repeats")
    spans = later.select("key", (F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("length") - 1 + F.col("ahead")).alias("end"))
    found = spans.union(_repeated_elsewhere(later)).select("key", F.explode(F.sequence("start", "end")).alias("line"))
    deleted = found.groupBy("key").agg(F.sort_array(F.collect_set("line")).alias("deleted"))
    split = docs.select(F.col(key).alias("key"), F.split(text, "\n", -1).alias("lines")).join(deleted.hint("merge"), "key", "left")
    none = F.array().cast("array<int>")
    numbers = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1))
    left = F.transform(F.array_except(numbers, F.coalesce("deleted", none)), lambda at: F.col("lines")[at])
    return split.select(
        F.col("key").alias(key), F.array_join(left, "\n").alias(text), F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce("deleted", none).alias("deleted")
    )


def fingerprints(lines: DataFrame, run: int, window: int) -> DataFrame:
    """``mark``, ``key``, ``at`` (its first line), ``length`` in lines, and the lines next to it: ``before``, nearest first, and ``after``."""
    count = F.size("lines") - run + 1
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("lines", at + 1, run)))
    hashed = lines.withColumn("hashes", hashes)

    def least(at: Column) -> Column:
        """Whether the hash at this place is the least of a window that holds it."""
        windows = F.sequence(F.greatest(at - window + 1, F.lit(0)), F.greatest(F.least(at, count - window), F.lit(0)))
        return F.exists(windows, lambda start: F.col("hashes")[at] == F.array_min(F.slice("hashes", start + 1, window)))

    def sized(places: Column, length: int) -> Column:
        return F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(length).alias("length")))

    alone = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda at: F.col("long")[at])
    chosen = hashed.select("*", F.inline(F.concat(sized(F.filter(starts, least), run), sized(alone, 1))))
    first = F.greatest(F.col("at") - window + 1, F.lit(0))
    return chosen.select(
        F.xxhash64(F.slice("lines", F.col("at") + 1, F.col("length"))).alias("mark"),
        "key",
        "at",
        "length",
        F.reverse(F.slice("lines", first + 1, F.col("at") - first)).alias("before"),
        F.slice("lines", F.col("at") + F.col("length") + 1, F.lit(window - 1)).alias("after"),
    )


def _repeated_elsewhere(later: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``end`` of neighbouring lines that differ from those at the fingerprint's first position, but stand next to it at another earlier one."""

    def longer(side: str, equal: str, start: Callable[[Column], Column], end: Callable[[Column], Column]) -> Column:
        """The fingerprint with each number of neighbours that its first position doesn't have."""
        numbers = F.when(F.size(side) > F.col(equal), F.sequence(F.col(equal) + 1, F.size(side))).otherwise(F.array().cast("array<int>"))
        return F.transform(
            numbers, lambda n: F.struct(F.xxhash64(F.lit(side), "mark", F.slice(side, F.lit(1), n)).alias("passage"), start(n).alias("start"), end(n).alias("end"))
        )

    last = F.col("at") + F.col("length") - 1
    before = longer("before", "back", lambda n: F.col("at") - n, lambda n: F.col("at") - 1)
    after = longer("after", "ahead", lambda n: last + 1, lambda n: last + n)
    passages = later.select("key", "at", F.inline(F.concat(before, after)))
    first = passages.groupBy("passage").agg(F.min(F.struct("key", "at")).alias("first"))
    return passages.join(first, "passage").where(F.struct("key", "at") > F.col("first")).select("key", "start", "end")


def _equal(one: Column, other: Column) -> Column:
    """How many lines are equal before the first that isn't."""
    pairs = F.arrays_zip(one.alias("one"), other.alias("other"))
    unequal = F.array_position(F.transform(pairs, lambda pair: pair["one"].eqNullSafe(pair["other"])), False)
    return F.when(unequal > 0, unequal - 1).otherwise(F.size(pairs)).cast("int")
