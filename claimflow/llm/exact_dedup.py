"""Exact duplicates: texts that are equal once their white space is deleted.

Rows are grouped by a 128-bit hash of the remaining text.  The least and the
greatest text of a group are compared byte by byte: if they are equal, all
are.  Otherwise different texts share the hash, and the group is split by the
texts themselves.

Counts, minima and maxima are combined before the shuffle, so a group with a
third of all rows costs no task more than a row from each other task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import stored


def normalised(text: Column) -> Column:
    """The text without blanks, tabs, line breaks, vertical tabs and form feeds; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def half_of_sha256(digest: Column) -> Column:
    return F.substring(digest, 1, 32)


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", group_hash: Callable[[Column], Column] = half_of_sha256) -> DataFrame:
    """A row for each row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the row with the most characters in its original text
    stays, then the one with the smallest key.  Null texts count as empty.
    ``key`` should be unique: rows that share the kept key are all kept.
    ``group_hash`` makes the 128-bit hash of a text from its SHA-256.
    """
    plain = normalised(F.col(text))
    rows = docs.select(
        F.col(key).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("length"), plain.alias("plain"), F.sha2(plain, 256).alias("sha")
    ).withColumn("hash", group_hash(F.col("sha")))
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "key"))["key"].alias("keep_id")
    size = F.count(F.lit(1)).alias("group_size")
    found = stored(
        rows.groupBy("hash").agg(best, size, (F.min("plain") != F.max("plain")).alias("mixed")), "exact-groups"
    )
    members = rows.select("key", "hash", "sha")
    mixed = found.where("mixed").select("hash")
    out = members.join(found.where("not mixed"), "hash").select("key", "keep_id", "group_size", "sha")
    if not mixed.isEmpty():
        apart = rows.join(mixed, "hash", "left_semi")
        by_text = apart.groupBy("plain").agg(best, size)
        out = out.unionByName(apart.join(by_text, "plain").select("key", "keep_id", "group_size", "sha"))
    return out.select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )
