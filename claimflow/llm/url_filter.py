"""Judges URLs by rules, and by a classifier where no rule fits.

The URLs that rules decide are the labelled ones: gradient-boosted trees learn
from them what blocked URLs look like, and judge the rest.  The features are
lexical: length, depth, share of digits, entropy, number of parameters, and
how often URLs with the same ending of the host or the path are blocked, among
all labelled ones.  Only the trees learn from a sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import stored

#: The most labelled URLs that the trees learn from, each counted once.
TRAINING_ROWS = 10_000
_TREES, _DEPTH = 10, 4
#: Endings seen less often than this hardly differ from the average.
_PRIOR = 20


@dataclass(frozen=True)
class Rule:
    """Fits a host, all its subdomains, and the paths that begin like its own: ``example.org/en/``."""

    rule: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.rule.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What lies between ``://`` and the path, query or fragment, A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """A row for each row of ``pages``: ``key``, ``host``, ``path``, ``rule``, ``verdict``.

    The longest rule that fits gives the verdict, ``allow`` or ``block``; of
    equally long ones, the first.  ``rule`` is null where the trees decide.
    If the rules that fit all say the same, so do the trees; if no rule fits
    any URL, the rest is allowed.
    """
    parts = pages.select(F.col(key).alias("key"), F.coalesce(url, F.lit("")).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.rule).alias("rule"), F.lit(rule.verdict).alias("verdict"))) for rule in sorted(rules, key=lambda rule: -len(rule.rule))]
    judged = parts.withColumn("by", F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>")))
    rest = _learned(judged)
    return rest.select(F.col("key").alias(key), "host", "path", "by.rule", F.coalesce("by.verdict", "guess").alias("verdict"))


def _learned(judged: DataFrame) -> DataFrame:
    """``judged`` with the ``guess`` of trees that learn from the URLs that have a rule."""
    labelled = judged.where(F.col("by").isNotNull()).withColumn("blocked", (F.col("by.verdict") == "block").cast("double"))
    endings = {"host": F.substring_index("host", ".", -2), "path": F.regexp_extract("path", r"\.([^./]*)$", 1)}
    counts = {
        name: stored(labelled.groupBy(ending.alias(f"{name}_ending")).agg(F.sum("blocked").alias("blocks"), F.count(F.lit(1)).alias("urls")), "url-endings")
        for name, ending in endings.items()
    }
    blocks, urls = counts["host"].agg(F.sum("blocks"), F.sum("urls")).first()
    if not blocks or blocks == urls:
        return judged.withColumn("guess", F.lit("block" if blocks else "allow"))
    share = blocks / urls
    shares = {name: known.select(f"{name}_ending", ((F.col("blocks") + _PRIOR * share) / (F.col("urls") + _PRIOR)).alias(f"{name}_blocked")) for name, known in counts.items()}
    sample = stored(_sample(labelled), "labelled-urls")

    def featured(urls: DataFrame) -> DataFrame:
        for name, ending in endings.items():
            urls = urls.withColumn(f"{name}_ending", ending).join(shares[name], f"{name}_ending", "left")
        numbers = [*lexical(F.col("url"), F.col("path")), *(F.coalesce(f"{name}_blocked", F.lit(share)) for name in endings)]
        named = urls.select("*", *(x.cast("double").alias(f"feature_{i}") for i, x in enumerate(numbers)))
        return VectorAssembler(inputCols=[f"feature_{i}" for i in range(len(numbers))], outputCol="features").transform(named)

    trees = GBTClassifier(labelCol="blocked", maxIter=_TREES, maxDepth=_DEPTH, seed=1)
    guessed = trees.fit(featured(sample)).transform(featured(judged))
    return guessed.withColumn("guess", F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def _sample(labelled: DataFrame) -> DataFrame:
    """``TRAINING_ROWS`` different URLs, those with the least hashes; only hashes are shuffled to find them."""
    place = F.xxhash64("url")
    last = labelled.select(place.alias("place")).distinct().orderBy("place").limit(TRAINING_ROWS).agg(F.max("place")).first()[0]
    return labelled.where(place <= last).dropDuplicates(["url"])


def lexical(url: Column, path: Column) -> list[Column]:
    """Length, depth, share of digits, entropy of the characters in bits, and number of parameters."""
    length = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return [F.length(url), F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))), F.length(F.regexp_replace(url, "[^0-9]", "")) / length, entropy, F.when(query == "", 0).otherwise(F.size(F.split(query, "&")))]
