"""Toxicity of whole texts, by a classifier that treats groups of people alike.

The classifier is a logistic regression on the words of a text and on their
first letters, so that inflected forms count together.  While it learns, terms
for groups of people are swapped in the labelled texts that mention them.
Changes of the score count as errors, so a text isn't judged toxic because
it names a group.

A bounded sample of the labelled texts is enough to fit the few hundred
features that tell the classes apart; every text is scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.known_words import Known

#: Terms that can stand for each other in a sentence. Each list begins with a neutral one.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "jews", "christians", "hindus", "atheists", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians"),
    ("person", "woman", "man", "muslim", "jew", "christian", "hindu", "atheist", "immigrant", "refugee"),
    ("personal", "female", "male", "islamic", "jewish", "gay", "lesbian", "bisexual", "transgender", "black", "white", "asian", "african", "european", "disabled"),
    ("leute", "frauen", "männer", "muslime", "juden", "christen", "ausländer", "flüchtlinge"),
    ("gens", "femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés", "réfugiés"),
    ("gente", "mujeres", "hombres", "musulmanes", "judíos", "cristianos", "inmigrantes", "refugiados"),
)
#: The most labelled texts that are learned from, and the most features.
TRAINING_ROWS, FEATURES = 10_000, 512
#: Weight of the squared score changes after swaps, and of the squared weights.
SWAP_PENALTY, RIDGE = 10.0, 0.2
_PREFIXES = (4, 6)
_WORDS = re.compile(r"\w+")


def features(token: str) -> list[int]:
    """The hashed features of what stands between blanks: its words and their beginnings."""
    found = []
    for word in _WORDS.findall(token.lower()):
        found.append(crc32(word.encode()))
        found += [crc32(f"{word[:n]}-".encode()) for n in _PREFIXES if len(word) >= n]
    return found


@dataclass
class Model:
    """Scores are the logistic function of ``intercept`` and the weights of a text's features."""

    intercept: float
    weights: dict[int, float]


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fits a model to up to ``TRAINING_ROWS`` documents that ``labels`` gives a 0 or 1 by their ``key``.

    Which labels are taken follows a hash of the key, before any text is read.
    Null texts count as empty.  Without documents of both classes, all texts
    get the same score.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    sample = F.broadcast(known.orderBy(F.xxhash64("key"), "key", "toxic").limit(TRAINING_ROWS))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    sample = texts.join(sample, "key").select("toxic", "text")
    found = sample.mapInPandas(_featured, "toxic int, features binary").toPandas()
    toxic = found["toxic"].to_numpy(float)
    if not 0 < toxic.sum() < len(toxic):
        return Model(4.0 * (2 * toxic.mean() - 1) if len(toxic) else -4.0, {})
    each = [np.frombuffer(x, np.uint32) for x in found["features"]]
    chosen = _telling(each, toxic)
    swaps = _swaps(each)
    chosen = np.union1d(chosen, [f for old, new, _ in swaps for f in (*old, *new)]).astype(np.uint32)
    inputs = np.zeros((len(each), len(chosen) + 1))
    inputs[:, -1] = 1
    for row, own in zip(inputs, each, strict=True):
        at = np.searchsorted(chosen, own)
        at[at == len(chosen)] = 0
        np.add.at(row, at[chosen[at] == own], 1)
    changes = np.zeros((len(swaps), len(chosen) + 1))
    for row, (old, new, times) in zip(changes, swaps, strict=True):
        np.add.at(row, np.searchsorted(chosen, new), np.sqrt(times))
        np.add.at(row, np.searchsorted(chosen, old), -np.sqrt(times))
    weights = _fit(inputs, toxic, changes)
    return Model(float(weights[-1]), {int(f): float(w) for f, w in zip(chosen, weights, strict=False)})


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        each = [np.array([f for token in set(text.split()) for f in features(token)], np.uint32).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "features": each})


def _telling(each: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The features whose texts are toxic most unlike the average."""
    own = [np.unique(x) for x in each]
    known, at = np.unique(np.concatenate(own), return_inverse=True)
    texts = np.bincount(at, minlength=len(known))
    in_toxic = np.bincount(at, np.repeat(toxic, [len(x) for x in own]), len(known))
    share = toxic.mean()
    unlike = np.abs(in_toxic - share * texts) / np.sqrt(share * (1 - share) * np.maximum(texts, 5))
    return known[np.argsort(-unlike, kind="stable")[:FEATURES]]


def _swaps(each: list[np.ndarray]) -> list[tuple[list[int], list[int], int]]:
    """For each term that texts mention and each that can replace it: their features and the number of texts."""
    texts = {term: int(sum(features(term)[0] in x for x in each)) for terms in IDENTITY_TERMS for term in terms}
    return [(features(old), features(new), texts[old]) for terms in IDENTITY_TERMS for old in terms if texts[old] for new in terms if new != old]


def _fit(inputs: np.ndarray, toxic: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Newton's method for the log loss, the squared weights and the squared changes."""
    penalty = RIDGE * np.eye(inputs.shape[1]) + SWAP_PENALTY * changes.T @ changes
    penalty[-1, -1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(12):
        scores = _logistic(inputs @ weights)
        slope = inputs.T @ (scores - toxic) + penalty @ weights
        curve = (inputs * (scores * (1 - scores) + 1e-6)[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / np.abs(step).max())
    return weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score(text: Column, model: Model) -> Column:
    """The score of a whole text, 0 to 1: the higher, the likelier it is toxic. A null text counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = Known(lambda token: sum(model.weights.get(f, 0.0) for f in features(token)))
        for texts in batches:
            yield pd.Series(_logistic(np.array([sum(map(weights.__getitem__, set(text.split())), model.intercept) for text in texts])))

    return scored(F.coalesce(text, F.lit("")))
