"""Vector codes against a plain version that computes every distance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, key int, group int"


def vectors(count: int, seed: int = 3) -> list[list[float]]:
    """Rounded, so that components and whole vectors repeat."""
    return (np.random.default_rng(seed).standard_normal((count, 8)).round(1) / 4).tolist()


def plain(rows: dict[int, list[float]], parts: int, entries: int, rounds: int):
    integers = {key: [math.floor(256 * np.float32(x)) for x in vector] for key, vector in sorted(rows.items())}
    width = 8 // parts
    books = [[v[p * width : (p + 1) * width] for v in list(integers.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in integers.values():
                part = v[p * width : (p + 1) * width]
                members[nearest(part, book)[0]].append(part)
            books[p] = [[sum(x) // len(own) for x in zip(*own)] if own else entry for own, entry in zip(members, book)]
    codes = {}
    for key, v in integers.items():
        found = [nearest(v[p * width : (p + 1) * width], book) for p, book in enumerate(books)]
        codes[key] = bytes(i for i, _ in found), sum(error for _, error in found)
    return codes, books


@pytest.mark.parametrize("count", [3, 200])
def test_codes_equal_those_of_all_distances(spark, count):
    good = vectors(count)
    odd = [None, [], [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf")] * 8, [0.5] * 4]
    rows = [(i, v, None if i % 5 == 0 else i % 3, "x", i, 1) for i, v in enumerate(good)]
    rows += [(1000 + i, v, 1, "x", i, 1) for i, v in enumerate(odd)]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=8)
    codes, expected = plain(dict(enumerate(good)), 4, 8, 2)
    got = {row.vec_id: row for row in found.collect()}
    assert {key: (bytes(row.code), row.error) for key, row in got.items()} == codes
    assert books.tolist() == expected
    for label in (None, 0, 1, 2):
        own = [i for i in codes if rows[i][2] == label]
        assert {got[i].group_error for i in own} <= {sum(codes[i][1] for i in own)}
    restored = vector_codes.restore(got[0].code, books)
    assert math.isclose(float(np.sum((np.floor(256 * np.float32(good[0])) + 0.5 - restored * 256) ** 2)), codes[0][1])


def test_repeated_keys_and_empty_tables(spark):
    rows = [(1, [0.5] * 8, 1, "", 1, 1), (1, [0.5] * 8, 1, "", 1, 1), (None, [0.25] * 8, None, "", 1, 1)]
    found, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4)
    assert sorted((row.vec_id or 0, row.error) for row in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    none, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=3)
