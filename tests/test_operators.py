"""General operators on small hand-made tables, including awkward rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimflow.operators import reshape
from claimflow.operators.columns import standardize_columns, union_by_name
from claimflow.operators.graph import bipartite_components, connected_components
from claimflow.operators.profiling import dataset_profile, duplicate_report, top_duplicates
from claimflow.operators.ranking import rank_in_large_groups
from claimflow.operators.reshape import collapse_by_key, dedupe_by_key, expand_by_count, rollup_measures, write_expanded


def test_standardize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Zip Code` int, ` Pad` int, `A.B` int")
    assert standardize_columns(df).columns == ["zip_code", "_pad", "a.b"]


def test_standardize_columns_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError, match="a_b"):
        standardize_columns(df)


def test_collapse_takes_binary_max_per_column(spark):
    df = spark.createDataFrame(
        [("k", "9", None, "x"), ("k", "10", "SUITE 2", None), ("k", None, None, "y")], "key string, a string, b string, c string"
    )
    row = collapse_by_key(df, ["key"]).first()
    assert (row.a, row.b, row.c) == ("9", "SUITE 2", "y")


def test_collapse_is_idempotent(spark):
    df = spark.createDataFrame([("k", None, "1"), ("k", "2", None), (None, "3", "4")], "key string, a string, b string")
    once = collapse_by_key(df, ["key"])
    assert sorted(map(tuple, collapse_by_key(once, ["key"]).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_rollup_sums_lenient_numbers(spark):
    df = spark.createDataFrame([("k", "1.5"), ("k", "2"), ("k", "1,234"), ("j", "n/a")], "key string, n string")
    got = {r.key: r.n for r in rollup_measures(df, ["key"], ["n"]).collect()}
    assert got == {"k": 3.5, "j": None}


@pytest.mark.parametrize(
    "count,rows", [("50", 50), ("2.5", 3), ("0.5", 1), ("0", 0), ("-1", 0), (None, 0), ("NaN", 0), (" 7 ", 7), ("1,234", 0)]
)
def test_expand_counts(spark, count, rows):
    df = spark.createDataFrame([("a", count)], "id string, n string")
    out = expand_by_count(df, "n")
    assert out.count() == rows
    assert sorted(r.serial_no for r in out.collect()) == list(range(rows))


def test_expand_large_count_in_chunks(spark):
    df = spark.createDataFrame([("big", 25_001.0), ("small", 3.0)], "id string, n double")
    out = expand_by_count(df, F.col("n"), chunk=1_000)
    per = {r.id: (r.c, r.lo, r.hi, r.d) for r in out.groupBy("id").agg(
        F.count("*").alias("c"), F.min("serial_no").alias("lo"), F.max("serial_no").alias("hi"),
        F.count_distinct("serial_no").alias("d")).collect()}
    assert per == {"big": (25_001, 0, 25_000, 25_001), "small": (3, 0, 2, 3)}
    assert out.rdd.getNumPartitions() > 1


def test_expand_keep_empty(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 2.0)], "id string, n double")
    rows = sorted((r.id, r.serial_no) for r in expand_by_count(df, F.col("n"), keep_empty=True).collect())
    assert rows == [("a", None), ("b", 0), ("b", 1)]


def test_duplicate_report_null_keys_repeat(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x")], "k string, v string")
    r = duplicate_report(df, ["k"]).first()
    assert (r.total_rows, r.distinct_keys, r.non_unique_rows, r.percent_non_unique, r.is_unique) == (2, 1, 2, 100.0, False)


def test_duplicate_report_empty_table(spark):
    df = spark.createDataFrame([], "k string, v string")
    r = duplicate_report(df, ["k"]).first()
    assert (r.total_rows, r.distinct_keys, r.non_unique_rows, r.percent_non_unique, r.is_unique) == (0, 0, 0, None, True)


def test_top_duplicates_order_and_ties(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [(None,)] * 3 + [("c",)] * 2 + [("d",)]
    df = spark.createDataFrame(rows, "k string")
    got = [(r["rank"], r.k, r.row_count) for r in top_duplicates(df, ["k"], k=3).collect()]
    assert got == [(1, None, 3), (2, "a", 3), (3, "b", 3)]


def test_dataset_profile_doubles(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    got = {r.summary: r.x for r in dataset_profile(df).collect()}
    assert got == {"count": "2", "min": "1.0", "max": "NaN", "count_distinct": "2", "missing_cnt": "2"}


def test_dedupe_prefers_largest(spark):
    df = spark.createDataFrame([("n", "100"), ("n", "75.5"), ("m", "1")], "k string, s string")
    got = {r.k: r.s for r in dedupe_by_key(df, ["k"], prefer=[F.col("s").cast("double")]).collect()}
    assert got == {"n": "100", "m": "1"}


def test_union_by_name_widens_to_text(spark):
    a = spark.createDataFrame([(1,)], "x bigint")
    b = spark.createDataFrame([("y",)], "x string")
    assert sorted(r.x for r in union_by_name([a, b]).collect()) == ["1", "y"]


def test_rank_in_large_groups_matches_window(spark):
    # One group holds most of the rows, to exercise the split across partitions.
    rows = [("hot", float(i % 97), f"{i:06d}") for i in range(3000)] + [(f"g{i % 7}", float(i), f"x{i:05d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, id string")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_in_large_groups(df, "g", order, "r", num_partitions=16)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "id", "r").collect())) == sorted(map(tuple, want.select("g", "id", "r").collect()))


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for via, node in edges:
        if via is None or node is None:
            continue
        find(node)
        if via in by_via:
            a, b = find(by_via[via]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    edges = [("c1", "p1"), ("c1", "p2"), ("c2", "p2"), ("c2", "p3"), ("c3", "p9"), ("c4", "p5"), ("c4", "p4"),
             ("c5", None), (None, "p7"), ("c6", "p8"), ("c7", "p8"), ("c8", "p3"), ("c8", "p6")]
    df = spark.createDataFrame(edges, "npi string, pac string")
    got = {r.pac: r.component for r in bipartite_components(df, node="pac", via="npi").collect()}
    assert got == _union_find(edges)


def test_a_chain_of_500_nodes_is_one_component(spark):
    edges = spark.range(500).selectExpr("(id * 7919) % 501 AS a", "((id + 1) * 7919) % 501 AS b")
    found = connected_components(edges, "a", "b").collect()
    assert len(found) == 501 and {row.component for row in found} == {0}


def test_copies_of_one_row_are_expanded_by_all_tasks(spark):
    rows = spark.range(2000).selectExpr("'same' AS name", "3.0D AS n")
    sizes = [r["count"] for r in expand_by_count(rows, "n", partitions=8).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6000 and len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_stored_copies_are_encoded_once_for_their_row(spark, tmp_path, monkeypatch):
    """They equal the copies that Spark makes, also across row groups and tasks, and for stores that pyarrow can't open."""
    rows = spark.createDataFrame([("a", 3.0, None), ("b", 0.0, "x"), (None, 1.5, "y"), ("a", 700_000.0, "z"), ("c", None, "z")], "id string, n double, other string")
    wanted = expand_by_count(rows, "n").groupBy("id", "n", "other").agg(F.count("*"), F.min("serial_no"), F.max("serial_no"), F.count_distinct("serial_no")).collect()
    for name, partitions in (("dealt", 3), ("undealt", None), ("spark", None)):
        folder = f"{tmp_path}/{name}"
        if name == "spark":
            monkeypatch.setattr(reshape, "reachable", lambda folder: False)
        write_expanded(rows, "n", folder, partitions=partitions)
        write_expanded(rows, "n", folder, partitions=partitions, replace=True)
        found = spark.read.parquet(folder)
        assert found.columns == ["id", "n", "other", "serial_no"]
        assert sorted(map(str, found.groupBy("id", "n", "other").agg(F.count("*"), F.min("serial_no"), F.max("serial_no"), F.count_distinct("serial_no")).collect())) == sorted(map(str, wanted))
        written_as_rows = name == "spark"
        assert any(file.name.endswith(".snappy.parquet") and file.stat().st_size > 10_000 for file in (tmp_path / name).iterdir()) == written_as_rows
    write_expanded(rows.where("n = 0"), "n", f"{tmp_path}/none")
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
