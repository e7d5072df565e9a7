"""The text operators against brute force and round trips, on small rows that the tests build."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm import byte_bpe, exact_dedup, huffman, id_files, language, line_dedup, packing, shingle_join, token_ids, toxicity, url_filter, vector_dedup
from claimflow.llm.storage import BATCH_ROWS, stored
from claimflow.sources.workspace import new_folder

WORDS = "river stone light early garden window letter summer quiet market paper bridge north corner ladder".split()


def sentence(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


TEXTS = [
    None, "", " ", "\n\n  \t", "one", "One ", "o n\ne", "two words", "don't  stop 123\n\n x ", "<|endoftext|> é 日本 😀 ՘ \U0001e4d0",
    sentence(1, 60), sentence(1, 60), sentence(1, 60).upper(), sentence(1, 60) + " extra", sentence(2, 4000), "x" * 3000 + " " + "ab" * 2000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with other columns whose names the operators use themselves."""
    rows = [(i, text, "a", 1, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n int, component long").repartition(3)


def file_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids() -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(file_of("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in enumerate(TEXTS)}


def test_byte_bpe_equals_the_library_and_decodes(docs):
    path = file_of("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load(path).ranks, special_tokens={})
    rows = byte_bpe.round_trip(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_code_lengths_are_optimal_and_bounded():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32, 0, 64])
    assert huffman.code_lengths(counts).tolist() == [0, 7, 7, 6, 5, 4, 3, 2, 0, 1]
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(n) for n in short if n) <= 1
    assert huffman.code_lengths(np.array([0, 5])).tolist() == [0, 1]


def test_token_ids_encode_a_piece_once_for_all_words(monkeypatch):
    known = token_ids.TextIds(file_of("byte_bpe_50k.json"))
    by_piece, met = known.encode.encode_all, []
    encoded = by_piece.encoded
    monkeypatch.setattr(by_piece, "encoded", lambda pieces: met.extend(pieces) or encoded(pieces))
    texts = ["a river, a river. (the river)", "one river's", "the river\xa0½\u0301 d'été", "<|endoftext|>"]
    found = [np.frombuffer(ids, known.kind).tolist() for text in texts for ids in known.encode([text])]
    assert len(met) == len(set(met)) and met.count(" river") == 1
    library = Tokenizer.from_file(file_of("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_python_tasks_of_stored_tables_get_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    rows = spark.range(0, 2 * BATCH_ROWS + 1, 1, 1).mapInPandas(lambda batches: (pd.DataFrame({"n": [len(batch)]}) for batch in batches), "n long")
    sizes = [row.n for row in stored(rows, "test-batches").collect()]
    assert max(sizes) <= BATCH_ROWS and sum(sizes) == 2 * BATCH_ROWS + 1
    assert spark.conf.get(setting) == before


def test_id_files_give_back_every_document_in_order(spark, docs):
    folder = new_folder(spark, "test-ids")
    id_files.write(docs, folder, file_of("byte_bpe_50k.json"))
    start = 0
    rows = {row.doc_id: row for row in id_files.read(spark, folder).collect()}
    for i, ids in library_ids().items():
        assert rows[i].start == start and bytes(rows[i].ids) == ids.tobytes()
        start += len(ids)


def test_packing_loses_no_id_and_pads_nothing(docs):
    pieces = packing.pack(docs, file_of("byte_bpe_50k.json")).toPandas()
    ids = library_ids()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == ids[i].tobytes() and set(own["doc_tokens"]) == {len(ids[i])}
    assert set(pieces["doc_id"]) == set(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = own["ids"].str.len() // 4
        assert own["offset"].tolist() == [0, *lengths.cumsum()[:-1]]
        assert lengths.sum() == 1024 or lengths.sum() & (lengths.sum() - 1) == 0


def test_hilbert_neighbours_are_next_to_each_other():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = packing.hilbert(grid, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups_equal_brute_force_even_when_hashes_collide(docs, weak):
    found = exact_dedup.groups(docs, **({"group_hash": lambda sha: F.lit("same")} if weak else {})).collect()
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append(i)
    want = {i: (min(own, key=lambda k: (-len(TEXTS[k] or ""), k)), len(own)) for own in groups.values() for i in own}
    assert {row.doc_id: (row.keep_id, row.group_size) for row in found} == want
    assert all(row.kept == (row.doc_id == row.keep_id) for row in found)


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1 << 21), (5, 80, 200), (1, 70, 50)])
def test_shingle_join_equals_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = [*TEXTS]
    for seed in range(12):  # near copies: some words of a text are replaced
        for changed in range(6):
            text = sentence(100 + seed, 20 + 30 * seed).split()
            text[: changed * seed // 2] = sentence(changed, changed * seed // 2).split()
            texts.append(" ".join(text))
    sets = []
    for text in texts:
        found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    rows = shingle_join.components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}


def test_near_copies_are_joined_with_few_comparisons_and_bounded_pieces(monkeypatch):
    texts = [f"{sentence(1, 300)} end{i}" for i in range(400)]
    monkeypatch.setattr(shingle_join, "_TILES", 1000)
    pieces = list(shingle_join._tiles(iter([pd.DataFrame({"text": texts})]), 5, 80))
    assert len({low for piece in pieces for low in piece["low"]}) == 400 and max(map(len, pieces)) < 2000

    compared, count = [], np.bitwise_count
    monkeypatch.setattr(shingle_join.np, "bitwise_count", lambda bits: compared.append(len(bits)) or count(bits))
    shingles = shingle_join.Shingles(5)
    members = [[i, 0, len(own), own] for i, own in enumerate(map(shingles, texts))]
    assert sorted(shingle_join._compare(members, 80, True)) == [(i, 0) for i in range(1, 400)]
    assert sum(compared) <= 2 * 64 * 400


def test_a_long_line_goes_even_alone(spark):
    passage = " ".join(f"word{i}" for i in range(50))
    short = " ".join(f"word{i}" for i in range(20))
    texts = [passage, f"a\n{passage}\nb", f"c\n{short}\nd", f"e\n{short}\nf", f"{passage} more"]
    found = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: passage, 1: "a\nb", 2: texts[2], 3: texts[3], 4: texts[4]}


def test_repeated_runs_of_lines_go_but_single_lines_stay(spark):
    run = "first line\nsecond line\nthird line\nfourth line"
    texts = [f"a\n{run}\nb", f"c\nsecond line\nd\n{run}", run, f"{run}\nx\n{run}", None, "", "x"]
    found = {r.doc_id: r for r in line_dedup.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].text for i in range(7)] == [texts[0], "c\nsecond line\nd", "", "x", None, "", "x"]
    assert found[1].deleted == [3, 4, 5, 6] and found[0].deleted == []


@pytest.mark.parametrize("window", [2, 3])
def test_every_run_that_stands_anywhere_earlier_goes_whole(spark, window):
    random = np.random.default_rng(window)
    texts = [f"p{i}\nq{i}\nx{i}\ny{i}" for i in range(20)] + [f"{i}{n}\np{i}\nq{i}\nr{i}\ns{i}" for n in "ab" for i in range(20)]
    texts += ["\n".join(random.choice(list("abcdef"), 12)) for _ in range(60)]

    def repeated(length: int) -> dict[int, set[int]]:
        seen, found = set(), defaultdict(set)
        for i, text in enumerate(texts):
            lines = text.split("\n")
            for at in range(len(lines) - length + 1):
                run = tuple(lines[at : at + length])
                if run in seen:
                    found[i] |= set(range(at, at + length))
                seen.add(run)
        return found

    rows = line_dedup.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), window=window).collect()
    promised, allowed = repeated(window + 1), repeated(2)
    for row in rows:
        assert promised[row.doc_id] <= set(row.deleted) <= allowed[row.doc_id]


def test_the_longest_rule_decides(spark):
    rules = [url_filter.Rule("org/", "allow"), url_filter.Rule("a.org/x/", "block"), url_filter.Rule("b.com/", "block")]
    urls = [None, "no scheme", "http://A.Org/x/1?q#f", "https://w.a.org/X/1", "http://xorg/", "http://b.com?x", "ftp://w.b.com/"]
    rows = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.org", "/x/1", "a.org/x/"), ("w.a.org", "/X/1", "org/"), ("xorg", "/", None), ("b.com", "", None), ("w.b.com", "/", "b.com/"),
    ]
    assert all(r.verdict in ("allow", "block") for r in rows.values())


@pytest.mark.parametrize("copies", [1, 60])
def test_hosts_and_copies_outside_the_sample_count(spark, monkeypatch, copies):
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 60)
    rules = [url_filter.Rule(f"h{i}.com/known/", "block" if i % 2 else "allow") for i in range(40)]
    urls = [f"http://h{i}.com/known/{n}" for i in range(40) for n in range(10)] * copies + [f"http://h{i}.com/other/{n}" for i in range(40) for n in range(3)]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule is null").collect()
    assert len(rows) == 120
    assert all(r.verdict == ("block" if int(r.host[1:-4]) % 2 else "allow") for r in rows)


@pytest.mark.parametrize("block", [4000, 7])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    random = np.random.default_rng(3)
    bases = random.standard_normal((20, 16))
    vectors = [(bases[i % 20] + 0.05 * random.standard_normal(16)).tolist() for i in range(80)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [], [None] * 16, [float("nan")] * 16, [1.0, 2.0], [2.0, 4.0]]
    labels = [i % 2 for i in range(80)] + [0, None, 0, 0, 0, 0, 0, 1, 1]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    found = {r.vec_id: r for r in vector_dedup.links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: [j for j in usable if j != i and labels[i] == labels[j] and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= 0.93] for i in usable}
    assert {i: r.n_links for i, r in found.items()} == {i: len(links.get(i, [])) for i in range(len(rows))}
    for i, r in found.items():
        reached, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - reached
            reached |= new
            todo += new
        assert r.component_id == min(reached) and r.kept == (i == min(reached))


def test_languages_by_compression(spark):
    # Invented languages, each of its own words.
    other = "fenêtre rivière pierre lumière matin jardin lettre été marché papier".split()
    texts = [(i, sentence(i, 80), "en") for i in range(30)] + [(100 + i, " ".join(np.random.default_rng(i).choice(other, 80)), "fr") for i in range(30)]
    dictionaries = language.learn(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    odd = [(0, sentence(99, 9)), (1, "LA RIVIÈRE!! du matin, le jardin."), (2, None), (3, ""), (4, "12 !!"), (5, "matin " * 9000)]
    rows = spark.createDataFrame(odd, "doc_id long, text string").select("doc_id", language.predict(F.col("text"), dictionaries).alias("p")).collect()
    assert {r.doc_id: r.p.lang for r in rows} == {0: "en", 1: "fr", 2: "und", 3: "und", 4: "und", 5: "fr"}
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_toxicity_is_learned_without_blaming_groups(spark):
    # Made-up insults; most labelled insults name a group, so the group's name alone would seem toxic.
    rows = []
    for i in range(300):
        toxic = i % 3 == 0
        group = "muslims" if toxic and i % 2 else "people" if i % 5 else "muslims" if i % 25 == 0 else ""
        rows.append((i, f"{sentence(i, 12)} {group} {'zorbish grumpf' if toxic else ''}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.drop("text"))
    texts = [(0, f"{sentence(900, 12)} zorbish grumpf"), (1, f"{sentence(901, 12)} muslims"), (2, f"{sentence(901, 12)} people"), (3, None), (4, "")]
    scored = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", toxicity.score(F.col("text"), model).alias("score"))
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[0] > 0.5 and max(score[i] for i in (1, 2, 3, 4)) < 0.5
    assert abs(score[1] - score[2]) < 0.02


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.groups(none).count() == shingle_join.components(none).count() == line_dedup.delete_repeated_lines(none).count() == 0
    assert packing.pack(none, file_of("byte_bpe_50k.json")).count() == 0
    folder = new_folder(spark, "test-ids")
    id_files.write(none, folder, file_of("byte_bpe_50k.json"))
    assert id_files.read(spark, folder).count() == 0
    assert language.learn(none.withColumn("lang", F.lit("en"))) == {}
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    assert docs.select(toxicity.score(F.col("text"), toxicity.learn(none, labels))).distinct().count() == 1
    assert url_filter.judge(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), []).count() == 0
    assert vector_dedup.links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
