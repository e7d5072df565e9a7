"""Token alignment against a plain version that compares every two tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimflow.llm import token_alignment, token_ids

TEXTS = [
    None, "", " ", "a", "a", "naïve café, 日本語 😀\n\n  two  blanks\t", "<s> and <|endoftext|> are plain text",
    "the sign ▁ isn't kept", "unbelievable internationalisation", "The river and the stone. The river!", "x" * 500 + " end",
]


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def plain(texts: list[str | None]) -> list[tuple]:
    a_file, b_file = files()
    a_tokenizer, b_model = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tokenizer.encode_special_tokens = True
    a_bytes = token_ids.token_bytes(a_file)
    aligned = []
    for text in texts:
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        if b"".join(b_bytes) != f" {text}".encode():
            a, b, b_bytes = [], [], []
        one, two = ranges([a_bytes[i] for i in a]), ranges(b_bytes)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(one) for j, (t, f) in enumerate(two) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in one} & {e for _, e in two}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end) for ids, spans in ((a, one), (b, two))))
            start = end
        aligned.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in aligned for pair in set(links))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    return [
        (n_a, n_b, n, len(links), hashlib.sha256(text.encode()).hexdigest() if text else "", sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), text)
        for n_a, n_b, n, links, text in aligned
    ]


def test_translations_equal_those_of_all_overlaps(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 20)  # several blocks, in this process; workers keep the usual size
    docs = spark.createDataFrame([(i, text, 1, "x", i) for i, text in enumerate(TEXTS)], "doc_id long, text string, block int, pairs string, key long").repartition(3)
    expected = plain(TEXTS)
    found = {row.doc_id: tuple(row)[1:] for row in token_alignment.translations(docs, *files()).collect()}
    assert found == {i: row[:-1] for i, row in enumerate(expected)}
    assert expected[5][2] > 3 and expected[7][0] == 0
    groups = {row.doc_id: row.groups for row in token_alignment.groups(docs, *files()).collect()}
    assert groups == {i: row[-1] for i, row in enumerate(expected)}


def test_repeated_keys_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = token_alignment.translations(spark.createDataFrame([(1, "one"), (1, "one"), (None, "two words")], schema), *files()).collect()
    assert sorted((row.doc_id or 0, row.n_best, row.count_sum) for row in rows) == [(0, 2, 2), (1, 1, 2), (1, 1, 2)]
    assert token_alignment.translations(spark.createDataFrame([], schema), *files()).count() == 0
