"""Repeated strings and word sequences against brute-force searches on small invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quarry.llm import suffix_sort, suffix_tree
from quarry.llm.repeats import Repeats, find_repeats
from quarry.llm.suffix_sort import remove_earlier_strings
from quarry.llm.suffix_tree import remove_repeated_words


def invented_texts() -> list[tuple[int, str | None]]:
    """Made-up documents: shared passages, copies, periodic and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    texts: list[str | None] = [None, "", " \n ", "x", "z" * 300, "z" * 49, "z" * 50, "no " * 80, "no " * 35, "no " * 36, "ab" * 70]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += [word() for _ in range(rng.randint(0, 40))] + rng.choice(passage)
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[20], texts[20], texts[30] + " tail", texts[31][7:]]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def brute_strings(rows, n=50):
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for p in range(len(data[i]) - n + 1):
            first.setdefault(data[i][p : p + n], i)
    for i, b in data.items():
        gone = [False] * len(b)
        for p in range(len(b) - n + 1):
            if first[b[p : p + n]] < i:
                gone[p : p + n] = [True] * n
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g))
    return out


def brute_words(rows, n=35):
    count, out = {}, {}
    data = {i: (t or "").encode().split() for i, t in rows}
    for w in data.values():
        for p in range(len(w) - n + 1):
            key = tuple(w[p : p + n])
            count[key] = count.get(key, 0) + 1
    for i, w in data.items():
        gone = [False] * len(w)
        for p in range(len(w) - n + 1):
            if count[tuple(w[p : p + n])] > 1:
                gone[p : p + n] = [True] * n
        out[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_earlier_strings_match_brute_force(spark, monkeypatch, small_parts):
    rows = invented_texts()
    if small_parts:
        monkeypatch.setattr(suffix_sort, "PART", 50)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_strings(docs).collect()}
    assert got == brute_strings(rows)


def test_repeated_words_match_brute_force(spark):
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs).collect()}
    assert got == brute_words(rows)


def test_crowded_names_match_brute_force(spark):
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    strings = remove_earlier_strings(docs, batch_bytes=1500).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in strings} == brute_strings(rows)
    words = remove_repeated_words(docs, batch_bytes=3000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in words} == brute_words(rows)


def test_shared_passage_is_spread_over_shards(spark):
    """Stretches around the ends of a common passage differ from text to text; no shard gets them all."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = letters(120)
    rows = [(i, letters(100) + passage + letters(100)) for i in range(1500)]

    def classes(stretches, window):
        if len(stretches.name) and (most := max(Counter(stretches.name.tolist()).values())) > 200:
            raise ValueError(f"{most} stretches under one name")
        return suffix_sort.suffix_classes(stretches, window)

    how = Repeats(suffix_sort._bytes_of, "|u1", 50, 16, classes, later_only=True)
    found = find_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", how,
        lambda text, covered: [int(covered.sum())], "n_removed long", 40_000,
    )
    removed = {r.row.doc_id: r.n_removed for r in found.collect()}
    expected = brute_strings(rows)
    assert removed == {i: expected[i][1] for i, _ in rows}


def test_prefix_groups_split_and_lose_nothing(monkeypatch):
    import numpy as np

    monkeypatch.setattr(suffix_tree, "GROUP", 7)
    rng = np.random.default_rng(3)
    words = rng.integers(0, 3, 400).astype(np.uint64)
    start = np.arange(380)
    name = rng.integers(0, 2, 380).astype(np.uint64)
    groups = list(suffix_tree.prefix_groups(words, start, name, 12))
    assert sorted(np.concatenate(groups)) == list(range(380))
    # Suffixes that agree in name and to the full depth share a group.
    home = {int(i): k for k, g in enumerate(groups) for i in g}
    seen = {}
    for i in range(380):
        assert seen.setdefault((int(name[i]), words[i : i + 12].tobytes()), home[i]) == home[i]


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, "a " * 40, "x", 5), (1, "a " * 40, "x", 5), (2, None, None, None)], "doc_id long, text string, batch string, id int"
    )
    out = remove_repeated_words(docs)
    assert out.columns == ["doc_id", "batch", "id", "kept", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.batch or "", r.n_removed) for r in out.collect()) == [(1, "x", 40), (1, "x", 40), (2, "", 0)]
    assert remove_repeated_words(docs.limit(0)).count() == 0
    assert remove_earlier_strings(docs.limit(0)).count() == 0
