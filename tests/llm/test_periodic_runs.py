"""Repeating stretches: against a plain search, and odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import periodic_runs as runs


def plain_search(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every run (start, end, period) by comparing words at each distance."""
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return [(a, b, p) for (a, b), p in sorted(found.items())]


def repeating(rng: np.random.Generator, n: int, kinds: int) -> np.ndarray:
    words = rng.integers(0, kinds, n)
    if n and rng.random() < 0.6:
        a = int(rng.integers(0, n))
        at = np.arange(a, n)
        words[a:] = words[a + (at - a) % (1 + int(rng.integers(0, max(1, (n - a) // 2))))]
    return words


@pytest.mark.parametrize("least", [2, 5, 12, 20])
def test_equals_plain_search(least):
    rng = np.random.default_rng(least)
    for _ in range(80):
        texts = [repeating(rng, int(n), int(rng.choice([1, 2, 3, 5, 50]))) for n in rng.integers(0, 130, 6)]
        want, before = [], 0
        for text in texts:
            want += [(a + before, b + before, p) for a, b, p in plain_search(text.tolist(), least)]
            before += len(text)
        assert runs.find_runs(np.concatenate(texts), np.array([len(t) for t in texts]), least) == want


def test_texts_longer_than_the_longest_block(monkeypatch):
    monkeypatch.setattr(runs, "LONGEST", 8)
    rng = np.random.default_rng(0)
    for n in (150, 333, 700):
        text = repeating(rng, n, 40)
        assert runs.find_runs(text, np.array([n])) == plain_search(text.tolist())


@pytest.mark.parametrize(("block", "places"), [(4, 6), (16, 40), (64, 130), (256, 700)])
def test_mismatches_are_exact(block, places):
    rng = np.random.default_rng(block)
    a, b = rng.integers(-300, 300, (3, block)), rng.integers(-300, 300, (3, block + places - 1))
    b[1, 5 : 5 + block] = a[1]
    got = runs.mismatches(a.astype(float), b.astype(float))
    want = np.array([[((x - y[i : i + block]) ** 2).sum() % runs.PRIME for i in range(places)] for x, y in zip(a, b)])
    assert (got % runs.PRIME == want).all()
    assert got[1, 5] == 0


def test_rows_and_texts(spark):
    line = "buy now and save\tmoney "
    rows = [
        (1, line * 4, 0), (1, line * 4, 0), (2, None, 1), (3, "", 1), (4, " \n", 1), (None, "a " * 12, 2),
        (5, "a " * 11, 2), (6, "é b " * 7 + "end " + "x y z " * 5, 3), (7, "w%d " * 3000 % tuple(range(3000)) + "tail " * 30000, 4),
    ]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(runs.periodic_runs(docs, keep_text=True).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert [tuple(r) for r in by[1].runs] == [(0, 20, 5)]
    assert by[1].collapsed == "buy now and save money"
    assert [by[i].runs for i in (2, 3, 4, 5)] == [[]] * 4
    assert by[2].collapsed_sha256 == by[4].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in by[None].runs] == [(0, 12, 1)]
    assert [tuple(r) for r in by[6].runs] == [(8, 15, 3)]
    assert [tuple(r) for r in by[7].runs] == [(3000, 30000, 1)]
    assert by[6].runs_sha256 == hashlib.sha256(b"8,15,3\n").hexdigest()
    report = {r.doc_id: r for r in runs.run_report(docs.where(F.col("doc_id").isNotNull())).collect()}
    assert (report[1].n_runs, report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 0, 20, 5, 4000)
    assert (report[2].n_runs, report[2].start, report[2].length, report[2].period, report[2].exponent_milli) == (0, None, None, None, None)
    assert runs.periodic_runs(docs.limit(0)).count() == 0
