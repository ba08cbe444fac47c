"""Fingerprints and their components against brute force on invented texts and numbers."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from quarry.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", low) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(rows: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in rows:
        for j, b in rows:
            if (a ^ b).bit_count() <= 2:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in rows}


def test_documents_match_brute_force(spark):
    rng = random.Random(2)
    words = ["Stone", "river", "Été", "a", "b", "blue sky", "X"]
    texts = [None, "", "\t", "one", "One TWO", "one two three"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(1, 60))]
        texts.append(" ".join(base))
        base[rng.randrange(len(base))] = "changed"
        texts += [" ".join(base), " \n".join(base).upper()]
    rows = list(enumerate(rng.sample(texts, len(texts)), 7))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: brute_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == brute_components(list(prints.items()))


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(120)]
    for _ in range(500):  # chains and dense groups
        values.append(rng.choice(values[-200:]) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = list(dict.fromkeys(values))
    monkeypatch.setattr(simhash, "BLOCK", 500)
    expected = brute_components(list(enumerate(values)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for shard in (10**9, 20, 1):
        monkeypatch.setattr(simhash, "SHARD", shard)
        prints = spark.createDataFrame([(v,) for v in signed], "print long")
        roots = simhash.connected(simhash.link_fingerprints(prints, len(values), 2))
        of = {r.node: r.root for r in roots.collect()}
        got = {}
        for i, v in enumerate(signed):
            got.setdefault(of.get(v, v), []).append(i)
        assert sorted(got.values()) == sorted([i for i in expected if expected[i] == r] for r in set(expected.values()))


def test_long_paths_end_and_empty_tables(spark):
    path = spark.range(300).selectExpr("id as a", "id + 1 as b")
    roots = simhash.connected(path).collect()
    assert len(roots) == 301 and len({r.root for r in roots}) == 1
    empty = spark.createDataFrame([], "doc_id long, text string, print int")
    assert simhash.near_duplicates(empty).count() == 0


def test_label_joining():
    label = simhash.join_labels(np.arange(6), np.array([5, 3, 4]), np.array([3, 1, 2]))
    assert label.tolist() == [0, 1, 2, 1, 2, 1]
