"""Targets against a plain redistribution loop, and the mix's totals, on invented rows."""

from __future__ import annotations

import random

from quarry.llm.mixing import draw_copies, source_targets


def plain_targets(sizes: dict, most: float = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


def test_targets_match_the_loop(spark):
    rng = random.Random(6)
    for n in (1, 2, 9, 40):
        sizes = {f"s{i}é"[:: rng.choice((1, -1))]: rng.choice([0, 5, 100, 10_000]) * rng.randint(1, 9) for i in range(n)}
        sizes[None] = 70
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows, (1, 2, 3), 3).collect()}
        want = plain_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        source = rng.choice(["hot"] * 6 + ["b", "c", None])
        text = None if i % 100 == 0 else "w " * (10 if source == "b" else rng.randint(0, 60))
        rows.append((i, source, text, 1))
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    first, again = draw_copies(docs), draw_copies(docs.repartition(5))
    out = first.collect()
    assert sorted(out) == sorted(again.collect()) and len(out) == len(rows)
    groups: dict = {}
    for r in out:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        groups.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(groups) == 4
    assert all(abs(sum(t) - target) <= 61 for (_, target), t in groups.items())


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert [(r.copies, r.taken) for r in draw_copies(docs).collect()] == [(0, 0)] * 2
    assert draw_copies(docs.limit(0)).count() == 0
