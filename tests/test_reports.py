"""Site-wide and per-room reports against plain loops over the same rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators.features import numbered
from quarry.plans import baskets, chat


@pytest.fixture(params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_badge_standings(spark, root):
    spellings, wearers, where = defaultdict(set), defaultdict(set), defaultdict(set)
    for m in chat.chat(spark, root).collect():
        badge = "".join(c.lower() if "A" <= c <= "Z" else c for c in m.badge).rstrip(" ")
        if badge != "none":
            spellings[badge].add(m.badge)
            wearers[badge].add(m.user_id)
            where[badge].add(m.room_id)
    order = sorted(wearers, key=lambda b: (-len(wearers[b]), b.encode()))
    want = [(i + 1, b, len(spellings[b]), len(wearers[b]), len(where[b])) for i, b in enumerate(order)]
    assert sorted(map(tuple, chat.badge_standings(spark, root).collect())) == want


def test_room_audience_overlap(spark, root):
    audience = defaultdict(set)
    for m in chat.chat(spark, root).collect():
        audience[m.room_id].add(m.user_id)
    want = {}
    for a, b in combinations(sorted(audience), 2):
        shared = len(audience[a] & audience[b])
        if shared:
            want[a, b] = (len(audience[a]), len(audience[b]), shared, shared / len(audience[a] | audience[b]))
    assert {tuple(r[:2]): tuple(r[2:]) for r in chat.room_audience_overlap(spark, root).collect()} == want


def _fields(payload: str) -> dict[str, str]:
    out = {}
    for piece in payload.split("/")[:-1]:
        key, mark, value = piece.partition("@=")
        if mark:
            out.setdefault(key, value)
    return out


def test_gift_report(spark, root):
    sends, given = Counter(), defaultdict(Counter)
    for r in {r.seq: r for r in chat.payloads(spark, root).selectExpr("*", "to_date(received_at) as day").collect()}.values():
        f = _fields(r.payload or "")
        if f.get("type") == "dgb" and f.get("uid") and f.get("gfid"):
            count = f.get("gfcnt", "")
            key = r.room_id, r.day, f["gfid"]
            sends[key] += 1
            given[key][f["uid"]] += int(count) if count.lstrip("+-").isdigit() else 1
    want = {k: (sends[k], sum(g.values()), len(g), min(g, key=lambda u: (-g[u], u))) for k, g in given.items()}
    assert want
    assert {tuple(r[:3]): tuple(r[3:]) for r in chat.gift_report(spark, root).collect()} == want


def test_hot_characters_by_room(spark, root):
    by_room = defaultdict(list)
    for m in chat.chat(spark, root).collect():
        by_room[m.room_id].append(frozenset(m.content))
    want = {}
    for room, messages in by_room.items():
        before = None
        for size in range(1, 5):
            counts = Counter()
            for m in messages:
                items = sorted(m if before is None else {c for s in before for c in s} & m)
                counts.update(combinations(items, size))
            n = len(messages)
            kept = {
                s: c for s, c in counts.items()
                if c >= 5 and c / n >= 0.005 / 2 ** (size - 1)
                and (before is None or all(sub in before for sub in combinations(s, size - 1)))
            }
            for rank, s in enumerate(sorted(kept, key=lambda s: (-kept[s], s))[:20], 1):
                want[room, size, rank] = (list(s), kept[s], kept[s] / n)
            before = kept
    assert {tuple(r[:3]): tuple(r[3:]) for r in chat.hot_characters_by_room(spark, root).collect()} == want


def test_project_tag_suggestions(spark, root):
    rules = baskets.keyword_rules(spark, root).collect()
    want = defaultdict(list)
    for p in baskets.tag_baskets(spark, root).collect():
        for r in rules:
            if set(r.antecedent) <= set(p["items"]):
                for tag in set(r.consequent) - set(p["items"]):
                    want[p.project_id, tag].append(r.confidence)
    got = {tuple(r[:2]): tuple(r[2:]) for r in baskets.project_tag_suggestions(spark, root).collect()}
    assert got == {k: (max(v), len(v)) for k, v in want.items()}


def test_suggestions_of_small_baskets(spark):
    """Baskets and rules made up for the test."""
    held = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, []), (4, ["a", "b", "c"])], "id int, items array<string>")
    rules = spark.createDataFrame(
        [(["a"], ["c"], 0.7), (["a", "b"], ["c", "d"], 0.9), (["c"], ["d"], 0.8)],
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    got = sorted(map(tuple, baskets.patterns.suggest_items(held, "id", rules).collect()))
    assert got == [(1, "c", 0.9, 2), (1, "d", 0.9, 1), (2, "c", 0.7, 1), (4, "d", 0.9, 2)]


def test_baskets_stay_in_place_for_suggestions(spark):
    """Baskets meet the rules only, and are not matched with each other by their items."""
    # Made-up pairs for the test: repeated rows, equal baskets, a null tag and a null key.
    pairs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, None), (None, "a"), (4, "a"), (4, "b")], "id int, tag string")
    rules = spark.createDataFrame([(["a"], ["b"], 0.7)], "antecedent array<string>, consequent array<string>, confidence double")
    found = baskets.patterns.suggest_items(baskets.patterns.baskets_from_pairs(pairs, "id", "tag"), "id", rules)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    assert sorted(map(tuple, found.collect())) == [(1, "b", 0.7, 1), (2, "b", 0.7, 1)]


def test_numbering_over_many_parts(spark):
    rows = numbered(spark.range(1000).repartition(7), F.desc("id")).collect()
    assert sorted((r.position, r.id) for r in rows) == [(i + 1, 999 - i) for i in range(1000)]
