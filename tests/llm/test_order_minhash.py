"""Edited texts, equality and sensitivity of the fingerprints, on invented texts."""

from __future__ import annotations

import hashlib
import random

from quarry.llm.order_minhash import as_text, compare_edits, likeness, with_slots


def test_edits_and_neighbours(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(500)]
    texts = [None, "", "a", "one two", "x y z", "\U0001f600" * 9] + [" ".join(rng.choices(words, k=rng.randint(40, 300))) for _ in range(60)]
    texts += [texts[-1], texts[-1]]
    ids = sorted(rng.sample(range(-50, 10**6), len(texts)))
    rng.shuffle(texts)
    rows = list(zip(ids, texts))
    out = {r.doc_id: r for r in compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(out) == len(rows)
    prints: dict[str, str] = {}
    for k, (i, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert out[i].n_chars == len(text) and out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, out[i].fingerprint) == out[i].fingerprint
        assert 0 <= out[i].near_edited <= 1 and 0 <= out[i].near_next <= 1
        if text == edited:
            assert out[i].near_edited == 1
        if text == after:
            assert out[i].near_next == 1
    long_ = [out[i] for i, t in rows if t and len(t) > 200]
    assert sum(r.near_edited for r in long_) / len(long_) > 0.2
    assert sum(r.near_edited > r.near_next for r in long_) >= 0.95 * len(long_) - 2


def test_order_and_repetition_matter(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    blocks = [" ".join(words[i : i + 20]) for i in range(0, 400, 20)]
    plain, moved = " ".join(blocks), " ".join(blocks[10:] + blocks[:10])
    rows = [(1, plain, moved, plain + " " + plain)]
    df = with_slots(spark.createDataFrame(rows, "id int, a string, b string, c string"), {"x": "a", "y": "b", "z": "c"})
    r = df.select(likeness(df.x, df.y).alias("moved"), likeness(df.x, df.z).alias("twice"), likeness(df.x, df.x).alias("same"), as_text(df.x).alias("t")).first()
    assert r.same == 1 and 0.2 < r.moved < 0.9 and r.twice < 0.9 and len(r.t) == 128


def test_short_texts_stay_alike_after_an_edit(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range((8, 12, 20)[i % 3])]
        kept = words[: len(words) * 3 // 4]
        rows.append((" ".join(words), " ".join(kept + [f"v{rng.randrange(10**6)}" for _ in words[len(kept) :]])))
    df = with_slots(spark.createDataFrame(rows, "a string, b string"), {"x": "a", "y": "b"})
    out = df.select(likeness(df.x, df.y).alias("near"), as_text(df.x).alias("t")).collect()
    assert all("-" not in r.t for r in out)
    # Of 9, 14 or 24 pairs in either text, 5, 8 or 14 are in both; a slot agrees when its two smallest are among these.
    expected = (5 * 4 / (9 * 8) + 8 * 7 / (14 * 13) + 14 * 13 / (24 * 23)) / 3
    assert min(r.near for r in out) > 0 and abs(sum(r.near for r in out) / len(out) - expected) < 0.03


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c d e f gh")], "doc_id long, text string")
    r = compare_edits(docs).first()
    assert r.near_next == 1 and r.edited_sha256 == hashlib.sha256(b"a b c d e fa b").hexdigest()
    assert compare_edits(docs.limit(0)).count() == 0
