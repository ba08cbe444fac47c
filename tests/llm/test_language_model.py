"""Language-model scores: counts against plain arithmetic, and predictions of unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model as lm


def plain_base(rows: list[tuple]) -> list[tuple]:
    """(n_tokens, n_known, train_tokens, base_score) by counting in plain Python."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").encode().split()
    tokens = [[*lower(text), None] for _, text, _ in rows]
    counts = Counter(t for own, (_, _, training) in zip(tokens, rows) if training for t in own)
    total, kinds = sum(counts.values()), len(counts)
    log = lambda t: math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1)))
    return [(len(own), sum(counts[t] > 0 for t in own), total, sum(map(log, own))) for own in tokens]


def invented(seed: int, texts: int) -> list[tuple]:
    """Texts in two invented languages whose words follow each other in a fixed order."""
    rng = random.Random(seed)
    languages = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("ka", "lo")]
    rows = []
    for i in range(texts):
        words, at, text = languages[i % 2], rng.randrange(20), []
        for _ in range(rng.randrange(20, 60)):
            at = (at + rng.choice([1, 1, 1, 2])) % 20
            text.append(words[at])
        rows.append((i, " ".join(text), i % 10 > 1))
    return rows


@pytest.mark.parametrize("known", [0, 5, 1 << 17])
def test_counts_match_plain_arithmetic(spark, monkeypatch, known):
    monkeypatch.setattr(lm, "KNOWN", known)  # with few words held, the join looks up the rest
    rows = [*invented(1, 40), (90, None, True), (91, "", False), (None, " \t ", None), (93, "BAka ÉA new new\x0bnew", False),
            (94, "x" * 3000 + " y" * 5000, True), (0, "baka", False), (0, "baka", False)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, training boolean, score int").repartition(3)
    got = lm.score_texts(df, F.col("training")).collect()
    want = sorted(((r[0] is None, r[0] or 0), *w) for r, w in zip(rows, plain_base(rows)))
    have = sorted(((r.doc_id is None, r.doc_id or 0), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [h[:4] for h in have] == [w[:4] for w in want]
    assert [h[4] for h in have] == pytest.approx([w[4] for w in want])
    assert all(r.score <= 0 for r in got)


def test_unseen_texts_are_predicted_better_than_by_counts(spark):
    df = spark.createDataFrame(invented(2, 1500), "doc_id long, text string, training boolean").repartition(2)
    unseen = lm.score_texts(df, F.col("training")).where(~F.col("training")).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert unseen[0] / unseen[2] > unseen[1] / unseen[2] + 0.3


def test_probabilities_add_up_to_one():
    vocabulary = lm.Vocabulary(0, 0, 0, {}, np.zeros(0), np.zeros(0), np.zeros(0), np.random.default_rng(0).integers(0, 50, lm.SYMBOLS))
    trainer = lm.Trainer(lm.untrained(vocabulary), vocabulary.frequency, 0)
    trainer.learn(lm.laid_out([np.arange(200) % 7, np.arange(400) % 90])[0])
    total = 0.0
    for symbol in range(lm.SYMBOLS):
        stream, starts = lm.laid_out([np.array([3, 4, 5, symbol])])
        total += 10 ** trainer.model.log_probabilities(stream)[-1]
    assert total == pytest.approx(1, abs=1e-4)


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(1, "a b"), (2, None)], schema)
    got = {r.doc_id: r for r in lm.score_texts(df, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, pytest.approx(0))
    assert got[1].score == pytest.approx(3 * got[2].score)
    assert lm.score_texts(df.limit(0), F.lit(True)).count() == 0
