"""Held-out accuracy of language identification and toxicity scores on invented texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.language import codewords, identify_languages
from quarry.llm.toxicity import label_model, score_toxicity

SYLLABLES = {"xa": "ti on er the an re", "xb": "ei sch ung ü zu en", "xc": "ció que os ñ ado la"}


def prose(rng: random.Random, kind: str, n: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[kind].split(), k=rng.randint(1, 3))) for _ in range(n))


def test_languages_are_found(spark):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        kind = rng.choice("xa xa xa xa xb xc".split())
        rows.append((i, prose(rng, kind), kind, i % 4 != 2))
    rows += [(900, None, "xa", True), (901, "", None, True), (902, " 12 !", "xb", False), (903, prose(rng, "xb") * 3000, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score boolean")
    out = {r.doc_id: r for r in identify_languages(docs, F.col("score")).collect()}
    assert len(out) == len(rows)
    assert [out[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xb"]
    assert all(out[i].lang_pred == kind for i, _, kind, _ in rows[:240]) and all(0 <= r.score <= 1 for r in out.values())
    nothing = identify_languages(docs, F.lit(False)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_codewords_differ():
    for n in (2, 4, 30):
        code = codewords(n)
        assert len({tuple(c) for c in code}) == n and (np.abs(code.sum(axis=0)) < n).all()


def test_label_model_discounts_copied_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    votes = [np.where(rng.random(4000) < 0.85, truth, ~truth) for _ in range(5)]
    noisy = np.where(rng.random(4000) < 0.6, truth, ~truth)
    found = label_model(np.column_stack([*votes, noisy, noisy, noisy]).astype(float), 0.3)
    assert ((found > 0.5) == truth).mean() > 0.95


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    bad = ["zorkface", "blargh", "fnordling"]  # invented insults
    rows, labels = [], []
    for i in range(400):
        words, toxic = prose(rng, "xa", 80).split(), i % 5 < 2
        if toxic:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(bad) + rng.choice(["", "s", "!"])
        rows.append((i, " ".join(words), 1))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, score int")
    known = spark.createDataFrame(labels[:300] + [(900, None), (7000, 1)], "doc_id long, toxic int")
    out = {r.doc_id: r.score for r in score_toxicity(docs, known).collect()}
    right = [(out[i] >= 0.5) == bool(t) for i, t in labels[300:]]
    assert sum(right) >= 98 and out[900] == out[901] < 0.5
    assert {r.score for r in score_toxicity(docs, known.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), known).count() == 0


def test_toxicity_keeps_class_shares_in_a_sample(spark):
    """A text without any term is as likely toxic when only a sample of the many clean texts is read."""
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        words, toxic = prose(rng, "xa", 30).split(), i % 10 == 0
        if toxic and i % 20 == 0:
            words[rng.randrange(30)] = "zorkface"  # an invented insult; half of the toxic texts have none
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, "", None)], "doc_id long, text string, toxic int")
    whole, part = (score_toxicity(docs, docs, sample=n).where("doc_id = 9000").first().score for n in (4000, 150))
    assert abs(whole - part) < 0.05
