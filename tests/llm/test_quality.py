"""Text counts against brute force, and the label model's verdicts, on invented texts."""

from __future__ import annotations

import random
import re

from quarry.llm.quality import BAD, GOOD, fit_label_model, judge_quality, text_counts


def brute(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def invented() -> list[tuple[int, str | None, str]]:
    rng = random.Random(4)
    pick = ["tree", "über", "a", "b", "c", "%%", " ", "x|y", "\U0001f600k"]
    texts = [None, "", "\n \n", "one", "one two", "a b c", "a b c a b c", "a a a a", "x\n\nx\nx \n"]
    for _ in range(50):
        texts.append("".join(rng.choice(pick) + rng.choice([" ", " ", "\n", "\t ", "\r\n", "\x0b"]) for _ in range(rng.randint(1, 90))))
    return [(i, t, "row") for i, t in enumerate(texts + texts[-2:])]


def test_counts_match_brute_force(spark):
    rows = invented()
    out = text_counts(spark.createDataFrame(rows, "doc_id long, text string, w string")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out}
    assert got == {i: brute(t) for i, t, _ in rows}
    assert all(r.w == "row" for r in out)


def test_label_model_weighs_rules_by_agreement():
    # Two rules that agree outvote one that contradicts them at random.
    patterns = {(GOOD, GOOD, GOOD): 400, (GOOD, GOOD, BAD): 400, (BAD, BAD, GOOD): 50, (BAD, BAD, BAD): 50}
    found = fit_label_model(patterns)
    assert found[GOOD, GOOD, BAD] > 0.9 and found[BAD, BAD, GOOD] < 0.1
    assert fit_label_model({}) == {}


def test_verdicts(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randint(2, 9))) for _ in range(200))
    rows = [(i, prose()) for i in range(40)]
    rows += [(100 + i, prose().upper().replace(" ", "!! ")) for i in range(5)] + [(200, None), (201, "same line here " * 60)]
    out = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i].kept for i in range(40)) and not any(out[i].kept for i in out if i >= 100)
    assert out[200].base_failed and out[201].base_failed and not out[100].base_failed
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
