"""Judge document quality by weak supervision.

Simple rules vote "good" or "bad" on each document, or abstain. How far each
rule can be trusted is not set by hand: expectation-maximisation estimates it
from how the rules agree over the whole corpus, and each document gets the
posterior probability of being good. One rule alone doesn't reject a document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
GOOD, ABSTAIN, BAD = 1, 0, -1

# Where the label model starts: how good and bad documents are voted on. Each
# rule looks for one defect, so most bad documents pass most rules, while good
# ones hardly ever fail any.
WEIGHT = 0.01  # how much START counts, as a share of all documents
START = {True: {GOOD: 0.84, ABSTAIN: 0.15, BAD: 0.01}, False: {GOOD: 0.6, ABSTAIN: 0.1, BAD: 0.3}}


# What is said of a text: counts, then the verdict.
RESULTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_plain_words",
    "votes", "probability", "base_failed", "kept",
)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, plus counts over the whole of it.

    n_words, word_chars, n_symbols (#*$%&|<>), n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one), n_repeat_words (words inside
    three-word windows found twice or more), n_upper (upper-case letters),
    n_marks (exclamation marks) and n_plain_words (letters with at most one
    closing mark). All are zero for null and empty texts. Columns of ``docs`` that are
    named like one of ``RESULTS`` are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    names = [c for c in docs.columns if c not in (text_col, *RESULTS)]
    others = [F.col(f"`{c}`") for c in names]
    keep = F.struct(*others).alias("row") if others else F.lit(None).alias("row")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    size = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    base = docs.select(keep, text.alias("text")).select(
        "row",
        F.array_remove(F.split("text", SPACE), "").alias("w"),
        lines.alias("lines"),
        size(r"[^#*$%&|<>]+").alias("n_symbols"),
        size(r"[^\p{Lu}]+").alias("n_upper"),
        size(r"[^!]+").alias("n_marks"),
    )
    # A window's hash and place share one long, so that a plain sort brings equal windows together.
    place = F.when(F.size("w") >= 3, F.sequence(F.lit(0), F.size("w") - 3)).otherwise(F.array().cast("array<int>"))
    window = lambda i: (F.get("w", i), F.get("w", i + 1), F.get("w", i + 2))
    sorted_ = base.withColumn(
        "s", F.sort_array(F.transform(place, lambda i: F.shiftleft(F.xxhash64(*window(i)), 30).bitwiseOR(i.cast("long"))))
    )
    hash_of = lambda x: F.shiftright(x, 30)
    likely = sorted_.withColumn(
        "s",
        F.filter("s", lambda x, k: hash_of(x).eqNullSafe(hash_of(F.get("s", k - 1))) | hash_of(x).eqNullSafe(hash_of(F.get("s", k + 1)))),
    )
    # The shortened hashes only propose; the words themselves decide.
    spelled = likely.withColumn(
        "s",
        F.sort_array(F.transform("s", lambda x: F.struct(
            F.concat_ws(" ", *window(x.bitwiseAND(F.lit((1 << 30) - 1)).cast("int"))).alias("t"),
            x.bitwiseAND(F.lit((1 << 30) - 1)).alias("i"),
        ))),
    )
    repeated = spelled.withColumn(
        "s",
        F.filter("s", lambda x, k: x["t"].eqNullSafe(F.get("s", k - 1)["t"]) | x["t"].eqNullSafe(F.get("s", k + 1)["t"])),
    )
    covered = F.array_distinct(F.flatten(F.transform("s", lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return repeated.select(
        *(F.col("row")[c].alias(c) for c in names),
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        "n_upper",
        "n_marks",
        F.size(F.filter("w", lambda x: x.rlike(r"^\p{L}+[.,;:!?]?$"))).cast("long").alias("n_plain_words"),
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """The rules, each a column over ``text_counts``."""
    words, c = F.greatest("n_words", F.lit(1)), F.col
    share = lambda name, of: c(name) / F.greatest(of, F.lit(1))
    return {
        "length": _vote(c("n_words") >= 100, c("n_words") < 20),
        "word_length": _vote((c("word_chars") / words).between(3, 9), ~(c("word_chars") / words).between(2, 15)),
        "symbols": _vote(share("n_symbols", words) < 0.02, share("n_symbols", words) > 0.2),
        "plain_words": _vote(c("n_plain_words") / words > 0.8, c("n_plain_words") / words < 0.6),
        "repeated_lines": _vote(share("n_dup_lines", c("n_lines")) < 0.1, share("n_dup_lines", c("n_lines")) > 0.3),
        "repeated_words": _vote(share("n_repeat_words", words) < 0.1, share("n_repeat_words", words) > 0.4),
        "upper_case": _vote(share("n_upper", c("word_chars")) < 0.2, share("n_upper", c("word_chars")) > 0.5),
        "exclamations": _vote(share("n_marks", words) < 0.1, share("n_marks", words) > 0.5),
    }


def fit_label_model(
    patterns: dict[tuple[int, ...], int], prior: float = 0.8, rounds: int = 100
) -> dict[tuple[int, ...], float]:
    """Posterior probability of "good" for each combination of votes.

    ``patterns`` counts documents per combination: at most 3 to the number of
    rules, whatever the corpus. Rules vote independently given the quality;
    ``prior`` and ``START`` are where the search begins, and every rule keeps a
    ``WEIGHT`` of ``START`` so that rare votes stay usable.
    """
    rules = len(next(iter(patterns), ()))
    total = sum(patterns.values())
    table = [{(side, v): p for side in START for v, p in START[side].items()} for _ in range(rules)]
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        changed = 0.0
        for p in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(t[True, v] / t[False, v]) for t, v in zip(table, p))
            new = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            changed = max(changed, abs(new - posterior.get(p, -1.0)))
            posterior[p] = new
        if changed < 1e-6:
            break
        weight = WEIGHT * total + 1
        good = sum(n * posterior[p] for p, n in patterns.items())
        prior = min(0.99, max(0.5, good / total))
        for side, mass in ((True, good), (False, total - good)):
            for i, t in enumerate(table):
                for v in (GOOD, ABSTAIN, BAD):
                    seen = sum(n * (posterior[p] if side else 1 - posterior[p]) for p, n in patterns.items() if p[i] == v)
                    t[side, v] = (seen + weight * START[side][v]) / (mass + weight)
    return posterior


def judge_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without its text, plus ``text_counts``, base_failed, probability and kept.

    ``base_failed`` marks texts under 50 words and texts more than half of
    whose words lie in repeated three-word windows; those are never kept. The
    rest is kept at a probability of ``threshold`` or more. Null and empty
    texts fail. Repeated rows are judged alike.
    Columns named like a result give way to it.
    """
    counts, _ = materialize(text_counts(docs, text_col), "text_counts")
    rules = votes()
    voted = counts.withColumn("votes", F.array(*rules.values()))
    patterns = {tuple(r.votes): r.n for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    known = [(list(p), q) for p, q in fit_label_model(patterns).items()]
    posterior = docs.sparkSession.createDataFrame(known, "votes array<int>, probability double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        voted.join(F.broadcast(posterior), "votes")  # at most 3 ** len(rules) rows
        .drop("votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("probability") >= threshold))
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, probability of good quality and the verdict for every document."""
    return judge_quality(read_table(spark, root, "documents", ["doc_id", "text"]))
