"""Score toxicity by weak supervision.

Terms (beginnings of words) that set known toxic texts apart are dealt into
lexicons, and each lexicon is a voter, as is the given label. A generative model estimates from their
votes how accurate every voter is, and how far voters merely repeat each other.
Its posterior labels train a linear classifier over the terms, which scores
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import LOWER
from quarry.llm.repeats import U64, counted
from quarry.sources.tables import read_table

LENGTHS = (4, 5, 6)  # bytes of a word's beginning; short words include what follows
TERMS = 600  # terms in all lexicons
PIECE = 1 << 20


def word_starts(text: bytes) -> np.ndarray:
    """Codes of all distinct word beginnings; equal codes mean equal bytes and length."""
    data = np.concatenate([[32], LOWER[np.frombuffer(text, np.uint8)], np.full(max(LENGTHS), 32)]).astype(np.uint8)
    codes = [np.zeros(0, U64)]
    letter = ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    starts = starts[starts + max(LENGTHS) <= len(data)]
    for part in np.array_split(starts, len(starts) // PIECE + 1):
        code = np.zeros(len(part), U64)
        for i in range(max(LENGTHS)):
            code = code << U64(8) | data[part + i].astype(U64)
            if i + 1 in LENGTHS:
                codes.append(counted(code | U64((i + 1) << 56))[0])
    return counted(np.concatenate(codes))[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted terms with the weights of a linear classifier; the last weight is the constant."""

    terms: np.ndarray
    weights: np.ndarray

    def present(self, text: bytes) -> np.ndarray:
        """Numbers of the terms that occur."""
        return np.flatnonzero(np.isin(self.terms, word_starts(text), assume_unique=True))

    def score(self, text: bytes) -> float:
        total = self.weights[self.present(text)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def label_model(votes: np.ndarray, prior: float, weight: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """Posterior probability of "toxic" from a matrix of 0/1 votes (texts by voters).

    Each voter has a hit rate on toxic and a false-alarm rate on other texts. A
    voter counts less the more its votes go with those of others beyond what the
    common label explains. ``weight`` (mean 1) says how many texts each row stands for.
    """
    weight = np.ones(len(votes)) if weight is None else weight
    posterior = np.clip(votes.mean(axis=1) * 2, 0.01, 0.99)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, other = weight * posterior, weight * (1 - posterior)
        hit = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        alarm = (other @ votes + 0.05) / (other.sum() + 1)
        rest = votes - np.outer(posterior, hit) - np.outer(1 - posterior, alarm)
        rest *= np.sqrt(weight)[:, None]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        linked = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        share = 1 / (1 + np.maximum(linked - 0.1, 0).sum(axis=0) - np.maximum(np.diag(linked) - 0.1, 0))
        odds = np.log(prior / (1 - prior)) + votes @ (share * np.log(hit / alarm)) + (1 - votes) @ (share * np.log((1 - hit) / (1 - alarm)))
        new = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def fit_linear(present: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression with a constant on weighted rows (mean 1), by accelerated gradient steps."""
    x = np.column_stack([present, np.ones(len(present))])
    step = 4 / (np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 / len(x) + 1e-3)
    w = before = np.zeros(x.shape[1])
    for i in range(rounds):
        ahead = w + i / (i + 3) * (w - before)
        slope = x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -40, 40))) - target)) / len(x) + 1e-4 * np.append(ahead[:-1], 0)
        before, w = w, ahead - step * slope
    return w


def _texts_of(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(toxic, text) of the sampled labels; at most a few thousand ids."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(labels), "id").select("toxic", "text")


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int) -> ToxicityModel | None:
    """Learn from at most ``sample`` toxic and ``sample`` other labelled texts, chosen by hashed id.

    The sampled texts are weighted so that both kinds have the shares they have
    among all labels of known texts: the same text scores alike in small and large tables.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    pick = lambda kind: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(sample)
    chosen = docs.sparkSession.createDataFrame(pick(1).union(pick(0)).distinct().toPandas(), "id long, toxic int")
    texts = _texts_of(docs, chosen, id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in (0, 1):
                found = [word_starts(t.as_buffer()) for k, t in zip(batch.column(0).to_pylist(), batch.column(1)) if k == kind and t.is_valid]
                if found:
                    code, n = counted(np.concatenate(found))
                    yield pa.record_batch([pa.array(code.view(np.int64)), pa.array(n), pa.array(np.full(len(n), kind))], names=["code", "n", "toxic"])

    sizes = {r.toxic: r.n for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return None
    in_toxic, in_other = F.sum(F.col("n") * F.col("toxic")), F.sum(F.col("n") * (1 - F.col("toxic")))
    per_code = texts.mapInArrow(count, "code long, n long, toxic long").groupBy("code").agg(in_toxic.alias("t"), in_other.alias("o"))
    lift = F.log((F.col("t") + 0.1) / (sizes[1] + 1)) - F.log((F.col("o") + 0.1) / (sizes[0] + 1))
    # In one toxic text of a hundred at least, and rare elsewhere: chance finds would add up in long texts.
    best = per_code.where((F.col("t") >= max(3, sizes[1] // 100)) & (lift > 2)).orderBy((F.col("t") * lift).desc(), "code").limit(TERMS).collect()
    if not best:
        return None
    terms = np.sort(np.array([r.code for r in best], np.int64).view(U64))
    blank = ToxicityModel(terms, np.zeros(len(terms) + 1))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blank.present(t.as_buffer() if t.is_valid else b"").tolist() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "terms"])

    rows = sorted(tuple(r) for r in texts.mapInArrow(look, "toxic int, terms array<long>").collect())
    present = np.zeros((len(rows), len(terms)))
    for i, (_, found) in enumerate(rows):
        present[i, found] = 1
    # Each lexicon takes every eighth term of one length.
    lexicon = (terms >> U64(56)).astype(np.int64) * 8 + np.arange(len(terms)) % 8
    voters = [present[:, lexicon == v].max(axis=1) for v in np.unique(lexicon)]
    votes = np.column_stack([*voters, [kind for kind, _ in rows]])  # the given label votes too
    usable = known.where(F.col("toxic").isin(0, 1)).distinct().join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    total = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    kinds = np.array([kind for kind, _ in rows])
    weight = np.where(kinds == 1, total.get(1, 0) / max(1, (kinds == 1).sum()), total.get(0, 0) / max(1, (kinds == 0).sum()))
    weight /= weight.mean()
    prior = np.clip(weight[kinds == 1].sum() / len(rows), 1e-6, 1 - 1e-6)
    posterior = label_model(votes, prior, weight)
    return ToxicityModel(terms, fit_linear(present, posterior, weight))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 4000
) -> DataFrame:
    """(id, score) for every row of ``docs``, learned from ``labels`` (id, label).

    ``sample`` bounds the toxic and the other texts learned from, not their shares. Null and empty
    texts get the score of a text without any term. Null labels are ignored;
    without both kinds of label every score is 0.
    """
    model = learn_toxicity(docs, labels, id_col, text_col, label_col, sample)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_buffer() if t.is_valid else b"") if model else 0.0 for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(step, "id long, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ids."""
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"], ~held_out)
    scored = score_toxicity(read_table(spark, root, "documents", ["doc_id", "text"]), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
