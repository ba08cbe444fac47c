"""Identify languages with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier per bit, over
hashed byte n-grams of the whole text, predicts whether it is set. The language
whose codeword loses least against the predicted margins wins, so single wrong
bits are corrected; a narrow win is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

GRAMS = 2048  # hashed n-gram counts per text
PIECE = 1 << 18  # bytes counted at a time
LETTER = re.compile(r"[^\W\d_]")
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def gram_profile(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte sequences, of length one."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    counts = np.zeros(GRAMS)
    for a in range(0, len(data), PIECE):
        x = data[a : a + PIECE + 2].astype(np.uint32)
        two = x[:-1] << np.uint32(8) | x[1:]
        three = two[:-1] << np.uint32(8) | x[2:]
        for code in (two, three | np.uint32(1 << 24)):
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=GRAMS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (+1/-1, one row per language), bit classifiers and the bits' weights."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language number, its share of the belief, and the runner-up's share."""
        margins = np.column_stack([profiles, np.ones(len(profiles))]) @ self.weights
        loss = (self.trust * np.log1p(np.exp(-4 * self.code[None] * margins[:, None]))).sum(axis=2)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        order = np.argsort(-belief, axis=1, kind="stable")
        ranked = np.take_along_axis(belief, order, axis=1)
        second = ranked[:, 1] if belief.shape[1] > 1 else np.zeros(len(ranked))
        return order[:, 0], ranked[:, 0], second


def codewords(languages: int) -> np.ndarray:
    """Of many random codes, the one whose closest codewords are furthest apart."""
    bits = max(7, 6 * int(np.ceil(np.log2(max(languages, 2)))))
    rng = np.random.default_rng(0)
    best, apart = np.ones((languages, bits)), -1
    for _ in range(200 if languages > 1 else 0):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1  # a bit that all share tells nothing
        least = int(((bits - code @ code.T) / 2 + bits * np.eye(languages)).min())
        if least > apart:
            best, apart = code, least
    return best


def fit_languages(profiles: np.ndarray, labels: list[str]) -> LanguageModel:
    """Ridge regression for every bit; a bit counts by how well it fits."""
    languages = tuple(sorted(set(labels)))
    code = codewords(len(languages))
    target = code[[languages.index(x) for x in labels]]
    x = np.column_stack([profiles, np.ones(len(profiles))]).astype(np.float64)
    share = np.array([1 / labels.count(x) for x in languages])[[languages.index(x) for x in labels]]
    weighted = x * share[:, None]
    weights = np.linalg.solve(x.T @ weighted + 1e-3 * len(languages) * np.eye(x.shape[1]), weighted.T @ target)
    right = ((x @ weights > 0) == (target > 0)).mean(axis=0)
    return LanguageModel(languages, code, weights, np.log(np.clip(right, 0.55, 0.999) / (1 - np.clip(right, 0.55, 0.999))) / 3)


def learn_languages(docs: DataFrame, id_col: str, text_col: str, lang_col: str, sample: int) -> LanguageModel | None:
    """Fit on at most ``sample`` texts per language, the first in a hashed order of their ids.

    Of a frequent language, only ids with a small enough hash are put in order, so
    no task ranks a whole language and only the chosen texts are ever moved.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 40)).alias("place")
    ids = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), place)
    sizes = ids.groupBy("lang").agg(F.count("*").alias("n"))
    early = F.col("place") * F.col("n").cast("double") < 4.0 * sample * (1 << 40)
    first = Window.partitionBy("lang").orderBy("place", "id")
    ranked = ids.join(F.broadcast(sizes), "lang").where(early).withColumn("nth", F.row_number().over(first))
    chosen = ranked.where(F.col("nth") <= sample).select(F.col("id").alias(id_col)).distinct()
    texts = labelled.join(F.broadcast(chosen), id_col, "left_semi")  # at most ``sample`` ids a language

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [gram_profile(t.as_buffer()).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(profiles, pa.binary())], names=["lang", "profile"])

    rows = texts.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).mapInArrow(step, "lang string, profile binary").collect()
    if not rows:
        return None
    rows.sort()
    return fit_languages(np.stack([np.frombuffer(r.profile, np.float32) for r in rows]), [r.lang for r in rows])


def identify_languages(
    docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample: int = 500, margin: float = 0.2,
) -> DataFrame:
    """(id, lang_pred, score, ambiguous) for every row; the classifiers learn from rows where ``labelled`` holds.

    ``sample`` bounds the texts learned from per language. Texts that are null
    or hold no letter are ``und`` with score 0, as is everything if no row is
    labelled. ``ambiguous`` marks winners less than ``margin`` ahead.
    """
    model = learn_languages(docs.where(labelled), id_col, text_col, lang_col, sample)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part.column(1)
                known = [i for i, t in enumerate(texts) if model and t.is_valid and _has_letter(t.as_buffer())]
                names, scores, unclear = ["und"] * len(texts), [0.0] * len(texts), [False] * len(texts)
                if known:
                    found = model.decode(np.stack([gram_profile(texts[i].as_buffer()) for i in known]))
                    for i, language, score, second in zip(known, *found):
                        names[i], scores[i], unclear[i] = model.languages[language], float(score), bool(score - second < margin)
                yield pa.record_batch([part.column(0), pa.array(names), pa.array(scores, pa.float64()), pa.array(unclear)], names=["id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(step, "id long, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)


def _has_letter(text: pa.Buffer) -> bool:
    data = memoryview(text)
    return any(LETTER.search(bytes(data[a : a + 4096]).decode(errors="ignore")) for a in range(0, len(data), 4093))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
