"""Score texts with a log-bilinear language model, learned from all training texts.

Words are counted over the whole corpus. The most frequent ones are symbols of their
own; all others share one symbol per word ending and are told apart by their counts, so
every word has a probability. The model predicts a symbol's vector as a weighted sum of the
vectors of the words before it. It learns by telling true next symbols from noise, which
needs no sum over all symbols: tasks train on their own documents and the results are
averaged, over rounds that each use twice as many documents as the one before. Scores are
normalised: one matrix product gives the weights of all symbols at many places at once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

SYMBOLS = 512  # end of text, frequent words, and endings of all other words
ENDINGS = 256
END, PAD = 0, SYMBOLS  # PAD stands before every text and means nothing
REACH = 8  # words that a prediction looks back on
WIDTH = 16  # numbers in a symbol's vector
KNOWN = 1 << 17  # most words whose counts every task holds; the others are looked up by a join
HELD = 1 << 18  # distinct words that a task counts before it passes them on
TEXT_BYTES = 4 << 20  # text encoded at a time
SMOOTH = 0.1  # added to every count

BATCH = 512  # places that one training step, or one matrix product, covers
NOISE = 64  # noise symbols per step
RATE = 0.1
ROUNDS = 4
AVERAGED = 64  # models that may reach the driver in a round


def words_of(text: pa.Scalar) -> list[bytes]:
    """Words between ASCII white space; only A-Z are lower-cased. Null has none."""
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


# ------------------------------------------------------------------------ counts


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over the one column of ``texts``; the empty word counts the texts' ends."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words_of(text))
                if len(held) > HELD:
                    yield rows(held)
                    held = Counter()
            held[b""] += batch.num_rows
        if held:
            yield rows(held)

    def rows(held: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.binary()), pa.array(map(ending, held), pa.int32()), pa.array(held.values(), pa.int64())]
        return pa.record_batch(columns, names=["word", "ending", "n"])

    counted = texts.mapInArrow(step, "word binary, ending int, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the corpus, and of its frequent words one by one.

    ``least`` is the count from which words are held in ``number``, which gives their
    place in ``symbol`` (their symbol) and ``log_count``. ``log_share`` is, for every
    symbol, the logarithm of what its words' counts add up to, smoothed; ``frequency``
    counts how often each symbol occurs. All logarithms are decimal.
    """

    tokens: int
    distinct: int
    least: int
    number: dict[bytes, int]
    symbol: np.ndarray
    log_count: np.ndarray
    log_share: np.ndarray
    frequency: np.ndarray


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect at most ``KNOWN`` words, and totals of the rest by ending."""
    level = F.floor(F.log2("n") * 16).alias("level")
    levels = counts.groupBy(level).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("level"))
    room, least = KNOWN, np.iinfo(np.int64).max
    for row in levels.collect():  # a row for each sixteenth of a doubling
        room -= row.words
        if room < 0:
            break
        least = row.least
    held = sorted(((-r.n, bytes(r.word), r.ending) for r in counts.where(F.col("n") >= least).collect()))
    ends = -sum(n for n, w, _ in held if not w)
    held = [h for h in held if h[1]]
    alone = held[: SYMBOLS - 1 - ENDINGS]
    frequency, kinds = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    frequency[END] = ends or sum(r.n for r in counts.where(F.length("word") == 0).collect())
    frequency[1 : len(alone) + 1] = [-n for n, _, _ in alone]
    for row in counts.where(F.length("word") > 0).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        frequency[SYMBOLS - ENDINGS + row.ending], kinds[SYMBOLS - ENDINGS + row.ending] = row.n, row.words
    for n, _, e in alone:
        frequency[SYMBOLS - ENDINGS + e] += n
        kinds[SYMBOLS - ENDINGS + e] -= 1
    log_share = np.log10(frequency + SMOOTH * (kinds + 1))
    log_share[: SYMBOLS - ENDINGS] = 0
    symbol = np.array([i + 1 if i < len(alone) else SYMBOLS - ENDINGS + e for i, (_, _, e) in enumerate(held)], np.int64)
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    return Vocabulary(
        total.n or 0, total.words, int(least), {w: i for i, (_, w, _) in enumerate(held)}, symbol,
        np.log10(np.array([-n for n, _, _ in held]) + SMOOTH), log_share, frequency,
    )


# ------------------------------------------------------------------------- model


@dataclass(frozen=True)
class Model:
    """Vectors of the words looked back on and of those predicted, weights by distance, and biases."""

    seen: np.ndarray
    wanted: np.ndarray
    reach: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.seen.ravel(), self.wanted.ravel(), self.reach.ravel(), self.bias])

    def filled(self, flat: np.ndarray) -> Model:
        parts = np.split(flat.astype(np.float32), np.cumsum([self.seen.size, self.wanted.size, self.reach.size]))
        return Model(*(p.reshape(old.shape) for p, old in zip(parts, (self.seen, self.wanted, self.reach, self.bias))))

    def expected(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the symbols in ``stream``, and the vector expected at each place."""
        seen = self.seen[stream]
        expected = np.zeros_like(seen)
        for back in range(1, REACH + 1):
            expected[back:] += self.reach[back - 1] * seen[:-back]
        return seen, expected

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Decimal log-probability of every symbol in ``stream``, given those before; 0 for PAD."""
        known, one = stream != PAD, np.ones((len(stream), 1), np.float32)
        expected, wanted = np.hstack([self.expected(stream)[1], one]), np.vstack([self.wanted.T, self.bias])
        result, every = np.zeros(len(stream)), np.ones(SYMBOLS, np.float32)
        for a in range(0, len(stream), BATCH):
            weight = expected[a : a + BATCH] @ wanted
            own = weight[np.arange(len(weight)), np.minimum(stream[a : a + BATCH], SYMBOLS - 1)]
            total = np.exp(weight, out=weight) @ every
            if not (np.isfinite(total) & (total > 1e-30)).all():  # weights beyond the range of single precision
                weight = (expected[a : a + BATCH] @ wanted).astype(np.float64)
                most = weight.max(axis=1)
                own, total = own - most, np.exp(weight - most[:, None]).sum(axis=1)
            result[a : a + BATCH] = own - np.log(total)
        return np.where(known, result / np.log(10), 0)


def untrained(vocabulary: Vocabulary) -> Model:
    """A model that predicts every symbol by how often it occurs."""
    seen = np.random.default_rng(0).standard_normal((SYMBOLS + 1, WIDTH)) / 10
    seen[PAD] = 0
    share = (vocabulary.frequency + 0.5) / (vocabulary.frequency + 0.5).sum()
    arrays = seen, np.zeros((SYMBOLS, WIDTH)), np.full((REACH, WIDTH), REACH**-0.5), np.log(share)
    return Model(*(a.astype(np.float32) for a in arrays))


class Trainer:
    """Noise-contrastive steps on a model, with step sizes that shrink as gradients add up."""

    def __init__(self, model: Model, frequency: np.ndarray, seed: int):
        self.model = Model(*(a.copy() for a in (model.seen, model.wanted, model.reach, model.bias)))
        self.noise = np.log((frequency + 0.5) / (frequency + 0.5).sum()).astype(np.float32)
        self.chances = np.cumsum(np.exp(self.noise, dtype=np.float64))
        self.rng = np.random.default_rng(seed)
        shapes = (SYMBOLS + 1, 1), (SYMBOLS, 1), (REACH, WIDTH), SYMBOLS
        self.past = Model(*(np.full(shape, 1e-8, np.float32) for shape in shapes))

    def learn(self, stream: np.ndarray) -> None:
        """One pass over ``stream``, its pieces in random order."""
        for a in self.rng.permutation(np.arange(0, len(stream), BATCH)):
            self.step(stream[max(0, a - REACH) : a + BATCH], min(a, REACH))

    def step(self, stream: np.ndarray, skip: int) -> None:
        """Tell the true symbols of ``stream`` from noise; the first ``skip`` only give context."""
        m, true = self.model, np.minimum(stream, SYMBOLS - 1)
        counts = (stream != PAD).astype(np.float32)
        counts[:skip] = 0
        seen, expected = m.expected(stream)
        noise = np.minimum(np.searchsorted(self.chances, self.rng.random(NOISE)), SYMBOLS - 1)
        offset = self.noise + np.float32(np.log(NOISE))
        of = lambda x: 1 / (1 + np.exp(np.minimum(-x, 60)))
        wanted = m.wanted[true]
        missed = counts * (of(np.einsum("ij,ij->i", expected, wanted) + (m.bias - offset)[true]) - 1)
        fooled = counts[:, None] * of(expected @ m.wanted[noise].T + (m.bias - offset)[noise])

        pull = missed[:, None] * wanted + fooled @ m.wanted[noise]
        back, reach = np.zeros_like(seen), np.empty_like(m.reach)
        for i in range(1, REACH + 1):
            back[:-i] += m.reach[i - 1] * pull[i:]
            reach[i - 1] = np.einsum("ij,ij->j", seen[:-i], pull[i:])
        both = np.append(true, noise)
        self._adjust(m.wanted, self.past.wanted, both, np.vstack([missed[:, None] * expected, fooled.T @ expected]))
        self._adjust(m.seen, self.past.seen, stream, np.where(stream[:, None] == PAD, 0, back))
        bias = np.bincount(both, np.append(missed, fooled.sum(axis=0)), SYMBOLS)
        for value, gradient, past, rate in ((m.reach, reach, self.past.reach, RATE / 10), (m.bias, bias, self.past.bias, RATE)):
            past += gradient**2
            value -= rate * gradient / np.sqrt(past)

    @staticmethod
    def _adjust(vectors: np.ndarray, past: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Move the named rows of ``vectors``, each against the sum of its gradients."""
        width = vectors.shape[1]
        at = (rows[:, None] * width + np.arange(width)).ravel()
        total = np.bincount(at, gradient.ravel(), vectors.size).reshape(vectors.shape)
        rows = np.flatnonzero(np.bincount(rows, minlength=len(vectors)))
        gradient = total[rows].astype(np.float32)
        past[rows] += np.einsum("ij,ij->i", gradient, gradient)[:, None] / width
        vectors[rows] -= RATE * gradient / np.sqrt(past[rows])


# ------------------------------------------------------------- work over all texts

ENCODED = (
    "id {0}, training boolean, symbols binary, n_tokens long, n_known long, log_counts double, log_within double, "
    "rare array<struct<word: binary, n: long>>"
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` (id, text, training) as symbols, with what their frequent words add to the scores.

    ``rare`` lists the words whose counts are still to be looked up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # at most KNOWN words

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)]) // TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield encoded(batch.slice(a, b - a), shared.value)

    def encoded(batch: pa.RecordBatch, v: Vocabulary) -> pa.RecordBatch:
        texts = [words_of(t) for t in batch.column(1)]
        columns: list[list] = [[] for _ in range(5)]
        rare_words, rare_counts, rare_ends = [], [], [0]
        end_count = float(np.log10(v.frequency[END] + SMOOTH))
        for words in texts:
            at = np.fromiter(map(v.number.get, words, repeat(-1)), np.int64, len(words))
            unknown = np.flatnonzero(at < 0)
            known = at[at >= 0]
            symbols = np.full(len(words) + 1, END, np.uint16)
            symbols[:-1][at >= 0] = v.symbol[known]
            strange = [words[i] for i in unknown]
            symbols[unknown] = [SYMBOLS - ENDINGS + ending(w) for w in strange]
            counted = Counter(strange)
            rare_words += counted
            rare_counts += counted.values()
            rare_ends.append(len(rare_words))
            shared_symbol = v.symbol[known] >= SYMBOLS - ENDINGS
            values = (
                symbols.tobytes(), len(symbols), len(known) + (v.frequency[END] > 0),
                v.log_count[known].sum() + end_count, v.log_count[known][shared_symbol].sum() - v.log_share[symbols].sum(),
            )
            for column, value in zip(columns, values):
                column.append(value)
        entries = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_counts, pa.int64())], ["word", "n"])
        types = pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        rare = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), entries)
        names = ["id", "training", "symbols", "n_tokens", "n_known", "log_counts", "log_within", "rare"]
        return pa.record_batch([batch.column(0), batch.column(2), *arrays, rare], names=names)

    return docs.mapInArrow(step, ENCODED.format(docs.schema["id"].dataType.simpleString()))


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one stream, each after ``REACH`` pads, and where each begins."""
    starts = np.cumsum([0, *(len(t) + REACH for t in texts)])
    stream = np.full(starts[-1], PAD, np.int64)
    for start, text in zip(starts, texts):
        stream[start + REACH : start + REACH + len(text)] = text
    return stream, starts[:-1]


def streams(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of up to a few hundred texts with their symbols laid out."""
    for batch in batches:
        size = np.cumsum([len(s.as_buffer()) for s in batch.column(column)]) // (TEXT_BYTES // 8)
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, *laid_out([np.frombuffer(s.as_buffer(), np.uint16) for s in part.column(column)])


def train(encoded: DataFrame, vocabulary: Vocabulary) -> Model:
    """Train on all encoded training texts, each in one of ``ROUNDS`` rounds."""
    model, frequency = untrained(vocabulary), vocabulary.frequency
    deal = F.pmod(F.xxhash64("row"), F.lit(2**ROUNDS - 1))

    for round_ in range(ROUNDS):
        flat = model.flat()

        def learned(batches: Iterator[pa.RecordBatch], model: Model = model, seed: int = round_) -> Iterator[pa.RecordBatch]:
            trainer, places = Trainer(model, frequency, seed), 0
            for _, stream, _ in streams(batches, 0):
                trainer.learn(stream)
                places += int((stream != PAD).sum())
            if places:
                yield weighted(trainer.model.flat().astype(np.float64) * places, places)

        def weighted(total: np.ndarray, places: int) -> pa.RecordBatch:
            return pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([places])], names=["total", "places"])

        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, places = 0, 0
            for batch in batches:
                for one, n in zip(batch.column(0), batch.column(1)):
                    total, places = total + np.frombuffer(one.as_buffer()), places + n.as_py()
            if places:
                yield weighted(total, places)

        own = encoded.where(F.col("training") & deal.between(2**round_ - 1, 2 ** (round_ + 1) - 2)).select("symbols")
        schema = "total binary, places long"
        parts = own.mapInArrow(learned, schema).repartition(AVERAGED).mapInArrow(merged, schema).collect()
        if parts:
            flat = sum(np.frombuffer(p.total) for p in parts) / sum(p.places for p in parts)
        model = model.filled(flat)
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, training, n_tokens, n_known, train_tokens, base_score, score): one row for every row of ``docs``.

    Both scores are decimal log-probabilities of the whole text and its end: ``score``
    by the model, ``base_score`` by smoothed word counts alone. Counts and model come from
    the rows where ``training`` holds (null: it doesn't). ``n_known`` counts the tokens that
    occur in training texts. Null and empty texts consist of their end only; repeated rows count and are
    scored each. Other columns are not looked at. Without training texts all words are alike.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    counts, _ = materialize(count_words(texts.where("training").select("text")), "word_counts")
    vocabulary = learn_vocabulary(counts)
    encoded, _ = materialize(encode(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded_texts")
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded, vocabulary))  # fixed size

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stream, starts in streams(batches, 1):
            sums = np.add.reduceat(shared.value.log_probabilities(stream), starts)
            yield pa.record_batch([batch.column(0), pa.array(sums)], names=["row", "by_model"])

    rare = encoded.select("row", F.inline("rare")).join(counts.where(F.col("n") < vocabulary.least).select("word", F.col("n").alias("c")), "word", "left")
    looked_up = rare.groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + SMOOTH)).alias("rare_counts"),
        F.sum(F.when(F.col("c") > 0, F.col("n"))).alias("rare_known"),
    )
    modelled = encoded.select("row", "symbols").mapInArrow(step, "row long, by_model double")
    whole = encoded.drop("symbols", "rare").join(modelled, "row").join(looked_up, "row", "left")
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    per_token = float(np.log10(vocabulary.tokens + SMOOTH * (vocabulary.distinct + 1)))
    return whole.select(
        F.col("id").alias(id_col),
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_counts - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("by_model") + F.col("log_within") + rare_counts).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability, by counts and by a model of nine tenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, root, "documents", ["doc_id", "text"]), ~held_out)
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
