"""Find stretches of text that repeat themselves: the same words again and again.

Documents are searched at dyadic scales. At each scale the text is cut into
blocks, and every block is looked up in the window that follows it: the squared
differences between block and window, summed at every distance, come from one
convolution, computed exactly with a number-theoretic transform. Where the sum is
zero the block occurs again, and the distance seeds an extension word by word, which
also settles what the transform's modulus left open. A stretch with period q holds
q words in a row twice, so some whole block of about half that length lies in it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = 65537  # 2^16 + 1: has roots of unity for every transform length up to 2^16
GENERATOR = 3
LONGEST = 1 << 14  # words in the longest block; its transform is four times as long
TILE = 1 << 15  # words searched at a time: the arrays stay in the processor's cache
TEXT_BYTES = 4 << 20  # text searched by one call


def _reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, between minus and plus half of it; exact below 2^52."""
    turns = x * (1 / PRIME)
    np.rint(turns, out=turns)
    turns *= PRIME
    x -= turns
    return x


@lru_cache(maxsize=None)
def _roots(size: int, inverse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the two steps of a transform of ``size``, and the factors between them."""
    rows = 1 if size <= 128 else 1 << (size.bit_length() - 1) // 2
    columns = size // rows
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    power = np.empty(size)
    power[0] = 1
    for i in range(1, size):
        power[i] = power[i - 1] * root % PRIME
    power = _reduce(power)
    a, b = np.arange(rows), np.arange(columns)
    return power[np.outer(a, a) * columns % size], power[np.outer(a, b) % size], power[np.outer(b, b) * rows % size]


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row of ``x``, as (row, k1, k2)."""
    first, between, second = _roots(x.shape[1], False)
    x = x.reshape(len(x), len(first), len(second))
    if len(first) > 1:
        x = _reduce(_reduce(first @ x) * between)
    return _reduce((x.reshape(-1, len(second)) @ second).reshape(x.shape))


def inverse(x: np.ndarray) -> np.ndarray:
    """What ``transform`` was applied to, times the length of a row."""
    first, between, second = _roots(x.shape[1] * x.shape[2], True)
    x = _reduce((x.reshape(-1, len(second)) @ second).reshape(x.shape))
    if len(first) > 1:
        x = _reduce(first @ _reduce(x * between))
    return x.reshape(len(x), -1)


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo the prime, of each block at every place of its window.

    Both hold numbers up to half the prime. The result has one column for each
    place at which the block lies wholly within the window.
    """
    length, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((2, len(blocks), size))
    padded[0, :, :length] = blocks[:, ::-1]
    padded[1, :, : windows.shape[1]] = windows
    cross = inverse(_reduce(transform(padded[0]) * transform(padded[1])))[:, length - 1 : length - 1 + places]
    squares = np.zeros((len(windows), windows.shape[1] + 1))
    np.cumsum(windows * windows, axis=1, out=squares[:, 1:])
    alone = squares[:, length:] - squares[:, :places] + (blocks * blocks).sum(axis=1, keepdims=True)
    return _reduce(_reduce(alone) - cross * (2 * pow(size, -1, PRIME) % PRIME))


@dataclass(frozen=True)
class Scale:
    """Blocks of ``block`` words, one every ``step`` words, sought ``near`` to ``far`` words on."""

    block: int
    step: int
    near: int
    far: int


def scales(longest: int, least: int) -> Iterator[Scale]:
    """Scales that together meet every run of ``least`` words or more in texts of up to ``longest``.

    A run of length n and period q has n - q places from which the word q further
    on is the same; these hold a whole block if they are at least block + step - 1.
    """
    block = 1
    while 3 * block - 1 <= least // 2:
        block *= 2
    if block > 1:
        yield Scale(block, block // 2, 1, 2 * block - 2)
    while 2 * (2 * block - 1) <= longest:
        yield Scale(min(block, LONGEST), block, 2 * block - 1, 4 * block - 2)
        block *= 2


def _seeds(numbers: np.ndarray, ends: np.ndarray, scale: Scale) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) at which a block seems to occur again within its document.

    ``ends`` gives, for every word, where its document ends.
    """
    starts = np.arange(0, len(numbers) - scale.block - scale.near + 1, scale.step)
    starts = starts[starts + scale.near + scale.block <= ends[starts]]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    reach = 3 * scale.block  # distances covered by one transform of four blocks' length
    for near in range(scale.near, scale.far + 1, reach):
        places = min(reach, scale.far + 1 - near)
        width = places + scale.block - 1
        padded = np.concatenate([numbers, np.zeros(near + width)])
        views = np.lib.stride_tricks.sliding_window_view
        blocks, windows = views(padded, scale.block), views(padded, width)
        inside = starts[starts + near + scale.block <= ends[starts]]
        rows = max(1, TILE // scale.block)
        for part in (inside[i : i + rows] for i in range(0, len(inside), rows)):
            row, place = np.nonzero(mismatches(blocks[part], windows[part + near]) == 0)
            found.append((part[row], place + near))
    position, distance = map(np.concatenate, zip(*found))
    whole = position + distance + scale.block <= ends[position]
    return position[whole], distance[whole]


def _same_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their beginnings on."""
    done, size = 0, 64
    while done < len(a):
        differs = a[done : done + size] != b[done : done + size]
        at = int(differs.argmax())
        if differs[at]:
            return done + at
        done, size = done + size, size * 2
    return len(a)


def find_runs(words: np.ndarray, lengths: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of texts laid end to end, by start, end.

    ``words`` holds a number for each word, equal for equal words, and ``lengths``
    the words of each text. A run is a stretch of one text whose words ``period``
    apart are equal, at least ``least`` words and two periods long, that no
    neighbouring word extends; its period is the smallest it has.
    """
    last = np.cumsum(lengths)
    ends, begins = np.repeat(last, lengths), np.repeat(last - lengths, lengths)
    # Scrambled, so that sums of squares vanish by chance once in PRIME times.
    numbers = _reduce((words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.float64))
    known_end, known_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    runs: dict[tuple[int, int], int] = {}
    for scale in scales(int(lengths.max(initial=0)), least):
        position, distance = _seeds(numbers, ends, scale)
        new = words[position] == words[position + distance]
        new &= (known_end[position] < position + distance + scale.block) | (distance % known_period[position] > 0)
        position, distance = position[new], distance[new]
        order = np.lexsort([position, distance])
        for at, period in zip(position[order].tolist(), distance[order].tolist()):
            if known_end[at] >= at + period + scale.block and period % known_period[at] == 0:
                continue
            begin, end = int(begins[at]), int(ends[at])
            right = at + _same_for(words[at : end - period], words[at + period : end])
            left = at - _same_for(words[begin:at][::-1], words[begin + period : at + period][::-1])
            if right + period - left >= max(least, 2 * period):
                known_end[left : right + period], known_period[left : right + period] = right + period, period
                runs[left, right + period] = min(period, runs.get((left, right + period), period))
    return [(start, end, period) for (start, end), period in sorted(runs.items())]


RUN_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, runs_sha256 string, collapsed_sha256 string"
)


def _describe(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple[list[dict], str, bytes]:
    """A text's runs, their digest, and the text with every run cut to its first period."""
    listed = b"".join(b"%d,%d,%d\n" % r for r in runs)
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return [dict(zip(("start", "length", "period"), r)) for r in runs], hashlib.sha256(listed).hexdigest(), b" ".join(words)


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12, keep_text: bool = False
) -> DataFrame:
    """(id, runs, runs_sha256, collapsed_sha256[, collapsed]): one row for every row of ``docs``.

    ``runs`` lists a text's runs of ``least`` words or more by start, then period;
    words are separated by ASCII white space. ``runs_sha256`` digests them as lines
    ``start,length,period``. ``collapsed`` is the text with each run cut to its first
    period, words joined by single spaces. Null and empty texts have no runs and
    collapse to nothing. Other columns of ``docs`` are not looked at; repeated rows
    get a result each.
    """
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {RUN_SCHEMA}" + ", collapsed string" * keep_text

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            turn = np.cumsum([len(t) for t in texts]) // TEXT_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(turn)) + 1):
                if len(part):
                    yield described(batch.column(0).slice(part[0], len(part)), [texts[i].split() for i in part])

    def described(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts], np.int64)
        number = defaultdict(count().__next__)
        words = np.fromiter((number[w] for t in texts for w in t), np.int64, lengths.sum())
        first = np.cumsum(lengths) - lengths
        own = defaultdict(list)
        for start, end, period in find_runs(words, lengths, least):
            text = int(np.searchsorted(first, start, "right")) - 1
            own[text].append((int(start - first[text]), end - start, period))
        rows = [_describe(t, sorted(own[i], key=lambda r: (r[0], r[2])) if i in own else []) for i, t in enumerate(texts)]
        runs, digests, collapsed = zip(*rows)
        kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
        columns = [ids, pa.array(runs, kind), pa.array(digests), pa.array([hashlib.sha256(c).hexdigest() for c in collapsed])]
        names = ["id", "runs", "runs_sha256", "collapsed_sha256"]
        if keep_text:
            columns.append(pa.array([c.decode(errors="replace") for c in collapsed]))
            names.append("collapsed")
        return pa.record_batch(columns, names=names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(step, schema).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = periodic_runs(docs, id_col, text_col)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    length, period = F.col("best.length"), -F.col("best.p")
    return found.withColumn("best", best).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * best.length div -best.p").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
