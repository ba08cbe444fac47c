"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints are searched with vantage points. The 64 bits are cut into
slices, each with a vantage point of its own; a fingerprint's shard is the list
of its distances to them. Distances on separate slices add up to the whole
Hamming distance, so by the triangle inequality two fingerprints at ``most``
bits lie in shards whose distance lists differ by ``most`` in total. Each
fingerprint is stored in its own shard and queried in those overlapping
neighbours. A crowded shard is searched through a vantage-point tree of its
own members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

BLOCK = 1 << 21  # fingerprint pairs compared at a time
SHARD = 1000  # fingerprints a shard should hold
PACK = 200_000  # rows of neighbouring shards searched by one call


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the hashes of all word shingles, as a signed number."""
    words = bytes(text).lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    cuts = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, count // 4096 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(doc, print): one fingerprint per row of ``docs``."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(b.as_buffer() or b"" if b.is_valid else b"", shingle) for b in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(made, pa.int64())], names=["doc", "print"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string"))
    return texts.mapInArrow(step, "doc long, print long")


# ------------------------------------------------------------------- search


def slices_for(n: int) -> int:
    """The fewest slices at which a shard of evenly spread fingerprints holds ``SHARD``."""
    for k in range(1, 9):
        width = 64 // k
        if n * (math.comb(2 * width, width) / 4**width) ** k <= SHARD:
            return k
    return 9


def _vantage_key(print_: Column, slices: int) -> Column:
    """Distances to the slices' vantage points, seven bits each, with room for the offsets."""
    cuts = [64 * i // slices for i in range(slices + 1)]
    key = F.lit(0).cast("long")
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        mask = ((1 << b) - (1 << a)) & ((1 << 64) - 1)
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        point = signed(0x5DEECE66D1CE4E5B & mask)
        distance = F.bit_count(print_.bitwiseXOR(F.lit(point)).bitwiseAND(F.lit(signed(mask))))
        key = key + F.shiftleft((distance + 2).cast("long"), 7 * i)
    return key


def _neighbours(slices: int, most: int) -> list[int]:
    """Offsets from a shard to itself and half of its overlapping neighbours; the other half look here."""
    found = {(0,) * slices}
    for _ in range(most):
        found |= {d[:i] + (d[i] + s,) + d[i + 1 :] for d in found for i in range(slices) for s in (-1, 1)}
    return [sum(x << (7 * i) for i, x in enumerate(d)) for d in sorted(found) if d >= (0,) * slices]


def close_pairs(stored: np.ndarray, asking: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (stored, asking) at ``most`` differing bits, through a vantage-point tree."""
    todo = [(np.arange(len(stored)), np.arange(len(asking)))]
    while todo:
        s, a = todo.pop()
        if not len(s) or not len(a):
            continue
        if len(s) * len(a) > BLOCK and len(s) > 64:
            point = stored[s[len(s) // 2]]
            ds, da = np.bitwise_count(stored[s] ^ point), np.bitwise_count(asking[a] ^ point).astype(np.int16)
            middle = int(np.median(ds))
            inner = ds <= middle
            if inner.all():
                middle -= 1
                inner = ds <= middle
            if inner.any():
                todo.append((s[inner], a[da <= middle + most]))
                todo.append((s[~inner], a[da > middle - most]))
                continue
        for part in np.array_split(a, len(s) * len(a) // BLOCK + 1):
            i, j = np.nonzero(np.bitwise_count(stored[s][:, None] ^ asking[part][None, :]) <= most)
            yield s[i], part[j]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every link, and all that share their labels, the smallest label."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        for end in (a, b):
            np.minimum.at(label, label[end], low)
        while (label[label] != label).any():
            label = label[label]


def _link_step(most: int):
    def step(table: pa.Table) -> pa.Table:
        shard, own, prints = (table[c].to_numpy() for c in ("shard", "own", "print"))
        order = np.lexsort((prints, shard))
        shard, own, prints = shard[order], own[order], prints[order]
        out = [np.zeros((2, 0), np.int64)]
        for begin, end in zip(*(lambda c: (c[:-1], c[1:]))(np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard)))):
            here, stored = prints[begin:end], np.flatnonzero(own[begin:end])
            label = np.arange(end - begin)
            for i, j in close_pairs(here[stored].view(np.uint64), here.view(np.uint64), most):
                i = stored[i]
                apart = i != j
                label = join_labels(label, i[apart], j[apart])
            linked = np.flatnonzero(label != np.arange(len(label)))
            out.append(np.stack([here[linked], here[label[linked]]]))
        a, b = np.concatenate(out, axis=1)
        return pa.table({"a": a, "b": b})

    return step


def link_fingerprints(prints: DataFrame, n: int, most: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``most`` bits or less, without listing every pair.

    ``prints`` holds ``n`` distinct values in column ``print``. Each shard
    reports a spanning tree of what it finds connected.
    """
    slices = slices_for(n)
    key = _vantage_key(F.col("print"), slices)
    offsets = _neighbours(slices, most)
    calls = n * len(offsets) // PACK + 1
    visits = prints.select("print", key.alias("home"), F.explode(F.array(*map(F.lit, offsets))).alias("offset")).select(
        "print", (F.col("home") + F.col("offset")).alias("shard"), (F.col("offset") == 0).alias("own")
    )
    packed = visits.withColumn("call", F.pmod(F.xxhash64("shard"), F.lit(calls)))
    return packed.groupBy("call").applyInArrow(_link_step(most), "a long, b long").where("a != b").distinct()


# --------------------------------------------------------------- components


def connected(links: DataFrame) -> DataFrame | None:
    """(node, root): nodes of one connected component share their root; None without links.

    Each round, every node follows its neighbour (or itself) that is smallest
    in a freshly hashed order, and the links move along. That merges a constant
    share of the nodes whatever the graph's shape, so the tables shrink from
    round to round.
    """
    followed: list[DataFrame] = []
    while True:
        links, _ = materialize(links, "links")
        if links.isEmpty():
            break
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(followed)), F.col(c)).alias("rank"), F.col(c).alias("node"))
        ends = links.select(F.col("a").alias("node"), rank("b").alias("other")).union(links.select(F.col("b").alias("node"), rank("a").alias("other")))
        moves = ends.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least(rank("node"), F.col("other"))["node"].alias("root"))
        moves, _ = materialize(moves, "moves")
        followed.append(moves)
        links = (
            links.join(moves.select(F.col("node").alias("a"), F.col("root").alias("c")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("root").alias("d")), "b")
            .where("c != d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
            .distinct()
        )
    if not followed:
        return None
    roots = followed[-1]
    for moves in reversed(followed[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = moves.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, most: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id): documents connected by fingerprints at ``most`` differing bits.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts without words (null, empty) have fingerprint zero and link
    like any other; a text with fewer words than ``shingle`` is one shingle.
    Rows repeated in ``docs`` are repeated in the result. Equal fingerprints are
    searched once, so exact copies cost nothing extra.
    """
    made, _ = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = made.groupBy("print").agg(F.min("doc").alias("low"))
    prints, _ = materialize(prints, "distinct_fingerprints")
    roots = connected(link_fingerprints(prints.select("print"), prints.count(), most))
    if roots is not None:
        linked = prints.join(roots.withColumnRenamed("node", "print"), "print")
        lowest = linked.groupBy("root").agg(F.min("low").alias("least"))
        moved = linked.join(lowest, "root").select("print", "least")
        prints = prints.join(moved, "print", "left").select("print", F.coalesce("least", "low").alias("low"))
    return made.join(prints, "print").select(
        F.col("doc").alias(id_col), F.col("print").alias("fingerprint"), F.col("low").alias("component_id")
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near duplicates."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = near_duplicates(docs)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
