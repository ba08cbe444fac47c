"""Count itemsets in blocks of baskets, for wide baskets and for many groups of baskets.

Listing the pairs of a basket takes the square of its width, for every basket. Here
a block of baskets is turned on its side instead: each item becomes a row of bits
that says which of the block's baskets hold it. Pairs come from products of such rows,
larger sets from their intersection, and a block reports each set once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048  # baskets turned at a time
TILE = 1024  # items multiplied with as many others at a time
CANDIDATES = 200_000  # candidate sets that tasks hold at a time


def _turned(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's items in order, and for every entry its item, its basket and the basket's weight."""
    lists = table["items"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    names, item = np.unique(np.array(lists.flatten().to_pylist(), dtype=object), return_inverse=True)
    return names, item, np.repeat(np.arange(len(lengths)), lengths), table["w"].to_numpy().astype(np.int64)


def _pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    names, item, basket, weight = _turned(table)

    def held(first: int) -> np.ndarray:
        tile = np.zeros((len(weight), min(TILE, len(names) - first)))
        own = (item >= first) & (item < first + TILE)
        tile[basket[own], item[own] - first] = 1
        return tile

    for i in range(0, len(names), TILE):
        left = (held(i) * weight[:, None]).T
        for j in range(i, len(names), TILE):
            count = left @ held(j)  # whole numbers below 2^53 are exact
            a, b = np.nonzero(np.triu(count, 1) if i == j else count)
            yield np.stack([names[a + i], names[b + j]], axis=1), count[a, b].astype(np.int64)


def _sets(table: pa.Table, candidates: Sequence[Sequence[str]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    names, item, basket, weight = _turned(table)
    bits = np.zeros((len(names), -(-len(weight) // 64) * 64), bool)
    bits[item, basket] = True
    rows = np.packbits(bits, axis=1).view(np.uint64)
    planes = []  # baskets by the binary digits of their weights
    for digit in range(int(weight.max(initial=0)).bit_length()):
        plane = np.zeros(bits.shape[1], bool)
        plane[: len(weight)] = weight >> digit & 1
        planes.append((1 << digit, np.packbits(plane).view(np.uint64)))
    number = {name: i for i, name in enumerate(names)}
    known = [c for c in candidates if all(x in number for x in c)]
    for part in (known[i : i + 10_000] for i in range(0, len(known), 10_000)):
        at = np.array([[number[x] for x in c] for c in part])
        shared = np.bitwise_and.reduce(rows[at], axis=1)
        count = sum(value * np.bitwise_count(shared & plane).sum(axis=1, dtype=np.int64) for value, plane in planes)
        yield np.array(part, dtype=object)[count > 0], count[count > 0]


def count_itemsets(baskets: DataFrame, size: int, candidates: DataFrame | None, by: list[str]) -> DataFrame:
    """(by, items, freq): weights of the baskets that hold each set of ``size`` items.

    All pairs are counted, larger sets only if they are among ``candidates``; these are
    taken in turns, so that tasks never hold more than a fixed number of them. ``baskets``
    has sorted, distinct ``items`` and a weight ``w``; with ``by``, groups are counted apart.
    """
    blocks = baskets.count() // BLOCK + 1
    dealt = baskets.withColumn("block", F.pmod(F.xxhash64("items"), F.lit(blocks)))
    kinds = "".join(f"{c} {baskets.schema[c].dataType.simpleString()}, " for c in by)

    def counted(find: Callable) -> DataFrame:
        def step(table: pa.Table) -> Iterator[pa.RecordBatch]:
            group = [table[c][0] for c in by]
            for sets, freq in find(table, tuple(g.as_py() for g in group)):
                if len(freq):
                    same = [pa.array([g.as_py()] * len(freq), g.type) for g in group]
                    items = pa.array(sets.tolist(), pa.list_(pa.string()))
                    yield pa.record_batch([*same, items, pa.array(freq)], names=[*by, "items", "freq"])

        return dealt.groupBy(*by, "block").applyInArrow(lambda t: _joined(step(t), kinds_of(t)), f"{kinds}items array<string>, freq long")

    def kinds_of(table: pa.Table) -> pa.Schema:
        return pa.schema([*((c, table.schema.field(c).type) for c in by), ("items", pa.list_(pa.string())), ("freq", pa.int64())])

    if size == 2:
        return counted(lambda table, _: _pairs(table))
    turns, total = candidates.count() // CANDIDATES + 1, None
    for turn in range(turns):
        held: dict[tuple, list] = {}
        for row in candidates.where(F.pmod(F.xxhash64("items"), F.lit(turns)) == turn).toLocalIterator():
            held.setdefault(tuple(row[c] for c in by), []).append(row["items"])
        shared = baskets.sparkSession.sparkContext.broadcast(held)
        part = counted(lambda table, group, shared=shared: _sets(table, shared.value.get(group, [])))
        total = part if total is None else total.unionByName(part)
    return total


def _extended(sets: list[list[str]]) -> Iterator[tuple[str, ...]]:
    """Every set of one more item all of whose subsets of the given size are among ``sets``."""
    known, ends = {tuple(s) for s in sets}, defaultdict(list)
    for *start, last in known:
        ends[tuple(start)].append(last)
    for start, lasts in ends.items():
        for pair in combinations(sorted(lasts), 2):
            candidate = (*start, *pair)
            if all(candidate[:i] + candidate[i + 1 :] in known for i in range(len(start))):
                yield candidate


def dealt_into_blocks(baskets: DataFrame, by: list[str]) -> DataFrame:
    """Sorted, distinct ``items`` with weight ``w``, dealt over their group's number of ``blocks``; equal baskets are merged."""
    dealt = baskets.withColumn("block", F.pmod(F.xxhash64("items"), "blocks")).repartition(*by, "block")
    return dealt.groupBy(*by, "block", "blocks", "items").agg(F.sum("w").alias("w"))


def count_grouped_itemsets(baskets: DataFrame, size: int, smaller: DataFrame | None, by: list[str]) -> DataFrame:
    """(by, items, freq): weights of a group's baskets that hold each set, for any number of groups.

    ``baskets`` come from ``dealt_into_blocks``. All pairs are counted, larger sets only if all
    their subsets are among the ``smaller`` frequent sets. Each block meets those of its own
    group; they and the blocks' counts are all that is shuffled, never the sets that a basket holds.
    """
    fields = [baskets.schema[c] for c in by]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "items array<string>", "freq long"])

    def rows(table: pa.Table, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        kinds = pa.schema([*(table.schema.field(c) for c in by), ("items", pa.list_(pa.string())), ("freq", pa.int64())])
        parts = []
        for sets, freq in found:
            own = [pa.repeat(table[c][0], len(freq)) for c in by]
            flat = pa.array(sets.ravel(), pa.string())
            ends = pa.array(np.arange(len(freq) + 1, dtype=np.int32) * size)
            parts.append(pa.RecordBatch.from_arrays([*own, pa.ListArray.from_arrays(ends, flat), pa.array(freq, pa.int64())], schema=kinds))
        return pa.Table.from_batches(parts, kinds)

    if size == 2:
        return baskets.groupBy(*by, "block").applyInArrow(lambda table: rows(table, _pairs(table)), schema)

    def met(table: pa.Table, sets: pa.Table) -> pa.Table:
        candidates = list(_extended(sets["items"].to_pylist())) if table.num_rows else []
        return rows(table, _sets(table, candidates) if candidates else iter(()))

    blocks = baskets.select(*by, "blocks").distinct()
    sent = smaller.join(blocks, by).select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "items")
    return baskets.groupBy(*by, "block").cogroup(sent.groupBy(*by, "block")).applyInArrow(met, schema)


def _joined(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([b.cast(schema) for b in batches], schema)
