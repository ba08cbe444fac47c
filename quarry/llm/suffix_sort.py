"""Remove byte strings that an earlier document already holds.

Suffixes are put in order by a mergesort whose comparisons cost a logarithm of
the depth: prefix polynomial hashes answer whether two suffixes agree on a
length, and binary search over that length finds where they part. Neighbours
in the sorted order that agree to the full depth are checked byte by byte, so
a hash collision can't remove text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import U64, Repeats, Stretches, counted, find_repeats, mix, powers, spread
from quarry.sources.tables import read_table

PART = 1 << 19  # suffixes sorted at a time


class SuffixOrder:
    """Compares suffixes of a shard's stretches to a fixed depth."""

    def __init__(self, pool: np.ndarray, first: np.ndarray, depth: int):
        self.depth = depth
        self.pool = np.concatenate([pool, np.zeros(8, pool.dtype)])
        by = np.argsort(first)
        begin = np.append(first[by], len(pool))
        self.place = np.zeros(len(pool) + 1, np.int64)  # of each byte in its stretch
        self.place[begin[0] : -1] = np.arange(begin[0], len(pool)) - np.repeat(begin[:-1], np.diff(begin))
        up, self.down = powers(int(self.place.max()) + 2)
        self.total = np.concatenate([np.zeros(1, U64), np.cumsum((pool.astype(U64) + U64(1)) * up[self.place[:-1]], dtype=U64)])
        lead, size = self.pool.astype(U64), 1
        while size < 8:
            lead = (lead[:-size] << U64(8 * size)) | lead[size:]
            size *= 2
        self.lead = lead  # the next eight bytes, as a number that sorts like them

    def hashed(self, a: np.ndarray) -> np.ndarray:
        return (self.total[a + self.depth] - self.total[a]) * self.down[self.place[a]]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, up to the depth."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        pa, pb = self.place[a], self.place[b]
        while step:
            fits = np.flatnonzero(shared + step <= self.depth)
            s = shared[fits]
            i, j = a[fits] + s, b[fits] + s
            same = (self.total[i + step] - self.total[i]) * self.down[pa[fits] + s] == (self.total[j + step] - self.total[j]) * self.down[pb[fits] + s]
            shared[fits[same]] += step
            step //= 2
        return shared

    def below(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        whole = shared >= self.depth
        return np.where(whole, or_equal, self.pool[a + shared] < self.pool[b + shared])

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes themselves agree to the depth."""
        same = np.ones(len(a), bool)
        for skip in [*range(0, self.depth - 8, 8), self.depth - 8]:
            same &= self.lead[a + skip] == self.lead[b + skip]
        return same

    def sort(self, suffix: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Mergesort inside each run (``run``: where each element's run begins); returns the order.

        All merges of one width happen together: an element's new place is its
        own rank plus its rank in the neighbouring block, found by bisection.
        """
        n = len(suffix)
        order, at = np.arange(n), np.arange(n)
        end = np.searchsorted(run, run, "right")
        width, longest = 1, int((end - run).max(initial=0))
        while width < longest:
            block = (at - run) // width
            right = (block & 1).astype(bool)
            low = np.minimum(run + (block ^ 1) * width, end)
            begin, high = low.copy(), np.minimum(low + width, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self.below(suffix[order[middle]], suffix[order[open_]], right[open_])
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
            place = at + (low - begin) - np.where(right, width, 0)
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, width * 2
        return order


def edge_of(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.append(True, x[1:] != x[:-1])[: len(x)]


def suffix_classes(s: Stretches, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows whose bytes occur in several stretches, with a class number for equal ones."""
    order = SuffixOrder(s.pool, s.first, depth)
    name, times = counted(s.name)
    crowded = times[np.searchsorted(name, s.name)] > 1  # a name with one stretch has nothing to compare
    window = spread((np.cumsum(s.windows) - s.windows)[crowded], s.windows[crowded])
    place = spread(s.first[crowded], s.windows[crowded])
    parts = len(window) // PART + 1
    part = mix(order.lead[place]) % U64(parts) if parts > 1 else np.zeros(len(window), U64)
    for p in range(parts):
        chosen = np.flatnonzero(part == p)
        lead, second = order.lead[place[chosen]], order.lead[place[chosen] + 8]
        by = np.lexsort((second, lead))  # by 16 bytes; the mergesort settles what ties
        chosen, lead, second = chosen[by], lead[by], second[by]
        edge = edge_of(lead) | edge_of(second)
        tied = ~(edge & np.append(edge[1:], True))
        w, at, edge = window[chosen[tied]], place[chosen[tied]], edge[tied]
        if not len(w):
            continue
        # Runs whose suffixes are all equal are in order already.
        run = np.cumsum(edge) - 1
        same = np.append(False, order.equal(at[:-1], at[1:])) & ~edge
        mixed = np.zeros(run[-1] + 1, bool)
        mixed[run[~same & ~edge]] = True
        if (m := np.flatnonzero(mixed[run])).size:
            # Suffixes with one hash to the full depth move together.
            text = order.hashed(at[m])
            i = np.lexsort((text, run[m]))
            text, i = text[i], m[i]
            head = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | edge_of(run[i])[1:]))
            of_run = run[i[head]]
            by = order.sort(at[i[head]], np.searchsorted(of_run, of_run))
            i = i[spread(head[by], np.diff(np.append(head, len(i)))[by])]
            w[m], at[m] = w[i], at[i]
            near = m[~edge[m]]
            near = near[order.common(at[near - 1], at[near]) >= depth]
            same[m] = False
            same[near] = order.equal(at[near - 1], at[near])
        group = np.cumsum(~same) - 1
        many = np.bincount(group)[group] > 1
        if many.any():
            number = np.cumsum(~same[many]) - 1
            yield w[many], number


def _bytes_of(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _keep(text: bytes, covered: np.ndarray) -> tuple[bytes, int, int, int]:
    runs = int(np.count_nonzero(covered[1:] & ~covered[:-1])) + int(covered[:1].sum())
    removed = int(covered.sum())
    kept = bytes(text) if not removed else _bytes_of(text)[~covered].tobytes()
    return kept, len(covered), removed, runs


def remove_earlier_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, batch_bytes: int = 6 << 20
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns the other columns of ``docs`` (those named like a result give way to it), then ``kept`` (binary: what remains,
    joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).
    Strings are judged on the input; ``length`` is 17 bytes at least. Null and empty texts keep nothing and
    remove nothing; texts shorter than ``length`` stay whole. Copies under one
    id keep each other. ``batch_bytes`` of text are held in memory at a time.
    """
    how = Repeats(_bytes_of, "|u1", length, 16, suffix_classes, later_only=True)
    schema = "kept binary, n_bytes long, n_removed long, n_spans long"
    found = find_repeats(docs, id_col, text_col, how, _keep, schema, batch_bytes)
    return found.select("row.*", "kept", "n_bytes", "n_removed", "n_spans")


def earlier_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: size, bytes and spans removed, and a digest of what remains."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return remove_earlier_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
