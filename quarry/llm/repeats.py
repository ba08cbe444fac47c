"""Find windows of text that occur more than once, in rounds of questions and answers.

Documents are dealt into batches of a few megabytes by a hash of their id. A
batch never ships all of its windows. Each window is named by the smallest
shingle hash inside it, so equal windows have equal names and neighbouring
windows mostly share one:

1. every batch sends its names to shards, and each shard answers which names
   occur more than once, and which are crowded: found in so many different
   stretches of text that one shard should not hold them all;
2. every batch sends the stretches of text under repeated names, each distinct
   stretch once; the shard compares the windows themselves and answers which
   are repeated, and the smallest document id that holds them;
3. every batch marks the units (bytes or words) that repeated windows cover.

The inside of a passage that a third of all documents share reaches its shard
once per batch, not once per document. Around its ends, and around short common
phrases, the stretches hold each document's own text too, so nearly all of them
differ. Such crowded names are taken apart into single windows, each dealt by a
hash of its whole text: equal windows still meet, and the work is spread over
all shards. All three rounds read the same shuffled text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
TILE = 1 << 17  # windows hashed at a time: the arrays stay in the processor's cache

KEY_SCHEMA = "shard long, batch long, payload binary"
ANSWER_SCHEMA = "batch long, payload binary"


@dataclass(frozen=True)
class Stretches:
    """Distinct stretches of text that a shard compares, as parallel arrays.

    ``first`` is where a stretch begins in ``pool``; it holds ``windows``
    overlapping windows, so it is ``windows + window - 1`` units long.
    """

    name: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    pool: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """How to search: unit type, window and shingle lengths, and the comparison.

    ``units`` turns a text's UTF-8 bytes into an array; ``shingle`` is a power
    of two below ``window``. ``classes(stretches, window)`` yields, for windows
    that occur in several stretches, pairs of arrays (window, class); windows
    are numbered stretch by stretch. With ``later_only`` a window counts as
    repeated only where a smaller document id holds it too.
    """

    units: Callable[[bytes], np.ndarray]
    dtype: str
    window: int
    shingle: int
    classes: Callable
    later_only: bool


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def shingle_hashes(units: np.ndarray, length: int) -> np.ndarray:
    h = (units.astype(U64) + U64(1)) * U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    size, power = 1, BASE
    while size < length:
        h = h[:-size] * power + h[size:]
        with np.errstate(over="ignore"):
            power = power * power
        size *= 2
    h ^= h >> U64(29)
    h *= U64(0xBF58476D1CE4E5B9)
    return h


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours of ``x``."""
    out, size = x, 1
    while size * 2 <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[: len(out) - (width - size)], out[width - size :]) if size < width else out


def _runs(units: np.ndarray, ends: np.ndarray, how: Repeats) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows under one name: (name, start, windows), and all chosen shingles.

    ``ends`` are the positions where documents end; no window crosses one. The
    chosen shingles show a name that occurs twice inside one run.
    """
    width = how.window - how.shingle + 1
    total = len(units) - how.window + 1
    names, starts, counts, chosen = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, U64)]
    for a in range(0, max(total, 0), TILE):
        b = min(a + TILE, total)
        h = shingle_hashes(units[a : b + how.window - 1], how.shingle)
        low = sliding(np.minimum, h, width)
        valid = np.ones(b - a, bool)
        for e in ends[np.searchsorted(ends, a, "right") : np.searchsorted(ends, b + how.window)]:
            valid[max(0, e - how.window + 1 - a) : e - a] = False
        new = np.ones(b - a + 1, bool)
        new[1:-1] = (low[1:] != low[:-1]) | (valid[1:] != valid[:-1])
        at = np.flatnonzero(new)
        n, at = np.diff(at), at[:-1]
        ok = valid[at]
        names.append(low[at[ok]])
        starts.append(at[ok] + a)
        counts.append(n[ok])
        if how.later_only:
            chosen.append(names[-1])
        else:
            edge = np.zeros(width - 1, U64)
            chosen.append(h[h == sliding(np.maximum, np.concatenate([edge, np.where(valid, low, U64(0)), edge]), width)])
    return mix(np.concatenate(names)), np.concatenate(starts), np.concatenate(counts), mix(np.concatenate(chosen))


def _load(table: pa.Table, how: Repeats) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The batch in a fixed order: its rows, ids, units and document ends."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    parts = [how.units(t) for t in map(_bytes, table["text"])]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    units = np.concatenate(parts) if parts else np.zeros(0, how.dtype)
    ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return table, ids, units, ends


def _bytes(value: pa.Scalar) -> memoryview | bytes:
    buffer = value.as_buffer()
    return b"" if buffer is None else memoryview(buffer)


def _sent(shard: np.ndarray, shards: int, batch: int, columns: Sequence[np.ndarray]) -> pa.Table:
    """One row per shard with that shard's share of the (shard-ordered) columns."""
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    hit = np.flatnonzero(np.diff(cuts))
    rows = [pack(*(c[cuts[s] : cuts[s + 1]] for c in columns)) for s in hit]
    return pa.table({"shard": pa.array(hit, pa.int64()), "batch": pa.array(np.full(len(hit), batch), pa.int64()), "payload": pa.array(rows, pa.binary())})


KINDS = ("|u1", "<u4", "<u8", "<i8")


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed message: types and lengths, then the values."""
    head = np.array([[KINDS.index(a.dtype.str), len(a)] for a in arrays], "<u4").tobytes()
    body = b"".join(a.tobytes() for a in arrays)
    return bytes([len(arrays)]) + head + pa.compress(body, "zstd", asbytes=True)


def unpack(payload: pa.Scalar) -> list[np.ndarray]:
    data = payload.as_buffer()
    n = data[0]
    head = np.frombuffer(data, "<u4", 2 * n, 1).reshape(n, 2)
    kinds = [np.dtype(KINDS[k]) for k in head[:, 0]]
    ends = np.cumsum([kind.itemsize * int(c) for kind, c in zip(kinds, head[:, 1])])
    body = pa.decompress(data.slice(1 + 8 * n), int(ends[-1]), "zstd")
    return [np.frombuffer(body, kind, int(c), int(end) - kind.itemsize * int(c)) for kind, c, end in zip(kinds, head[:, 1], ends)]


def _shard(name: np.ndarray, shards: int) -> np.ndarray:
    return ((name >> U64(32)) * U64(shards) >> U64(32)).astype(np.int64)


def _names_step(how: Repeats, shards: int):
    """Each name of the batch once, whether it occurs twice, and how many stretches it has beyond the first."""

    def step(table: pa.Table) -> pa.Table:
        batch = table["batch"][0].as_py()
        _, _, units, ends = _load(table, how)
        of_run, start, n, chosen = _runs(units, ends, how)
        name, times = counted(chosen)
        again = _within(of_run, name[times > 1])
        of_run, start, n = of_run[again], start[again], n[again]
        found, stretches = counted(of_run[_distinct(units, of_run, start, n, how.window)[0]])
        more = np.zeros(len(name), "<u4")
        more[np.searchsorted(name, found)] = stretches - 1
        return _sent(_shard(name, shards), shards, batch, [name, (times > 1).astype(np.uint8), more])

    return step


def _repeated_step(crowd: int):
    """Which of the names sent to a shard occur twice, and which are crowded, for each batch that sent them.

    A name is crowded when the batches hold more than ``crowd`` stretches of it
    beyond the first of each batch.
    """

    def step(table: pa.Table) -> pa.Table:
        sent = [unpack(p) for p in table["payload"]]
        name, twice, more = (np.concatenate(c) for c in zip(*sent))
        order = np.argsort(name, kind="stable")
        group = np.empty(len(name), np.int64)
        group[order] = np.cumsum(np.append(True, name[order][1:] != name[order][:-1])) - 1
        repeated = (np.bincount(group, twice) + np.bincount(group) > 1)[group]
        crowded = (np.bincount(group, more) > crowd)[group]
        cuts = np.cumsum([len(s[0]) for s in sent])[:-1]
        rows = [[s[0][r], s[0][c]] for s, r, c in zip(sent, np.split(repeated, cuts), np.split(crowded, cuts))]
        return _answers(table["batch"].to_pylist(), rows)

    return step


def _answers(batches: list[int], rows: list[list[np.ndarray]]) -> pa.Table:
    kept = [(b, pack(*r)) for b, r in zip(batches, rows) if len(r[0])]
    return pa.table({"batch": pa.array([b for b, _ in kept], pa.int64()), "payload": pa.array([p for _, p in kept], pa.binary())})


def _within(x: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(x), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)] == x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power 0..n-1 and the inverses, modulo 2**64."""
    inverse = U64(pow(int(BASE), -1, 1 << 64))
    one = np.ones(1, U64)
    return tuple(np.multiply.accumulate(np.concatenate([one, np.full(max(n - 1, 0), b)])) for b in (BASE, inverse))


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    at = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[at], np.diff(np.append(at, len(values)))


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each distinct key, and the group number of each row."""
    order = np.argsort(key)
    new = np.append(True, key[order][1:] != key[order][:-1])[: len(key)]
    group = np.empty(len(key), np.int64)
    group[order] = np.cumsum(new) - 1
    return np.minimum.reduceat(order, np.flatnonzero(new)), group


def _distinct(units: np.ndarray, name: np.ndarray, start: np.ndarray, n: np.ndarray, window: int):
    """First place and group number of runs with equal name and text; ``start`` ascends.

    Texts are told apart by their polynomial hashes, and runs that seem equal
    are compared unit by unit: one that differs after all gets its own group.
    """
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, low_inverse = powers(1 << 12)
    origin, length = start[0], n + window - 1
    high, high_inverse = powers((int(start[-1] + length[-1] - origin) >> 12) + 2)
    for table, step in ((high, low[-1:] * low[1]), (high_inverse, low_inverse[-1:] * low_inverse[1])):
        table[1:] = step
        np.multiply.accumulate(table, out=table)
    body = units[origin : start[-1] + length[-1]]
    up = (high[:, None] * low[None, :]).ravel()[: len(body)]
    total = np.concatenate([np.zeros(1, U64), np.cumsum((body.astype(U64) + U64(1)) * up, dtype=U64)])
    s = start - origin
    text = (total[s + length] - total[s]) * high_inverse[s >> 12] * low_inverse[s & 4095]
    first, group = _groups(mix(name ^ mix(text + n.astype(U64))))

    copy = np.flatnonzero(first[group] != np.arange(len(group)))
    differs = n[copy] != n[first[group[copy]]]
    for c in np.array_split(np.arange(len(copy)), int(length[copy].sum()) // (1 << 20) + 1):
        if len(c):
            own, size = start[copy[c]], length[copy[c]]
            other = np.minimum(start[first[group[copy[c]]]], len(units) - size)
            same = units[spread(own, size)] == units[spread(other, size)]
            differs[c] |= ~np.logical_and.reduceat(same, np.cumsum(size) - size)
    alone = copy[differs]
    group[alone] = len(first) + np.arange(len(alone))
    return np.append(first, alone), group


def _apart(name: np.ndarray, start: np.ndarray, n: np.ndarray, crowded: np.ndarray):
    """The runs, those under crowded names as single windows; the last array marks these."""
    single = _within(name, crowded)
    pieces = np.where(single, n, 1)
    return np.repeat(name, pieces), spread(start, pieces), np.repeat(np.where(single, 1, n), pieces), np.repeat(single, pieces)


def _whole_hashes(units: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    h = np.zeros(len(start), U64)
    for i in range(window):
        h = (h ^ (units[start + i].astype(U64) + U64(1))) * BASE
        h ^= h >> U64(32)
    return mix(h)


def _stretches_step(how: Repeats, shards: int):
    def step(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return pa.table({"shard": pa.array([], pa.int64()), "batch": pa.array([], pa.int64()), "payload": pa.array([], pa.binary())})
        batch = table["batch"][0].as_py()
        _, ids, units, ends = _load(table, how)
        name, start, n, _ = _runs(units, ends, how)
        repeated, crowded = (np.sort(np.concatenate(c)) for c in zip(*map(unpack, answers["payload"])))
        hit = _within(name, repeated)
        name, start, n, single = _apart(name[hit], start[hit], n[hit], crowded)
        first, group = _distinct(units, name, start, n, how.window)
        copies = np.bincount(group, minlength=len(first))
        name, start, n, single = name[first], start[first], n[first], single[first]
        name[single] = _whole_hashes(units, start[single], how.window)
        order = np.argsort(name, kind="stable")
        name, start, n, single, copies = name[order], start[order], n[order], single[order], copies[order]
        low = ids[np.searchsorted(ends, start, "right")] if len(start) else start
        length = n + how.window - 1
        cuts = np.searchsorted(_shard(name, shards), np.arange(shards + 1))
        hits = np.flatnonzero(np.diff(cuts))
        rows = []
        for s in hits:
            c = slice(cuts[s], cuts[s + 1])
            pool = units[spread(start[c], length[c])]
            rows.append(pack(name[c], start[c].astype("<u4") if len(units) < 1 << 32 else start[c], n[c].astype("<u4"), low[c], copies[c].astype("<u4"), single[c].astype(np.uint8), pool))
        return pa.table({"shard": pa.array(hits, pa.int64()), "batch": pa.array(np.full(len(hits), batch), pa.int64()), "payload": pa.array(rows, pa.binary())})

    return step


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the stretches (start, length), one after another."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def _compare_step(how: Repeats):
    def step(table: pa.Table) -> pa.Table:
        sent = [unpack(p) for p in table["payload"]]
        name, at, n, low, copies, single, pool = (np.concatenate(c) for c in zip(*sent))
        n = n.astype(np.int64)
        length = n + how.window - 1
        begin = np.cumsum(length) - length
        first, group = _distinct(pool, name, begin, n, how.window)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, group, low)
        distinct = Stretches(name[first], begin[first], n[first], pool)
        owner = np.repeat(np.arange(len(first)), n[first])  # the distinct stretch of each window
        lowest = least[owner]
        repeated = np.bincount(group, copies, len(first))[owner] > 1
        for window, number in how.classes(distinct, how.window):
            best = np.full(number.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(best, number, least[owner[window]])
            lowest[window] = best[number]
            repeated[window] = True
        if not how.later_only:
            lowest[:] = 0
        # Neighbouring windows with the same answer travel as one.
        new = np.ones(len(owner) + 1, bool)
        new[1:-1] = (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1]) | (lowest[1:] != lowest[:-1])
        b = np.flatnonzero(new)
        count, b = np.diff(b), b[:-1]
        count, b = count[repeated[b]], b[repeated[b]]
        skip = b - (np.cumsum(n[first]) - n[first])[owner[b]]
        # Each stretch takes the answers of its distinct one.
        from_, to = np.searchsorted(owner[b], group), np.searchsorted(owner[b], group, "right")
        asked, answer = np.repeat(np.arange(len(group)), to - from_), spread(from_, to - from_)
        if how.later_only:
            told = (lowest[b][answer] < low[asked]) | (copies[asked] > 1)
            asked, answer = asked[told], answer[told]
        cuts = np.searchsorted(asked, np.cumsum([len(s[0]) for s in sent])[:-1])
        columns = [at[asked], skip[answer].astype("<u4"), count[answer].astype("<u4"), lowest[b][answer], single[asked]]
        return _answers(table["batch"].to_pylist(), list(zip(*(np.split(c, cuts) for c in columns))))

    return step


def _covered(ids, units, ends, answers: pa.Table, how: Repeats) -> np.ndarray:
    """Which units of the batch lie in a repeated window."""
    if not answers.num_rows:
        return np.zeros(len(units), bool)
    at, skip, count, lowest, single = (np.concatenate(c) for c in zip(*(unpack(p) for p in answers["payload"])))
    at = at.astype(np.int64)
    name, start, n, _ = _runs(units, ends, how)
    told = name[np.searchsorted(start, at, "right") - 1]
    hit = _within(name, np.sort(told))
    name, start, n, _ = _apart(name[hit], start[hit], n[hit], np.sort(told[single > 0]))
    _, group = _distinct(units, name, start, n, how.window)
    # Every run takes the answers given to the first run with the same text.
    asked = group[np.searchsorted(start, at)]
    order = np.argsort(asked, kind="stable")
    skip, count, lowest, asked = skip[order], count[order], lowest[order], asked[order]
    begin, end = np.searchsorted(asked, group), np.searchsorted(asked, group, "right")
    run = np.repeat(np.arange(len(group)), end - begin)
    answer = spread(begin, end - begin)
    if how.later_only:
        late = lowest[answer] < ids[np.searchsorted(ends, start[run], "right")]
        run, answer = run[late], answer[late]
    a = start[run] + skip[answer]
    edge = np.bincount(a, minlength=len(units) + 1) - np.bincount(a + count[answer] + how.window - 1, minlength=len(units) + 1)
    return np.cumsum(edge[:-1]) > 0


def find_repeats(
    docs: DataFrame, id_col: str, text_col: str, how: Repeats,
    finish: Callable[[memoryview | bytes, np.ndarray], Sequence], schema: str, batch_bytes: int,
) -> DataFrame:
    """One row per document: its columns as struct ``row``, then what ``finish`` makes of it.

    Columns named like one of the values that ``finish`` returns are left out of ``row``.

    ``finish(text, covered)`` gets the text's UTF-8 bytes and whether a
    repeated window covers each unit; ``schema`` names the values it returns.
    """
    fields = [f.split() for f in schema.split(",")]
    taken = {text_col, *(name for name, _ in fields)} - {id_col}
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    batches = max(16, -(-size // batch_bytes))
    shards = batches
    crowd = batch_bytes // (8 * how.window * np.dtype(how.dtype).itemsize)  # an eighth of a batch
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(batches)).alias("batch"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in taken)).alias("row"),
    )
    by_batch = dealt.groupBy("batch")
    names = by_batch.applyInArrow(_names_step(how, shards), KEY_SCHEMA)
    repeated = names.groupBy("shard").applyInArrow(_repeated_step(crowd), ANSWER_SCHEMA)
    stretches = by_batch.cogroup(repeated.groupBy("batch")).applyInArrow(_stretches_step(how, shards), KEY_SCHEMA)
    compared = stretches.groupBy("shard").applyInArrow(_compare_step(how), ANSWER_SCHEMA)

    result = StructType([dealt.schema["row"], *StructType.fromDDL(schema)])
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def last(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids, units, ends = _load(table, how)
        covered = np.split(_covered(ids, units, ends, answers, how), ends[:-1]) if len(ends) else []
        made = [finish(_bytes(t), c) for t, c in zip(table["text"], covered)]
        columns = {name: pa.array([m[i] for m in made], kinds[kind]) for i, (name, kind) in enumerate(fields)}
        return pa.table({"row": table["row"], **columns})

    return by_batch.cogroup(compared.groupBy("batch")).applyInArrow(last, result)
