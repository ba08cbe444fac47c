"""Pack tokenized documents into training sequences of equal capacity.

Documents are cut into pieces; full pieces fill a sequence alone. The rest is
dealt at random into groups of bounded size, and each group is balanced by
Karmarkar-Karp differencing: partial partitions are merged fullest against
emptiest, those with the largest imbalance first. Where the fullest window
still exceeds the capacity, the group gets one window more.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import U64, mix, powers, spread
from quarry.session import materialize
from quarry.sources.tables import read_table

# How byte-level BPE vocabularies of this family split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 1  # id that closes every document
TEXT_BYTES = 4 << 20  # text tokenized at a time


class Tokenizer:
    """Byte-level BPE that encodes each distinct stretch of a batch of texts once.

    ``added`` holds tokens that are found in a text before anything else, with their ids.
    """

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=dict(added))
        self.added = [t.encode() for t, _ in added]
        table |= {t.encode(): i for t, i in added}
        self.size = np.zeros(max(table.values()) + 1, np.int64)
        self.size[list(table.values())] = [len(t) for t in table]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of each text's ids.

        A token never spans a space before a visible character, so texts are cut
        there, except before added tokens, which end what stands before them. Stretches
        are told apart by two hashes.
        """
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(t) for t in texts])
        # 0xC3 begins accented Latin letters; other lead bytes may begin white space.
        visible = ((data > 32) & (data < 127)) | (data == 0xC3)
        cut = np.append((data[:-1] == 32) & visible[1:], False)
        for token in self.added:
            at = joined.find(token)
            while at >= 0:
                cut[max(at - 1, 0)] = False
                at = joined.find(token, at + 1)
        opening = np.append(0, ends[:-1])[np.diff(np.append(0, ends)) > 0]
        cut[opening] = True
        start = np.flatnonzero(cut)
        length = np.diff(np.append(start, len(data)))
        first, group = self._distinct(data, start, length)

        ids, count = [], np.zeros(len(first), np.int64)
        s, n = start[first], length[first]
        spaced = (data[s] == 32) & (n > 1) & visible[np.minimum(s + 1, len(data) - 1)]
        order = np.append(np.flatnonzero(spaced), np.flatnonzero(~spaced))
        joined = data[spread(s[spaced], n[spaced])].tobytes().decode()
        if joined:
            ids.append(self.encoding.encode_to_numpy(joined, allowed_special="all"))
            reach = np.cumsum(self.size[ids[0]])
            count[spaced] = np.diff(np.append(0, np.searchsorted(reach, np.cumsum(n[spaced])) + 1))
        for i in np.flatnonzero(~spaced):
            ids.append(self.encoding.encode_to_numpy(data[s[i] : s[i] + n[i]].tobytes().decode(), allowed_special="all"))
            count[i] = len(ids[-1])
        at = np.empty(len(first), np.int64)
        at[order] = np.cumsum(count[order]) - count[order]
        total = np.append(0, np.cumsum(count[group]))
        text_cuts = np.searchsorted(start, np.append(0, ends))
        return np.concatenate(ids)[spread(at[group], count[group])], np.diff(total[text_cuts])

    @staticmethod
    def _distinct(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = []
        up, down = _powers(max(TEXT_BYTES, 1 << (len(data) - 1).bit_length()))
        byte = np.arange(1, 257, dtype=U64)
        for value in (byte, mix(byte)):
            total = np.append(U64(0), np.cumsum(value[data] * up[: len(data)], dtype=U64))
            hashes.append((total[start + length] - total[start]) * down[start])
        order = np.argsort(hashes[0])
        a, b = hashes[0][order], hashes[1][order]
        if ((a[1:] == a[:-1]) & (b[1:] != b[:-1])).any():
            order = np.lexsort(hashes)
            a, b = hashes[0][order], hashes[1][order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        group = np.empty(len(start), np.int64)
        group[order] = np.cumsum(new) - 1
        return order[new], group


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(n)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...]) -> Tokenizer:
    return Tokenizer(ranks, added)


def added_tokens(path: str) -> tuple[tuple[str, int], ...]:
    """Tokens that a vocabulary in JSON form adds to its merges, with their ids."""
    with open(path, encoding="utf-8") as file:
        return tuple((t["content"], t["id"]) for t in json.load(file)["added_tokens"])


def cut_lengths(tokens: int, capacity: int, piece: int) -> list[int]:
    """Full sequences first, then pieces of ``piece``, then what is left.

    The short last pieces are what lets the windows of a group come out even.
    """
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [piece] * (rest // piece) + [rest % piece] * (rest % piece > 0)


def tokenized_pieces(
    docs: DataFrame, id_col: str, text_col: str, ranks: bytes, added: tuple, capacity: int, piece: int, keep_ids: bool
) -> DataFrame:
    """(doc, start, length, ids_crc32, doc_tokens[, ids]): every document cut into pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, added)
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            names = batch.column(0).to_pylist()
            turn = np.cumsum([len(t) for t in texts]) // (TEXT_BYTES * 7 // 8)
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(turn)) + 1):
                if len(part):
                    yield pieces([names[i] for i in part], [texts[i] for i in part], tokenizer)

    def pieces(names: list, texts: list[bytes], tokenizer: Tokenizer) -> pa.RecordBatch:
        ids, counts = tokenizer.encode(texts)
        rows, begin = [], 0
        for name, n in zip(names, counts.tolist()):
            own = np.append(ids[begin : begin + n], END).astype("<u4")
            begin, start = begin + n, 0
            for length in cut_lengths(n + 1, capacity, piece):
                part = own[start : start + length].tobytes()
                rows.append((name, start, length, zlib.crc32(part), n + 1, part if keep_ids else None))
                start += length
        columns = list(zip(*rows))
        arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())]
        return pa.record_batch(arrays[: 5 + keep_ids], names=["doc", "start", "length", "ids_crc32", "doc_tokens", "ids"][: 5 + keep_ids])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string"))
    schema = "doc long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    return texts.mapInArrow(step, schema)


def balance(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Karmarkar-Karp differencing into ``windows`` parts: each item's part, and the loads.

    A partial partition is a list of loads, fullest first, with a chain of
    items behind each. Loads that are still empty are not stored.
    """
    follows = np.full(len(sizes), -1)
    heap = [(-int(s), i, np.array([s]), np.array([i]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        _, _, a, a_head, a_tail = heapq.heappop(heap)
        _, _, b, b_head, b_tail = heapq.heappop(heap)
        # The fullest of one meet the emptiest of the other; empty loads come first.
        shared = max(0, len(a) + len(b) - windows)
        alone = slice(0, len(b) - shared)
        if shared:
            into, from_ = np.arange(len(a) - shared, len(a)), np.arange(len(b) - shared, len(b))[::-1]
            follows[a_tail[into]] = b_head[from_]
            a_tail = a_tail.copy()
            a_tail[into] = b_tail[from_]
            a = a.copy()
            a[into] += b[from_]
        load = np.concatenate([a, b[alone]])
        by = np.argsort(-load, kind="stable")
        load = load[by]
        least = load[-1] if len(load) == windows else 0
        heapq.heappush(heap, (-int(load[0] - least), turn, load, np.concatenate([a_head, b_head[alone]])[by], np.concatenate([a_tail, b_tail[alone]])[by]))
        turn += 1
    part = np.zeros(len(sizes), np.int64)
    if not heap:
        return part, np.zeros(windows, np.int64)
    _, _, load, at, _ = heap[0]
    number = np.arange(len(at))
    while len(at):
        part[at] = number
        at = follows[at]
        number, at = number[at >= 0], at[at >= 0]
    return part, load


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each piece: as few near-equal windows as hold everything."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        part, load = balance(sizes, windows)
        if load.max(initial=0) <= capacity:
            return part
        windows += 1


def pack(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 2048, piece: int = 512, group: int = 2000, keep_ids: bool = False,
    added: tuple[tuple[str, int], ...] = (),
) -> DataFrame:
    """One row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    ``ranks_path`` names a vocabulary as base64 tokens with ranks, ``added`` the tokens
    that it has besides (see ``added_tokens``). Every document
    ends with id 1; null and empty texts are that id alone. Repeated rows are
    packed once each. ``piece`` is the longest cut of what doesn't fill a sequence,
    ``group`` the number of pieces balanced together; with ``keep_ids`` each row
    also carries its ids, as little-endian 32-bit numbers.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    pieces, _ = materialize(tokenized_pieces(docs, id_col, text_col, ranks, added, capacity, piece, keep_ids), "pieces")
    groups = pieces.where(F.col("length") < capacity).count() // group + 1

    def step(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc", "start", "ids_crc32")])
        length = table["length"].to_numpy()
        full = length == capacity
        part = np.empty(len(length), np.int64)
        part[~full] = pack_group(length[~full], capacity) if (~full).any() else 0
        part[full] = part[~full].max(initial=-1) + 1 + np.arange(full.sum())
        by = np.argsort(part, kind="stable")
        before = np.cumsum(length[by]) - length[by]
        opens = np.append(True, part[by][1:] != part[by][:-1])
        offset = np.empty(len(length), np.int64)
        offset[by] = before - before[opens][np.cumsum(opens) - 1]
        number = table["dealt"].to_numpy() << 32 | part
        return table.drop_columns(["dealt"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc", "start"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("dealt").applyInArrow(step, schema).withColumnRenamed("doc", id_col)


def pack_with_stored_vocabulary(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in sequences of 2048 tokens of the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack(docs, f"{vocabulary}.tiktoken", added=added_tokens(f"{vocabulary}.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_with_stored_vocabulary(read_table(spark, root, "documents", ["doc_id", "text"]))
