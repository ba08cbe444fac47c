"""Packed pieces rebuild every document's ids exactly; balancing holds on invented sizes."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ADDED = packing.added_tokens(os.path.join(FOLDER, "byte_bpe_50k.json"))


def invented() -> list[tuple[int, str | None]]:
    rng = random.Random(9)
    pieces = ["word", " ", "  ", "\n", " \n", "\t", "Été", "don't", " ", " ", "x\U0001f600", "12", "...", "日本語", "<b>", "\r\n", "\x00", "<|endoftext|>", "<|endof"]
    texts = [None, "", " ", "  ", "a", "a" * 3000, "long text " * 3000, "   x", "a  b  c"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 400))) for _ in range(150)]
    return list(enumerate(texts, 3))


def test_pieces_rebuild_documents(spark):
    rows = invented()
    rows.append(rows[20])  # a repeated row
    out = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), RANKS, keep_ids=True, added=ADDED).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found: dict[int, list] = {}
    for r in out:
        found.setdefault(r.doc_id, []).append(r)
    for name, text in rows:
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(found[name], key=lambda r: r.start)[:: 2 if name == rows[20][0] else 1]
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == expected
        assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(expected) for r in own)
    sequences: dict[int, list] = {}
    for r in out:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        reach = 0
        for offset, length in sorted(parts):
            assert offset == reach
            reach += length
        assert reach <= 2048
    total = sum(r.length for r in out)
    assert len(sequences) <= total / 2048 * 1.03 + 1


def test_balance_keeps_every_item():
    rng = np.random.default_rng(0)
    for n, windows in ((0, 1), (1, 3), (5, 5), (7, 2), (300, 40)):
        sizes = rng.integers(1, 513, n)
        part, load = packing.balance(sizes, windows)
        assert len(load) <= max(windows, 1)
        assert np.bincount(part, sizes, len(load)).astype(int).tolist() == load.tolist()
    assert load.max() - load.min() < 30
    assert packing.balance(np.array([8, 7, 6, 5, 4]), 2)[1].tolist() == [16, 14]  # the textbook example


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
