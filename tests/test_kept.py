"""Kept results: broken-off attempts, two makers at once, changed settings and files."""

from __future__ import annotations

import os
import shutil

import pytest

from quarry import kept
from quarry.plans import chat, digits
from quarry.sources.chat_table import write_partitions


def test_half_written_results_are_made_anew(spark, scratch):
    def broken(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        kept.finished(spark, f"{scratch}/r", broken)
    made = kept.kept_table(spark, f"{scratch}/r", lambda: spark.range(3))
    assert made.count() == 3
    assert kept.kept_table(spark, f"{scratch}/r", lambda: pytest.fail("made twice")).count() == 3


def test_two_makers_at_once_do_not_mix(spark, scratch):
    inner = []

    def outer(path):
        inner.append(kept.finished(spark, f"{scratch}/r", lambda p: spark.range(4).write.parquet(p)))
        spark.range(4).write.parquet(path)

    first = kept.finished(spark, f"{scratch}/r", outer)
    later = kept.finished(spark, f"{scratch}/r", lambda p: pytest.fail("made a third time"))
    assert [spark.read.parquet(p).count() for p in (first, inner[0], later)] == [4, 4, 4]


def test_chat_table_after_an_interrupted_write(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    folder = kept.location(spark, "chat", root, "chat_payloads")
    write_partitions(chat.chat(spark, root), f"{folder}/left-by-a-stopped-session")
    assert chat.chat_backfill(spark, root).count() == chat.chat(spark, root).count()


def test_settings_and_files_name_the_result(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    before = {r.image_id: r.prediction for r in digits.digit_knn(spark, root).collect()}
    monkeypatch.setattr(digits, "K", 1)
    nearest = {r.image_id: r.prediction for r in digits.digit_knn(spark, root).collect()}
    assert nearest != before
    spark.range(10).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    version = kept.files_version(spark, f"{scratch}/t.parquet")
    part = next(f for f in os.listdir(f"{scratch}/t.parquet") if f.endswith(".parquet"))
    assert kept.files_version(spark, f"{scratch}/t.parquet") == version
    shutil.copyfile(f"{scratch}/t.parquet/{part}", f"{scratch}/t.parquet/copy.parquet")
    assert kept.files_version(spark, f"{scratch}/t.parquet") != version
