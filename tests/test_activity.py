"""Hourly activity and returning badge holders against plain loops over the extracted messages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np

from quarry.plans import chat, chat_logs


def test_hourly_activity_and_retention(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    messages = chat.chat(spark, root).selectExpr("*", "date_format(received_at, 'H') as h").collect()
    hours, days = defaultdict(list), defaultdict(set)
    for m in messages:
        hours[m.room_id, m.day, int(m.h)].append(m.user_id)
        days[m.room_id, m.user_id].add(m.day)
    got = {(r.room_id, r.day, r.hour): (r.messages, r.viewers) for r in chat.room_hourly_activity(spark, root).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in hours.items()}

    holders = defaultdict(list)
    for r in chat.top_badge_holders(spark, root).collect():
        holders[r.room_id, r.day, r.badge].append(any(d > r.day for d in days[r.room_id, r.user_id]))
    got = {(r.room_id, r.day, r.badge): (r.holders, r.returned, r.retention) for r in chat.badge_retention(spark, root).collect()}
    assert got == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in holders.items()}


def test_moves_between_rooms(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sent = defaultdict(list)
    for m in chat.chat(spark, root).collect():
        sent[m.user_id].append((m.received_at, m.seq, m.room_id))
    moves = Counter()
    for own in sent.values():
        rooms = [r for _, _, r in sorted(own)]
        moves.update((a, b) for a, b in zip(rooms, rooms[1:]) if a != b)
    got = {r.room_id: r for r in chat.room_flow_rank(spark, root).collect()}
    names = sorted({r for own in sent.values() for _, _, r in own})
    leave = Counter()
    for (a, _), n in moves.items():
        leave[a] += n
    share = np.array([[moves[u, v] / leave[u] if leave[u] else 0 for u in names] for v in names])
    ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * share, np.full(len(names), 0.15))
    assert sorted(got) == names and sum(moves.values()) > 0
    assert np.allclose([got[n].rank for n in names], ranks, atol=1e-7)
    assert all(got[n].departures == leave[n] and got[n].arrivals == sum(m for (_, b), m in moves.items() if b == n) for n in names)


def test_faulty_payloads_are_set_aside_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = chat.capture_audit(spark, root).agg({c: "sum" for c in ("empty", "cut", "incomplete")}).first()
    aside = chat.quarantined_payloads(spark, root)
    assert aside.count() == sum(counts) == aside.select("seq").distinct().count()
    assert chat.capture_audit(spark, root).count() and chat.quarantined_payloads(spark, root).inputFiles() == aside.inputFiles()


def test_log_folder_with_other_files(spark, scratch):
    """The names, lines and statistics are made up for the test."""
    files = {"o'neil_01_02_2026.txt": "u1|n|3|hi|NONE|0|0\n", "o'neil_02_02_2026.txt": "broken\n", "7_01_02_2026room_gift.txt": "5|6|\n", "notes.txt": "x\n"}
    os.makedirs(f"{scratch}/logs")
    for name, text in files.items():
        with open(f"{scratch}/logs/{name}", "w", encoding="gbk") as f:
            f.write(text)
    out = chat_logs.load_chat_log_files(spark, f"{scratch}/logs", f"{scratch}/table").collect()
    assert [(r.room_id, str(r.day), r.user_id) for r in out] == [("o'neil", "2026-02-01", "u1")]
