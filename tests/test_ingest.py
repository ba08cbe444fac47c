"""Ingestion: chat payload fields, GBK chat logs, room pages and listings, text files."""

from __future__ import annotations

import os
import re
from datetime import date, datetime


from quarry.functions import fields
from quarry.operators import extract
from quarry.plans import chat_logs
from quarry.sources import growing_files, text_logs


def _payloads(spark, rows):
    return spark.createDataFrame(
        [("7", datetime(2026, 3, 2, 23, 59), i, p) for i, p in enumerate(rows)],
        "room_id string, received_at timestamp, seq bigint, payload string",
    )


def test_chat_fields(spark):
    # Made-up chat payloads in the site's key@=value/ layout.
    rows = [
        "type@=chatmsg/uid@=1/nn@=a/txt@=hi/level@=5/bnn@=/bl@=0/",
        "bnn@=fox/uid@=2/nn@=b/txt@=yo/level@=120/bl@=3/col@=2/",
        "type@=mrkl/",
        None,
        "type@=chatmsg/uid@=3/txt@=cut/level@=7/col@=4",
        "type@=chatmsg/uid@=4/txt@=/level@=2/",
        "type@=chatmsg/xuid@=9/uid@=5/txt@=a@Sb/level@=x/uid@=6/",
    ]
    got = {r["seq"]: r for r in extract.chat_messages(_payloads(spark, rows)).collect()}
    assert sorted(got) == [0, 1, 4, 6]
    assert (got[0]["badge"], got[0]["color"], got[0]["level"]) == ("NONE", 0, 5)
    assert (got[1]["nickname"], got[1]["level"], got[1]["badge"], got[1]["color"]) == ("b", 120, "fox", 2)
    assert got[4]["color"] == 0 and got[4]["nickname"] is None
    assert (got[6]["user_id"], got[6]["content"], got[6]["level"]) == ("5", "a@Sb", 0)
    assert got[0]["day"] == date(2026, 3, 2)


def test_fields_are_found_by_a_fixed_beginning(spark):
    """Every pattern starts with the key's text, so other fields are skipped; what is found stays the same."""
    # Made-up payloads for the test: empty, unclosed, repeated and look-alike fields.
    rows = [None, "", "/", "uid@=", "uid@=/", "uid@=1", "uid@=1/", "/uid@=2/", "//uid@=3/uid@=4/", "xuid@=5/", "x/uid@=6/7/",
            "uid@=8/uid@=9/", "x@=uid@=1/", "uid@=a\nb/", "a\nuid@=1/", "UID@=1/", "uid@==é😀@S/", " uid@=1/"]
    df = spark.createDataFrame([(p,) for p in rows], "payload string")
    found = df.select("payload", fields.field_text(df.payload, "uid").alias("text"), fields.field_value(df.payload, "uid").alias("value"))
    for r in found.collect():
        want = r.payload and re.search(r"(?:^|/)uid@=([^/]*)/", r.payload)
        assert (r.text, r.value) == (want[1] if want else None if r.payload is None else "", want[1] if want else None), r.payload
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "/uid@=" in plan and "^|/" not in plan


def _log_lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line binary")


def test_chat_log_load_gbk_and_reload(spark, scratch):
    # Made-up log lines; the second name holds a GBK character ending in the pipe byte.
    lines = [
        "1|甲|5|你好|fox|3|0".encode("gbk"),
        '2|億|5|"hi|/bl@=0|0|2\r'.encode("gbk"),
        "3|c|5||fox|3|0".encode("gbk"),
        "4|d|5|a|b|fox|3|0".encode("gbk"),
        "5|e|5".encode("gbk"),
        b"6|f|x|bad|b|1|9\x81",
    ]
    assert b"|" in "億".encode("gbk")
    table = f"{scratch}/chat_log"
    df = _log_lines(spark, "1000011_04_03_2026.txt", lines)
    first = sorted(tuple(r) for r in chat_logs.load_chat_logs(spark, df, table, [("1000011", "2026-03-04")]).collect())
    again = sorted(tuple(r) for r in chat_logs.load_chat_logs(spark, df, table, [("1000011", "2026-03-04")]).collect())
    assert first == again
    by_seq = {r[2]: r for r in first}
    assert sorted(by_seq) == [1, 2, 3, 6]
    assert by_seq[2][4] == "億" and by_seq[2][6] == '"hi' and by_seq[2][7] == "NONE" and by_seq[2][9] == 2
    assert by_seq[3][6] == "" and by_seq[6][5] is None and by_seq[6][9] == 9
    assert by_seq[1][0] == "1000011" and by_seq[1][1] == date(2026, 3, 4)
    bad = _log_lines(spark, "1000011_04_03_2026.txt", ["9|z|1".encode("gbk")])
    emptied = chat_logs.load_chat_logs(spark, bad, table, [("1000011", "2026-03-04")])
    assert emptied.count() == 0


def test_element_text(spark):
    # Made-up room page fragments.
    pages = [
        '<div><a class="big zb-name" href="/1">Ann &amp; Bo </a></div>',
        '<h2 class="zb-name">no</h2><a class="ZB-Name">no</a><a href="/2" class="x zb-name">yes</a><a class="zb-name">later</a>',
        "<a class='zb-name'><span>in</span>ner</a>",
        "<p>nothing here</p>",
    ]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(pages)], "page_id long, html string")
    got = {r["page_id"]: r["name"] for r in extract.element_text(df, "html").collect()}
    assert got == {0: "Ann & Bo ", 1: "yes", 2: "inner", 3: None}


def test_listing_and_room_stats(spark):
    # Made-up directory and room-info responses, including error and truncated ones.
    listing = spark.createDataFrame(
        [(1, '{"error": 0, "data": [{"room_id": 7, "nickname": "a", "room_src": "http://example.com/7.jpg"},'
             ' {"room_id": "8", "nickname": "b c"}]}'),
         (2, '{"error": 0, "data": []}'), (3, '{"error": 1, "data": "x"}'), (4, '{"error": 0, "data": [')],
        "listing_id long, payload string",
    )
    rows = [tuple(r) for r in extract.room_listing(listing).orderBy("listing_id", "position").collect()]
    assert rows == [(1, 0, "7", "a", "http://example.com/7.jpg", "a_7.jpg"), (1, 1, "8", "b c", None, "b c_8.jpg")]
    snaps = spark.createDataFrame(
        [("7", datetime(2026, 3, 2, 1), '{"error": 0, "data": {"hn": 120, "fans_num": "45"}}'),
         ("7", datetime(2026, 3, 2, 2), '{"error": 0, "data": {"hn": null, "fans_num": "4.5"}}'),
         ("7", datetime(2026, 3, 2, 3), '{"error": 101, "data": "room does not exist"}'),
         ("7", datetime(2026, 3, 2, 4), '{"error": 0, "data": {"hn": 1')],
        "room_id string, received_at timestamp, payload string",
    )
    got = [(r["hot"], r["fans"]) for r in extract.room_stats(snaps).orderBy("received_at").collect()]
    assert got == [(120, 45), (None, None)]


def test_room_stats_files_round_trip(spark, scratch):
    stats = spark.createDataFrame(
        [("7", date(2026, 3, 2), datetime(2026, 3, 2, 1), 5, 10), ("7", date(2026, 3, 2), datetime(2026, 3, 2, 2), None, 11),
         ("7", date(2026, 3, 2), datetime(2026, 3, 2, 3), 0, 12), ("8", date(2026, 3, 3), datetime(2026, 3, 3, 1), 1, None)],
        "room_id string, day date, received_at timestamp, hot bigint, fans bigint",
    )
    path = f"{scratch}/files"
    growing_files.append_lines(text_logs.stats_file_lines(stats.where("hour(received_at) < 3")), path, "1", text_logs.STATS_ORDER)
    growing_files.append_lines(text_logs.stats_file_lines(stats.where("hour(received_at) = 3")), path, "2", text_logs.STATS_ORDER)
    want = [("7", date(2026, 3, 2), 0, 5, 10), ("7", date(2026, 3, 2), 1, None, 11),
            ("7", date(2026, 3, 2), 2, 0, 12), ("8", date(2026, 3, 3), 0, 1, None)]
    assert sorted(tuple(r) for r in text_logs.stats_series(growing_files.read_lines(spark, path)).collect()) == want
    newest = next(d for d in os.listdir(path) if d.startswith("00000002"))
    assert os.listdir(f"{path}/{newest}") == ["7_02_03_2026room_gift.txt"]
    got = text_logs.read_room_stats(spark, f"{path}/{newest}").collect()
    assert sorted(tuple(r) for r in got) == want[:3]
