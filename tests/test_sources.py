"""File sources: raw GBK chat-log files and a CSV film export."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import baskets, chat_logs
from quarry.sources import text_logs


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _log_files(root):
    # Made-up chat-log lines for the test: GBK text, a trail byte equal to the pipe
    # byte, CR endings, an empty line and a line with too few fields.
    pipe_trail = bytes([0x81, 0x7C])
    one = [
        "1|甲|12|你好|粉丝|3|0".encode("gbk"),
        b"2|b" + pipe_trail + b"|7|hi|/bl@=0|0|2\r",
        b"",
        b"3|c|x|short",
    ]
    many = [f"{i}|n{i}|{i % 60}|line {i}|fan|{i % 9}|{i % 7}".encode("gbk") for i in range(1, 4001)]
    _write(f"{root}/a/1000011_04_03_2026.txt", b"\n".join(one) + b"\n")
    _write(f"{root}/b/1000012_05_03_2026.txt", b"\n".join(many))
    return {"1000011_04_03_2026.txt": one, "1000012_05_03_2026.txt": many}


def test_log_files_keep_bytes_and_number_lines_across_splits(spark, scratch):
    files = _log_files(f"{scratch}/logs")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = text_logs.read_chat_log_files(spark, f"{scratch}/logs")
        assert df.rdd.getNumPartitions() > 2
        got = sorted((r["file_name"], r["line_no"], bytes(r["line"])) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_log_files_load_like_stored_lines(spark, scratch):
    files = _log_files(f"{scratch}/logs")
    from_files = chat_logs.load_chat_log_files(spark, f"{scratch}/logs", f"{scratch}/table_a")
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items() for i, line in enumerate(lines)]
    stored = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    from_rows = chat_logs.load_chat_logs(spark, stored, f"{scratch}/table_b")
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_rows.collect()))
    assert from_files.where(F.col("room_id") == "1000012").count() == 4000


def test_genre_rules_from_csv_match_the_table_job(spark, scratch):
    # Made-up film rows for the test: commas and quotes in titles, null and dirty genres.
    rows = []
    genres = ["Drama|Romance", "Comedy|Drama", "Comedy|Romance|Drama", "Action", "Drama", None,
              "(no genres listed)", "Drama||Romance|", " Comedy | Drama", "comedy|Drama|Drama"]
    for i in range(200):
        rows.append((i, f'Film, "{i}"', 1990 + i % 30, genres[i % len(genres)]))
    df = spark.createDataFrame(rows, "film_id long, title string, release_year int, genres string")
    df.write.parquet(f"{scratch}/films.parquet")
    (
        df.coalesce(1).write.option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{scratch}/films_csv")
    )
    want = sorted(map(tuple, baskets.genre_rules(spark, scratch).collect()))
    got = sorted(map(tuple, baskets.genre_rules_from_csv(spark, f"{scratch}/films_csv").collect()))
    assert got == want and len(got) > 0


def test_chat_table_is_written_by_many_tasks(spark, scratch):
    """Thousands of small room-days must not wait for one task; a room's name may hold any character."""
    from quarry.sources.chat_table import read_chat_table, read_room_day, write_partitions

    messages = spark.range(3000).selectExpr(
        "id AS seq", "timestamp_seconds(1772600000 + id) AS received_at", "'u' AS user_id", "'n' AS nickname", "1 AS level", "'hi' AS content",
        "'NONE' AS badge", "0 AS badge_level", "0 AS color", "concat('r/%', id % 300) AS room_id", "DATE '2026-03-04' AS day",
    )
    write_partitions(messages, f"{scratch}/chat", unread=True)
    table = read_chat_table(spark, f"{scratch}/chat")
    writers = table.select(F.regexp_extract(F.input_file_name(), r"(part-\d+)", 1)).distinct().count()
    assert table.count() == 3000 and writers > 8
    one = read_room_day(spark, f"{scratch}/chat", "r/%7", "2026-03-04")
    assert sorted(r.seq for r in one.collect()) == list(range(7, 3000, 300)) and {r.room_id for r in one.collect()} == {"r/%7"}
    assert len(one.inputFiles()) < len(table.inputFiles())
    assert read_room_day(spark, f"{scratch}/chat", "r", "2026-03-04").count() == 0
