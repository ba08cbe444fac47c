"""Text logs: GBK chat-log lines and ``hot|fans|`` room-statistics files.

Chat-log files are named ``<room>_<DD_MM_YYYY>.txt`` and hold seven
pipe-separated fields per line; room-statistics files are named
``<room>_<DD_MM_YYYY>room_gift.txt`` and hold one ``hot|fans|`` line per sample.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.fields import strict_int

CHAT_LOG_FIELDS = ["user_id", "nickname", "level", "content", "badge", "badge_level", "color"]
NO_BADGE_MARKER = "/bl@=0"
NO_BADGE = "NONE"

LOG_NAME = r"(?:^|/)([^/]+)_([0-9]{2}_[0-9]{2}_[0-9]{4})\.txt$"
STATS_NAME = r"(?:^|/)([^/]+)_([0-9]{2}_[0-9]{2}_[0-9]{4})room_gift\.txt$"


@F.pandas_udf(T.StringType())
def decode_gbk(raw: pd.Series) -> pd.Series:
    """GBK bytes to text; an undecodable byte is dropped."""
    return raw.map(lambda b: None if b is None else bytes(b).decode("gbk", errors="ignore"))


def read_chat_log_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Lines of chat-log files as ``file_name, line_no, line`` (the bytes, without ``\n``).

    The text reader splits on ``\n`` only and keeps each line's bytes as
    they are (no decoding), so GBK text and a trailing CR survive; a GBK
    trail byte is never ``\n``. Line numbers start at 1 in each file and are
    exact even when a large file is read by several tasks: rows of one file
    split get consecutive ids, a small table of rows per split gives each
    split's offset in its file (a running sum over the splits), and the
    lines are numbered from that, so no file is ever gathered into one task.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").cast("binary").alias("line"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return raw.join(offsets, ["_path", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )


def room_and_day(name: Column, pattern: str = LOG_NAME) -> tuple[Column, Column]:
    room = F.regexp_extract(name, pattern, 1)
    day = F.try_to_date(F.regexp_extract(name, pattern, 2), "dd_MM_yyyy")
    return F.when(room != "", room), day


def parse_chat_log(lines: DataFrame, name_col: str = "file_name", line_no_col: str = "line_no",
                   line_col: str = "line") -> DataFrame:
    """Chat-log lines to chat-table rows, plus ``fields``, the number of fields.

    Each line is decoded from GBK before splitting (a GBK character may end
    in the pipe byte), a trailing CR is removed, and the line is split on
    ``|`` keeping empty fields. Rows with ``fields == 7`` are well-formed;
    levels and colours that are not integers become null; the no-badge
    marker ``/bl@=0`` becomes ``NONE``.
    """
    room, day = room_and_day(F.col(name_col))
    text = F.regexp_replace(decode_gbk(F.col(line_col)), r"\r$", "")
    parts = F.split(text, r"\|", -1)
    with_parts = lines.select(
        room.alias("room_id"), day.alias("day"), F.col(line_no_col).alias("seq"), parts.alias("_p")
    )
    f = {name: F.get("_p", i) for i, name in enumerate(CHAT_LOG_FIELDS)}
    return with_parts.select(
        "room_id",
        "day",
        "seq",
        f["user_id"].alias("user_id"),
        f["nickname"].alias("nickname"),
        strict_int(f["level"]).alias("level"),
        f["content"].alias("content"),
        F.when(f["badge"] == NO_BADGE_MARKER, F.lit(NO_BADGE)).otherwise(f["badge"]).alias("badge"),
        strict_int(f["badge_level"]).alias("badge_level"),
        strict_int(f["color"]).alias("color"),
        F.size("_p").alias("fields"),
    )


def chat_log_line(df: DataFrame) -> Column:
    """The seven fields joined by ``|``; a null field is written empty."""
    return F.concat_ws(
        "|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CHAT_LOG_FIELDS]
    )


def write_chat_log(df: DataFrame, path: str) -> None:
    """Add messages to text logs, one folder per room and day, lines in ``seq`` order.

    Lines written earlier stay as they are.

    Range partitioning on (room, day, seq) spreads a hot room-day over several
    tasks by ``seq`` range; each task writes its files in ascending ``seq``,
    and file names follow the range order.
    """
    (
        df.select("room_id", "day", "seq", chat_log_line(df).alias("value"))
        .repartitionByRange("room_id", "day", "seq")
        .sortWithinPartitions("room_id", "day", "seq")
        .select("room_id", "day", "value")
        .write.mode("append")
        .partitionBy("room_id", "day")
        .text(path)
    )


def stats_file_name(room: Column, day: Column) -> Column:
    return F.concat(room, F.lit("_"), F.date_format(day, "dd_MM_yyyy"), F.lit("room_gift.txt"))


def chat_file_lines(messages: DataFrame) -> DataFrame:
    """(file_name, seq, line): messages as lines of their room-day's log file."""
    name = F.concat("room_id", F.lit("_"), F.date_format("day", "dd_MM_yyyy"), F.lit(".txt"))
    return messages.select(name.alias("file_name"), "seq", chat_log_line(messages).alias("line"))


STATS_ORDER = ["received_at", "hot", "fans"]


def stats_file_lines(stats: DataFrame) -> DataFrame:
    """(file_name, received_at, hot, fans, line): samples as ``hot|fans|`` lines; nulls are written empty."""
    field = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    line = F.concat(field("hot"), F.lit("|"), field("fans"), F.lit("|"))
    return stats.select(stats_file_name(F.col("room_id"), F.col("day")).alias("file_name"), *STATS_ORDER, line.alias("line"))


def stats_series(lines: DataFrame) -> DataFrame:
    """Lines (file_name, line_no, line) of ``hot|fans|`` files as numbered series of their room and day.

    ``seq`` counts a file's non-empty lines from 0.
    """
    room, day = room_and_day(F.col("file_name"), STATS_NAME)
    text = F.regexp_replace("line", r"\r$", "")
    kept = lines.select("file_name", room.alias("room_id"), day.alias("day"), "line_no", text.alias("line")).where("room_id IS NOT NULL AND line <> ''")
    parts = F.split("line", r"\|", -1)
    return kept.select(
        "room_id",
        "day",
        (F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")) - 1).cast("bigint").alias("seq"),
        strict_int(F.get(parts, 0), "bigint").alias("hot"),
        strict_int(F.get(parts, 1), "bigint").alias("fans"),
    )


def read_room_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``hot|fans|`` files as numbered series (see ``stats_series``)."""
    lines = read_chat_log_files(spark, path, "*room_gift.txt")
    return stats_series(lines.withColumn("line", F.col("line").cast("string")))
