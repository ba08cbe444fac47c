"""Old chat logs: loading GBK log lines into the chat table, and exporting
the chat table back to pipe-joined text logs.
"""

from __future__ import annotations

import itertools
import logging
import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import kept
from quarry.plans import chat as chat_plans
from quarry.session import new_output_path
from quarry.sources import text_logs
from quarry.sources.chat_table import LOG_TABLE_SCHEMA, read_chat_table, write_partitions
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

LOG_COLUMNS = [
    "room_id", "day", "seq", "user_id", "nickname", "level", "content", "badge", "badge_level", "color",
]


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_partitions(spark: SparkSession, table: str, room_days: Iterable[tuple[str, str]]) -> None:
    """Leave the named room-day partitions of ``table`` without rows.

    Dynamic overwrite cannot replace a partition with nothing, so each named
    partition is overwritten statically with an empty result through a
    catalog view of the table.
    """
    pairs = iter(room_days)
    first = next(pairs, None)
    if first is None:
        return
    name = f"quarry_log_table_{uuid.uuid4().hex}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({LOG_TABLE_SCHEMA}) USING parquet "
        f"PARTITIONED BY (room_id, day) LOCATION {_quoted(table)}"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        data_schema = ", ".join(
            f for f in LOG_TABLE_SCHEMA.split(", ") if not f.startswith(("room_id ", "day "))
        )
        empty = f"quarry_no_rows_{uuid.uuid4().hex}"
        spark.createDataFrame([], data_schema).createOrReplaceTempView(empty)
        for room, day in itertools.chain([first], pairs):
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (room_id = {_quoted(room)}, day = DATE '{day}') "
                f"SELECT * FROM {empty}"
            )
        spark.catalog.dropTempView(empty)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def load_chat_logs(spark: SparkSession, lines: DataFrame, table: str,
                   room_days: DataFrame | Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Load log lines into ``table``, replacing each loaded room-day partition whole.

    Lines without exactly seven fields are dropped and counted (logged).
    ``room_days`` (a DataFrame of ``room_id, day`` or a list of pairs) names
    partitions whose files were loaded; those that get no kept line are
    cleared. They are found with an anti-join, so only the partitions to
    clear reach the driver. Returns the kept rows as written.
    """
    parsed = text_logs.parse_chat_log(lines).persist(StorageLevel.MEMORY_AND_DISK)
    tally = parsed.groupBy((F.col("fields") == 7).alias("ok")).count().collect()
    dropped = sum(r["count"] for r in tally if not r["ok"])
    log.info("chat log load: %d lines dropped for not having seven fields", dropped)
    kept = parsed.where(F.col("fields") == 7).select(*LOG_COLUMNS)
    write_partitions(kept, table)
    if room_days is not None:
        if not isinstance(room_days, DataFrame):
            room_days = spark.createDataFrame(list(room_days), "room_id string, day string")
        named = room_days.select("room_id", F.col("day").cast("date").alias("day")).distinct()
        missing = named.join(kept.select("room_id", "day").distinct(), ["room_id", "day"], "left_anti")
        empty_partitions(
            spark, table, ((r["room_id"], r["day"].isoformat()) for r in missing.toLocalIterator())
        )
    parsed.unpersist()
    return read_chat_table(spark, table, LOG_TABLE_SCHEMA).select(*LOG_COLUMNS)


def chat_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored chat-log lines into a room-day partitioned chat table."""
    lines = read_table(spark, root, "chat_log_lines", ["file_name", "line_no", "line"])
    room, day = text_logs.room_and_day(F.col("file_name"))
    room_days = (
        lines.select(room.alias("room_id"), day.alias("day"))
        .where("room_id IS NOT NULL AND day IS NOT NULL")
        .distinct()
    )
    folder = kept.location(spark, "chat_log", root, "chat_log_lines")
    table = kept.finished(spark, folder, lambda path: load_chat_logs(spark, lines, path, room_days))
    return read_chat_table(spark, table, LOG_TABLE_SCHEMA).select(*LOG_COLUMNS)


def load_chat_log_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load ``<room>_<DD_MM_YYYY>.txt`` GBK log files under ``path`` into ``table``.

    Files with other names, such as room statistics, are skipped. Each log
    file replaces its room-day partition, as ``chat_log_load`` does for
    stored log lines.
    """
    lines = text_logs.read_chat_log_files(spark, path).where(F.col("file_name").rlike(text_logs.LOG_NAME))
    room, day = text_logs.room_and_day(F.col("file_name"))
    room_days = (
        lines.select(room.alias("room_id"), day.alias("day"))
        .where("room_id IS NOT NULL AND day IS NOT NULL")
        .distinct()
    )
    return load_chat_logs(spark, lines, table, room_days)


def chat_log_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages as text logs, one folder per room and day.

    Returns the exported lines with their room, day and ``seq``.
    """
    msgs = chat_plans.chat(spark, root)
    text_logs.write_chat_log(msgs, new_output_path(spark, "chat_log_export"))
    return msgs.select("room_id", "day", "seq", text_logs.chat_log_line(msgs).alias("line"))
