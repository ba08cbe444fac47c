"""The chat table: Parquet partitioned by ``room_id`` and ``day``.

Writes use dynamic partition overwrite: each partition present in the output
is replaced whole and others are left alone, so a rerun of the same load
gives the same table. Spark commits the job only when every task succeeded,
so a failed load leaves the previous partitions in place.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.session import path_exists

CHAT_SCHEMA = (
    "seq bigint, received_at timestamp, user_id string, nickname string, level int, "
    "content string, badge string, badge_level int, color int, room_id string, day date"
)

LOG_TABLE_SCHEMA = (
    "seq bigint, user_id string, nickname string, level int, content string, badge string, "
    "badge_level int, color int, room_id string, day date"
)

PARTITION_COLUMNS = ("room_id", "day")
TASKS_PER_CORE = 4  # ranges of rows that are written, for each core


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    mode: str = "overwrite",
    unread: bool = False,
) -> None:
    """Write ``df`` partitioned by room and day; overwrite replaces only written partitions.

    Rows are dealt in ranges of key and ``seq`` with about as many rows each. So all tasks
    write, a small room-day mostly gets one file, and a busy one is split over several
    tasks. Files list rows in ``seq`` order and each task keeps one writer open at a time.

    ``unread`` says that ``path`` is new and that nobody reads it before this call
    has succeeded. Tasks then put their files in place themselves; otherwise one
    process moves every partition at the end, which takes long for very many.
    """
    keys = list(partition_by)
    order = [*keys, "seq"] if "seq" in df.columns else keys
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order).write.partitionBy(*keys)
    if unread:
        writer.mode("error").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
    else:
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(path)


def read_chat_table(spark: SparkSession, path: str, schema: str = CHAT_SCHEMA) -> DataFrame:
    """Read a chat table with its declared schema (room ids stay strings).

    Filters on ``room_id`` and ``day`` prune partitions before any file is opened.
    """
    df = spark.read.schema(schema).parquet(path)
    cols = ["room_id", "day"] + [c for c in df.columns if c not in ("room_id", "day")]
    return df.select(*cols)


def read_room_day(spark: SparkSession, path: str, room: str, day: str) -> DataFrame:
    """One partition of a chat table, found by its folder, so the others aren't even listed."""
    named = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", room)
    folder = f"{path}/room_id={named}/day={day}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CHAT_SCHEMA)
    return spark.read.schema(CHAT_SCHEMA).option("basePath", path).parquet(folder)
