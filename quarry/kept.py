"""Results that are made once and kept in the work folder.

A kept result belongs to the files it was made from, the settings it was made
with and this library's code: if any of them changes, it is made anew in another
folder. Every attempt writes to a folder of its own and is marked complete
afterwards. So an attempt that broke off is never read, and two sessions that
make the same result at once don't mix their rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.tables import table_path


def files_version(spark: SparkSession, path: str) -> str:
    """A tag that changes when files under ``path`` are added, removed or replaced.

    Names, sizes and times are read from the file listing, not from the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    facts = files.select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    found = facts.agg(F.count("*"), F.bit_xor("h")).first()
    return hashlib.sha1(repr((path, *found)).encode()).hexdigest()[:16]


@cache
def code_version() -> str:
    """A tag that changes with any module of the library."""

    def modules(folder: Traversable) -> Iterator[tuple[str, bytes]]:
        for entry in folder.iterdir():
            if entry.is_dir():
                yield from modules(entry)
            elif entry.name.endswith(".py"):
                yield entry.name, entry.read_bytes()

    return hashlib.sha1(repr(sorted(modules(files("quarry")))).encode()).hexdigest()


def location(spark: SparkSession, name: str, root: str, source: str, **settings) -> str:
    """Where results ``name`` of the stored table ``source`` under these settings are kept."""
    made_by = hashlib.sha1(repr((code_version(), sorted(settings.items()))).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/quarry/{name}/{files_version(spark, table_path(root, source))}-{made_by}"


def finished(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """The path of a complete result in ``folder``; ``write(path)`` makes one if there is none."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jpath(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = fs.globStatus(jpath(f"{folder}/complete-*"))
    if complete:
        return f"{folder}/{min(s.getPath().getName() for s in complete).removeprefix('complete-')}"
    attempt = uuid.uuid4().hex
    write(f"{folder}/{attempt}")
    fs.create(jpath(f"{folder}/complete-{attempt}"), False).close()
    return f"{folder}/{attempt}"


def kept_table(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The complete table in ``folder``; ``make`` is called and written if there is none yet."""
    return spark.read.parquet(finished(spark, folder, lambda path: make().write.parquet(path)))
