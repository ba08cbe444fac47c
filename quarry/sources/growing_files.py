"""Named text files that grow with every delivery of new lines.

Stores differ in whether a file can be appended to, and an append that breaks off
can't be told from a whole one. So a delivery never touches existing files: for each
file that gets new lines, a task writes a new edition, the old bytes followed by the
new lines, into the delivery's own folder. When all editions are written, the
delivery is entered in the log, and only then do readers see it. A delivery that
fails leaves every file as it was, and one that is repeated adds nothing.

Below the folder of the files:

- ``<number>-<attempt>/<file name>``: the editions of one delivery;
- ``_log/<number>``: names the attempt that became delivery ``number``, and the
  caller's name for it;
- ``_log/lines-<attempt>``: which files it has, with their number of lines.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPIED = 8 << 20  # bytes of an old edition copied at a time


@dataclass(frozen=True)
class Delivery:
    number: int
    attempt: str
    name: str


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, a path constructor, and ``path`` with its scheme."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, fs.makeQualified(jpath(path)).toString()


def _opened(folder: str) -> tuple[files.FileSystem, str]:
    """``folder`` (with its scheme) as a task sees it."""
    scheme, rest = folder.split(":", 1)
    return files.FileSystem.from_uri(f"{scheme}:{'' if rest.startswith('//') else '//'}{quote(rest)}")


def _escaped(name: str) -> str:
    return name.replace("%", "%25").replace("/", "%2F")


def deliveries(spark: SparkSession, path: str) -> list[Delivery]:
    """The complete deliveries, in order."""
    fs, jpath, whole = _at(spark, path)
    if not fs.globStatus(jpath(f"{whole}/_log/[0-9]*")):
        return []
    entries = spark.read.text(f"{whole}/_log/[0-9]*", wholetext=True).where("value <> ''").collect()  # one line a delivery
    return sorted((Delivery(**json.loads(e.value)) for e in entries), key=lambda d: d.number)


def _newest(spark: SparkSession, path: str, done: list[Delivery]) -> DataFrame:
    """(file_name, edition): the folder with the newest edition of every file."""
    schema = "file_name string, number long, edition string"
    if not done:
        return spark.createDataFrame([], schema).select("file_name", "edition")
    listed = spark.read.schema(schema).parquet(*(f"{_at(spark, path)[2]}/_log/lines-{d.attempt}" for d in done))
    return listed.groupBy("file_name").agg(F.max_by("edition", "number").alias("edition"))


def append_lines(lines: DataFrame, path: str, delivery: str, order: list[str]) -> bool:
    """Add ``lines`` (file_name, line, and the columns of ``order``) to the files in ``path``.

    ``delivery`` names the batch of lines: if one of that name is complete, nothing
    happens and the result is false. New lines follow the old ones, sorted by ``order``,
    and end with a line feed; a null line is written empty. Each file is written by
    one task, which streams through its rows. Two deliveries at once don't mix: the
    later one fails and can be repeated.
    """
    spark = lines.sparkSession
    fs, jpath, whole = _at(spark, path)
    done = deliveries(spark, path)
    if any(d.name == delivery for d in done):
        return False
    taken = [int(s.getPath().getName()) for s in fs.globStatus(jpath(f"{whole}/_log/[0-9]*")) or []]
    number, attempt = max(taken, default=0) + 1, uuid.uuid4().hex
    edition = f"{number:08d}-{attempt}"
    fs.mkdirs(jpath(f"{whole}/{edition}"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _opened(whole)
        current, out, part = None, None, ""

        def close() -> Iterator[pa.RecordBatch]:
            if out is not None:
                out.close()
                store.move(part, f"{base}/{edition}/{_escaped(current)}")  # a task that is tried again replaces its own file
                row = [pa.array([current]), pa.array([number]), pa.array([edition])]
                yield pa.record_batch(row, names=["file_name", "number", "edition"])

        for batch in batches:
            names, old, lines = (c.to_pylist() for c in batch.columns)
            starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(names)]):
                if names[a] != current:
                    yield from close()
                    current = names[a]
                    part = f"{base}/{edition}/.{uuid.uuid4().hex}.part"
                    out = store.open_output_stream(part)
                    if old[a]:
                        with store.open_input_stream(f"{base}/{old[a]}/{_escaped(current)}") as source:
                            while chunk := source.read(COPIED):
                                out.write(chunk)
                out.write("".join(f"{line or ''}\n" for line in lines[a:b]).encode())
        yield from close()

    new = lines.where(F.col("file_name").isNotNull()).join(_newest(spark, path, done), "file_name", "left")
    dealt = new.repartition("file_name").sortWithinPartitions("file_name", *order).select("file_name", "edition", "line")
    dealt.mapInArrow(write, "file_name string, number long, edition string").write.parquet(f"{whole}/_log/lines-{attempt}")
    if deliveries(spark, path) != done:
        raise RuntimeError(f"another delivery reached {path} meanwhile; repeat {delivery!r}")
    entry = fs.create(jpath(f"{whole}/_log/{number:08d}"), False)  # fails if another delivery took the number
    entry.write(bytearray(json.dumps({"number": number, "attempt": attempt, "name": delivery}).encode()))
    entry.close()
    return True


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line): all lines of the files as they are now, numbered from 1.

    Only a line feed ends a line. Files are dealt to tasks and streamed.
    """
    schema = "file_name string, line_no long, line string"

    whole = _at(spark, path)[2]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _opened(whole)
        for batch in batches:
            for name, edition in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{base}/{edition}/{_escaped(name)}") as source:
                    number, rest = 1, b""
                    while chunk := source.read(COPIED):
                        *ended, rest = (rest + chunk).split(b"\n")
                        yield rows(name, number, ended)
                        number += len(ended)
                    if rest:
                        yield rows(name, number, [rest])

    def rows(name: str, number: int, found: list[bytes]) -> pa.RecordBatch:
        numbers = pa.array(range(number, number + len(found)), pa.int64())
        return pa.record_batch([pa.array([name] * len(found), pa.string()), numbers, pa.array([x.decode() for x in found], pa.string())],
                               names=["file_name", "line_no", "line"])

    newest = _newest(spark, path, deliveries(spark, path))
    return newest.repartition("file_name").mapInArrow(read, schema)
